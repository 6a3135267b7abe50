"""Search-index documents as a table ``(doc_id, index, doc_type, body)`` and bulk files.

Two indexing modes:

- append: every record is a document identified by ``topic+partition+offset``,
  so replaying records rewrites the same documents;
- upsert: the record key is the document id and the record with the greatest
  offset wins, merged batch by batch into a stored snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.json import to_compact_json
from skein.session import path_exists

#: Parts of a document table that is updated in place.
PARTS = 256
DOC_COLUMNS = ["doc_id", "index", "doc_type", "body"]


def append_documents(records: DataFrame, index: str, doc_type: str) -> DataFrame:
    """One document per record, id ``topic+partition+offset``; duplicates collapse to one."""
    doc_id = F.concat_ws("+", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    docs = records.select(doc_id.alias("doc_id"), F.lit(index).alias("index"), F.lit(doc_type).alias("doc_type"),
                          F.col("value").alias("body"))
    return docs.dropDuplicates(["doc_id"])


def upsert_documents(records: DataFrame, index: str, doc_type: str) -> DataFrame:
    """One document per non-empty key: the body of the record with the greatest offset.

    ``max_by`` aggregates partially on the map side, so a hot key reaches the
    shuffle as one row per input partition.
    """
    keyed = records.where(F.col("key").isNotNull() & (F.col("key") != ""))
    latest = keyed.groupBy("key").agg(F.max_by(F.struct("value", "offset"), F.col("offset")).alias("__w"))
    return latest.select(
        F.col("key").alias("doc_id"), F.lit(index).alias("index"), F.lit(doc_type).alias("doc_type"),
        F.col("__w.value").alias("body"), F.col("__w.offset").alias("offset"),
    )


def merge_snapshot(snapshot: DataFrame | None, batch_docs: DataFrame) -> DataFrame:
    """Documents after upserting ``batch_docs`` into ``snapshot``: per id, the greater offset wins."""
    if snapshot is None:
        return batch_docs
    both = snapshot.unionByName(batch_docs)
    latest = both.groupBy("doc_id").agg(F.max_by(F.struct("index", "doc_type", "body", "offset"), F.col("offset")).alias("__w"))
    return latest.select("doc_id", "__w.index", "__w.doc_type", "__w.body", "__w.offset")


def merge_into(docs: DataFrame, path: str) -> None:
    """Upsert ``docs`` into the document table at ``path``, rewriting only the parts that hold them.

    The number of a document's part comes from its id.  New parts are complete before they
    replace old ones.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")).persist()
    touched = [r.part for r in docs.select("part").distinct().collect()]
    stored = spark.read.schema(docs.schema).parquet(path).where(F.col("part").isin(touched)) if path_exists(spark, path) else None
    merged = merge_snapshot(stored.select(docs.columns[:-1]) if stored is not None else None, docs.drop("part"))
    merged.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")).repartition("part").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    docs.unpersist()


def write_bulk_files(docs: DataFrame, path: str) -> None:
    """Write documents as bulk NDJSON: an action line naming index and id, then the source line.

    Each document becomes one text row holding both lines, so a replay of the
    same documents rewrites the same content.
    """
    action = to_compact_json(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index"))
    line = F.concat(action, F.lit("\n"), F.coalesce(F.col("body"), F.lit("null")))
    docs.select(line.alias("value")).write.mode("overwrite").text(path)

