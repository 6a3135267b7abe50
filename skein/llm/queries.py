"""The corpus jobs over the tables of a folder.  Each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import decontaminate, html_text, jaccard_join, language_id, license_scan, mixing, quality, ranked_search, sharding
from skein.sources.tables import load_table


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: their number of shingles and the smallest doc_id of their group."""
    return jaccard_join.linked_texts(load_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.license_labels(load_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items that they come from."""
    hits = decontaminate.benchmark_hits(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return load_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    return quality.quality(load_table(spark, folder, "documents"), trusted_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; shards have near equal sizes."""
    return sharding.sharded(load_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_plan(load_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).cast("long").alias("taken"), "source", "shards")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; the network never sees documents of the held-out fold."""
    docs = load_table(spark, folder, "documents")
    held_out = language_id.fold(F.col("doc_id")) == 2
    net = language_id.trained_on(docs.where(~held_out))
    return language_id.languages(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.page_texts(load_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.best_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
