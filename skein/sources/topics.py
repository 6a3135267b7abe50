"""Message-bus records: the envelope schema, de-duplication, decoding and the late-record rule.

An envelope row is ``(topic, partition, offset, key, value, timestamp)``.  A
record is identified by ``(topic, partition, offset)``; a redelivered record is
an identical row and counts once.

Late records: a record is late when its timestamp is more than a set lateness
(one day by default) earlier than the greatest timestamp at a lower offset of
the same topic partition.  The running maximum is computed in two levels so a
single huge partition is never sorted in one task: offsets are cut into fixed
chunks, the maximum of every earlier chunk comes from a small per-chunk table,
and only the rows of one chunk are ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
RECORD_ID = ["topic", "partition", "offset"]
OFFSET_CHUNK = 1 << 20
DEFAULT_LATENESS = "24 hours"


def read_topics(spark: SparkSession, transport: str, topics: list[str], options: dict[str, str] | None = None,
                path: str | None = None) -> DataFrame:
    """Stream envelope records of ``topics`` from the earliest available position.

    ``transport='kafka'`` subscribes through Spark's Kafka source (options such as
    ``kafka.bootstrap.servers`` are passed through).  ``transport='files'`` reads
    Parquet files in the envelope schema from ``path`` and keeps the listed topics.
    """
    opts = dict(options or {})
    if transport == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", ",".join(topics))
        reader = reader.option("startingOffsets", opts.pop("startingOffsets", "earliest"))
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    if transport == "files":
        if path is None:
            raise ValueError("the files transport needs a path")
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.parquet(path).where(F.col("topic").isin(*topics))
    raise ValueError(f"unknown transport {transport!r}")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id; redelivered copies are identical, so any copy will do."""
    return records.dropDuplicates(RECORD_ID)


def decode(records: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 to text; NULL stays NULL."""
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def decoded_records(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """De-duplicated, decoded records, optionally of some topics only (filter pushed to the scan)."""
    src = records if topics is None else records.where(F.col("topic").isin(*topics))
    # Copies are identical rows, so distinct() finds them by hash aggregation, without sorting the values.
    return decode(src).distinct()


def on_time_records(records: DataFrame, topics: list[str] | None = None, lateness: str = DEFAULT_LATENESS,
                    chunk: int = OFFSET_CHUNK, before: DataFrame | None = None) -> DataFrame:
    """De-duplicated, decoded records without the late ones (see the module notes).

    ``before`` tells how far each topic partition was read earlier (``read_so_far``):
    records at offsets read then are repeated deliveries, and the greatest timestamp
    counts for those that follow.
    """
    src = records if topics is None else records.where(F.col("topic").isin(*topics))
    part = ["topic", "partition"]
    keyed = src.withColumn("__chunk", F.floor(F.col("offset") / F.lit(chunk)))
    # One shuffle on (topic, partition, chunk) serves both the de-duplication and the in-chunk window.
    distinct = keyed.repartition(*part, "__chunk").dropDuplicates([*part, "__chunk", "offset"])
    # Copies cannot change a maximum, so chunk maxima aggregate straight from the scan (map-side partial).
    chunk_max = keyed.groupBy(*part, "__chunk").agg(F.max("timestamp").alias("__chunk_max"))
    earlier = Window.partitionBy(*part).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = chunk_max.select(*part, "__chunk", F.max("__chunk_max").over(earlier).alias("__before_chunk"))
    within = Window.partitionBy(*part, "__chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = distinct.withColumn("__before_in_chunk", F.max("timestamp").over(within))
    joined = with_prior.join(before_chunk, [*part, "__chunk"], "left")
    prior = F.greatest(F.col("__before_chunk"), F.col("__before_in_chunk"))
    if before is not None:
        # One row per topic partition.
        joined = joined.join(F.broadcast(before), part, "left")
        joined = joined.where(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset")))
        prior = F.greatest(prior, F.col("greatest"))
    late = F.col("timestamp") < prior - F.expr(f"INTERVAL {lateness}")
    kept = joined.where(prior.isNull() | ~late)
    return decode(kept)


def read_so_far(records: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``(topic, partition, greatest, last_offset)``: greatest timestamp and offset of each topic partition, ``before`` included."""
    read = records.select("topic", "partition", F.col("timestamp").alias("greatest"), F.col("offset").alias("last_offset"))
    if before is not None:
        read = read.unionByName(before)
    return read.groupBy("topic", "partition").agg(F.max("greatest").alias("greatest"), F.max("last_offset").alias("last_offset"))
