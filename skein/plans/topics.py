"""Jobs over message-bus records ``topic_records``: bookkeeping and product counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.json import is_json_object, json_fields_as_text, to_compact_json
from skein.functions.csv import strict_integer
from skein.functions.time import time_of_day
from skein.operators.windows import windowed_count
from skein.sources import topics as tp
from skein.sources.tables import load_table

TOPICS = ["words", "products", "app_logs", "peg_logs"]
TRACKED_PRODUCTS = [123, 124, 125]


def records(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "topic_records")


def decode_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the four topics once, key and value as text."""
    return tp.decoded_records(records(spark, folder), TOPICS)


def topic_partition_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct records, offset range and time range."""
    distinct = tp.distinct_records(records(spark, folder).select("topic", "partition", "offset", "timestamp"))
    return distinct.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids delivered more than once, with the number of copies."""
    ids = records(spark, folder).select(*tp.RECORD_ID)
    return ids.groupBy(*tp.RECORD_ID).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def undecodable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, records whose value cannot be decoded (always one row per topic)."""
    decoded = decode_topic_records(spark, folder)
    value = F.col("value")
    bad = F.when(F.col("topic") == "words", value.isNull()).otherwise(~is_json_object(value))
    counts = decoded.groupBy("topic").agg(F.count(F.when(bad, F.lit(1))).alias("bad"))
    spark_topics = decoded.sparkSession.createDataFrame([(t,) for t in TOPICS], "topic string")
    return spark_topics.join(counts, "topic", "left").select("topic", F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"))


def decode_products(decoded: DataFrame) -> DataFrame:
    """Product records whose value is a JSON object, with the integer id (NULL when not an int)."""
    objects = decoded.where(is_json_object(F.col("value")))
    id_text = json_fields_as_text(F.col("value"), ["id"])["id"]
    return objects.withColumn("id", strict_integer(id_text, "int"))


def product_id_decode(spark: SparkSession, folder: str) -> DataFrame:
    decoded = tp.decoded_records(records(spark, folder), ["products"])
    return decode_products(decoded).select("partition", "offset", "id")


def product_window_counts(on_time: DataFrame, ids: list[int] = TRACKED_PRODUCTS, length: str = "5 seconds") -> DataFrame:
    """Counts of the tracked ids per epoch-aligned window, with times of day in UTC.

    The id filter runs before the aggregation, so state and shuffle hold only the tracked ids.
    """
    products = decode_products(on_time).where(F.col("id").isin(*ids))
    counts = windowed_count(products, ["id"], "timestamp", length)
    return counts.select(
        "id", "count", "start",
        time_of_day(F.col("start")).alias("windowStart"),
        time_of_day(F.col("end")).alias("windowEnd"),
    )


def windowed_product_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final counts of products 123, 124 and 125 in 5-second windows of record time; late records skipped."""
    return product_window_counts(tp.on_time_records(records(spark, folder), ["products"]))


def status_messages(counts: DataFrame) -> DataFrame:
    """Output-topic messages: a 4-byte big-endian id key and a compact JSON value."""
    key = F.unhex(F.substring(F.lpad(F.hex(F.col("id").cast("int")), 8, "0"), -8, 8))
    value = to_compact_json(F.col("id"), F.col("count"), F.col("windowStart"), F.col("windowEnd"))
    return counts.select("start", key.alias("key"), value.alias("value"))


def product_status_messages(spark: SparkSession, folder: str) -> DataFrame:
    return status_messages(windowed_product_count(spark, folder))


# DuckDB: de-duplicated, decoded records.
DECODED_RECORDS_SQL = r"""
select distinct topic, "partition", "offset", decode(key) as key, decode(value) as value, "timestamp"
from topic_records where topic in ('words', 'products', 'app_logs', 'peg_logs')
"""

TOPIC_PARTITION_EXTENT_SQL = r"""
select topic, "partition", count(distinct "offset") as records, min("offset") as first_offset,
       max("offset") as last_offset, min("timestamp") as first_time, max("timestamp") as last_time
from topic_records group by topic, "partition"
"""

REDELIVERED_RECORDS_SQL = r"""
select topic, "partition", "offset", count(*) as copies from topic_records
group by topic, "partition", "offset" having count(*) > 1
"""

# DuckDB: records that survive the one-day late rule.
ON_TIME_RECORDS_SQL = f"""
with d as ({DECODED_RECORDS_SQL}),
m as (select *, max("timestamp") over (partition by topic, "partition" order by "offset"
                                       rows between unbounded preceding and 1 preceding) as prior from d)
select topic, "partition", "offset", key, value, "timestamp" from m
where prior is null or "timestamp" >= prior - interval 1 day
"""

PRODUCT_ID_DECODE_SQL = f"""
select "partition", "offset",
  case when regexp_full_match(coalesce(json_extract_string(value, '$.id'), ''), '-?[0-9]+')
       then try_cast(json_extract_string(value, '$.id') as integer) end as id
from ({DECODED_RECORDS_SQL}) where topic = 'products' and (case when json_valid(value) then json_type(value) = 'OBJECT' else false end)
"""

WINDOWED_PRODUCT_COUNT_SQL = f"""
with p as (
  select "timestamp",
    case when json_valid(value) and regexp_full_match(coalesce(json_extract_string(value, '$.id'), ''), '-?[0-9]+')
         then try_cast(json_extract_string(value, '$.id') as integer) end as id
  from ({ON_TIME_RECORDS_SQL}) where topic = 'products' and (case when json_valid(value) then json_type(value) = 'OBJECT' else false end)
)
select id, count(*) as count, time_bucket(interval 5 second, "timestamp", timestamptz '1970-01-01 00:00:00+00') as start,
       strftime(time_bucket(interval 5 second, "timestamp", timestamptz '1970-01-01 00:00:00+00') at time zone 'UTC', '%H:%M:%S') as windowStart,
       strftime((time_bucket(interval 5 second, "timestamp", timestamptz '1970-01-01 00:00:00+00') + interval 5 second) at time zone 'UTC', '%H:%M:%S') as windowEnd
from p where id in (123, 124, 125) group by all
"""

UNDECODABLE_RECORDS_SQL = f"""
with t(topic) as (values ('words'), ('products'), ('app_logs'), ('peg_logs')),
d as ({DECODED_RECORDS_SQL})
select t.topic, count(d.topic)::bigint as bad
from t left join d on d.topic = t.topic and (case when d.topic = 'words' then d.value is null
     else (d.value is null or not (case when json_valid(d.value) then json_type(d.value) = 'OBJECT' else false end)) end)
group by t.topic
"""

PRODUCT_STATUS_MESSAGES_SQL = f"""
select start, from_hex(lpad(hex(id), 8, '0')) as key,
       '{{"id":' || id || ',"count":' || count || ',"windowStart":"' || windowStart || '","windowEnd":"' || windowEnd || '"}}' as value
from ({WINDOWED_PRODUCT_COUNT_SQL})
"""
