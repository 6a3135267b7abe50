"""Jobs over the log topics ``app_logs`` and ``peg_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.json import is_json_object
from skein.functions.time import format_date, ordinal, to_iso_offset, to_rfc3339_utc, utc_date
from skein.operators.windows import windowed_count
from skein.sinks import search
from skein.sources import logs as lg
from skein.sources import topics as tp
from skein.session import scratch_path
from skein.sources.tables import load_table

LOG_TOPICS = ["app_logs", "peg_logs"]
LOCAL_ZONE = "America/New_York"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "topic_records")


def decode_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log events of both log topics; records that do not decode are left to ``log_rejects``."""
    return lg.decode_logs(tp.decoded_records(_records(spark, folder), LOG_TOPICS))


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Log records that are not JSON objects or carry another level, with the reason."""
    return lg.log_rejects(tp.decoded_records(_records(spark, folder), LOG_TOPICS))


def level_window_counts(events: DataFrame, length: str = "1 minute") -> DataFrame:
    """Events per (app, level) in epoch-aligned windows of the record time; a NULL app is its own group."""
    counts = windowed_count(events, ["app", "level"], "timestamp", length)
    return counts.select("app", "level", "start", "end", "count")


def log_level_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    on_time = tp.on_time_records(_records(spark, folder), LOG_TOPICS)
    return level_window_counts(lg.decode_logs(on_time, keep_record_time=True))


def hourly_error_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and hour of record time: events, ERROR events and their share."""
    events = lg.decode_logs(tp.decoded_records(_records(spark, folder), LOG_TOPICS), keep_record_time=True)
    hourly = events.groupBy("hostname", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count(F.when(F.col("level") == "ERROR", F.lit(1))).alias("errors"),
    )
    return hourly.select(
        "hostname", F.col("w.start").alias("hour_start"), "logs", "errors",
        (F.col("errors") / F.col("logs")).alias("error_share"),
    )


def incidents(errors: DataFrame, quiet: str = "30 minutes") -> DataFrame:
    """Group ``errors`` (app, timestamp, hostname) into incidents separated by more than ``quiet``.

    Errors are first grouped within each app and day, so a busy app spreads over
    many tasks; groups that touch across midnight are then joined, of which there
    are few.
    """
    def grouped(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        in_time = Window.partitionBy(*keys).orderBy(start)
        apart = F.col(start) > F.lag(end).over(in_time) + F.expr(f"INTERVAL {quiet}")
        return rows.withColumn("__new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
            "__nth", F.sum("__new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))

    daily = grouped(errors.withColumn("__day", F.unix_date(utc_date(F.col("timestamp")))), ["app", "__day"], "timestamp", "timestamp")
    parts = daily.groupBy("app", "__day", "__nth").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count("*").alias("errors"), F.collect_set("hostname").alias("hosts"))
    return grouped(parts.drop("__nth"), ["app"], "start", "end").groupBy("app", "__nth").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("errors").alias("errors"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hosts")))).cast("bigint").alias("hosts")).drop("__nth")


def error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of every application: runs of ERROR events with at most 30 minutes between neighbours."""
    events = lg.decode_logs(tp.decoded_records(_records(spark, folder), LOG_TOPICS), keep_record_time=True)
    return incidents(events.where(F.col("level") == "ERROR"))


def log_time_formats(spark: SparkSession, folder: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each event time as RFC 3339 in UTC and as local ISO time with offset in ``zone``."""
    events = decode_logs(spark, folder).where(F.col("ts").isNotNull())
    return events.select(
        "topic", "partition", "offset",
        to_rfc3339_utc(F.col("ts")).alias("rfc3339"),
        to_iso_offset(F.col("ts"), zone).alias("local_iso"),
    )


def log_day_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the event times: ``dd/MM/yyyy`` text, ordinal day of month and event count."""
    days = decode_logs(spark, folder).where(F.col("ts").isNotNull()).select(utc_date(F.col("ts")).alias("day"))
    counted = days.groupBy("day").agg(F.count(F.lit(1)).alias("logs"))
    return counted.select(
        "day", format_date(F.col("day")).alias("day_text"), ordinal(F.dayofmonth("day")).alias("ordinal"), "logs"
    )


def app_log_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents for every app_logs record holding a JSON object, keys ignored."""
    decoded = tp.decoded_records(_records(spark, folder), ["app_logs"])
    return search.append_documents(decoded.where(is_json_object(F.col("value"))), "app_logs", "app")


def app_log_index(spark: SparkSession, folder: str) -> DataFrame:
    """App-log documents, written as bulk files to a fresh folder and returned."""
    docs = app_log_documents(spark, folder)
    search.write_bulk_files(docs, scratch_path(spark, "app-log-bulk"))
    return docs


def peg_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Documents keyed by session key; the record with the greatest offset per key wins."""
    decoded = tp.decoded_records(_records(spark, folder), ["peg_logs"])
    return search.upsert_documents(decoded.where(is_json_object(F.col("value"))), "peg_logs", "peg")


_JSON_OBJECT = "(case when json_valid(value) then json_type(value) = 'OBJECT' else false end)"

# DuckDB: decoded log events of both log topics.
DECODE_LOGS_SQL = rf"""
with d as (
  select distinct topic, "partition", "offset", decode(key) as key, decode(value) as value
  from topic_records where topic in ('app_logs', 'peg_logs')
), o as (select * from d where {_JSON_OBJECT}),
m as (
  select topic, "partition", "offset", key,
    json_extract_string(value, '$.timestamp') as t, json_extract_string(value, '$.version') as v,
    json_extract_string(value, '$.message') as message, json_extract_string(value, '$.logger_name') as logger_name,
    json_extract_string(value, '$.thread_name') as thread_name, json_extract_string(value, '$.level') as level,
    json_extract_string(value, '$.level_value') as lv, json_extract_string(value, '$.HOSTNAME') as hostname,
    json_extract_string(value, '$.app') as app
  from o
)
select topic, "partition", "offset", key,
  case when regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
       then try_strptime(replace(t, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') end as ts,
  case when regexp_full_match(v, '-?[0-9]+') then try_cast(v as integer) end as version,
  message, logger_name, thread_name, level,
  case when regexp_full_match(lv, '-?[0-9]+') then try_cast(lv as bigint) end as level_value,
  hostname, app
from m where level in ('ERROR', 'WARN', 'INFO', 'DEBUG', 'TRACE')
"""

HOURLY_ERROR_SHARE_SQL = rf"""
with d as (
  select distinct topic, "partition", "offset", decode(value) as value, "timestamp"
  from topic_records where topic in ('app_logs', 'peg_logs')
), o as (select * from d where {_JSON_OBJECT}),
e as (select json_extract_string(value, '$.HOSTNAME') as hostname, json_extract_string(value, '$.level') as level, "timestamp" from o)
select hostname, time_bucket(interval 1 hour, "timestamp", timestamptz '1970-01-01 00:00:00+00') as hour_start,
       count(*) as logs, count(*) filter (where level = 'ERROR') as errors,
       count(*) filter (where level = 'ERROR') / count(*) as error_share
from e where level in ('ERROR', 'WARN', 'INFO', 'DEBUG', 'TRACE') group by all
"""

LOG_LEVEL_WINDOW_COUNTS_SQL = rf"""
with d as (
  select distinct topic, "partition", "offset", decode(value) as value, "timestamp"
  from topic_records where topic in ('app_logs', 'peg_logs')
), m as (
  select *, max("timestamp") over (partition by topic, "partition" order by "offset"
                                   rows between unbounded preceding and 1 preceding) as prior from d
), o as (select * from m where (prior is null or "timestamp" >= prior - interval 1 day) and {_JSON_OBJECT}),
e as (select json_extract_string(value, '$.app') as app, json_extract_string(value, '$.level') as level, "timestamp" from o)
select app, level, time_bucket(interval 1 minute, "timestamp", timestamptz '1970-01-01 00:00:00+00') as start,
       time_bucket(interval 1 minute, "timestamp", timestamptz '1970-01-01 00:00:00+00') + interval 1 minute as "end",
       count(*) as count
from e where level in ('ERROR', 'WARN', 'INFO', 'DEBUG', 'TRACE') group by all
"""

LOG_DAY_LABELS_SQL = f"""
select cast(ts at time zone 'UTC' as date) as day, strftime(cast(ts at time zone 'UTC' as date), '%d/%m/%Y') as day_text,
       cast(day(cast(ts at time zone 'UTC' as date)) as varchar) ||
       case when day(cast(ts at time zone 'UTC' as date)) in (11, 12, 13) then 'th'
            when day(cast(ts at time zone 'UTC' as date)) % 10 = 1 then 'st'
            when day(cast(ts at time zone 'UTC' as date)) % 10 = 2 then 'nd'
            when day(cast(ts at time zone 'UTC' as date)) % 10 = 3 then 'rd' else 'th' end as ordinal,
       count(*) as logs
from ({DECODE_LOGS_SQL}) where ts is not null group by all
"""

APP_LOG_INDEX_SQL = rf"""
select distinct topic || '+' || "partition" || '+' || "offset" as doc_id, 'app_logs' as "index", 'app' as doc_type,
       decode(value) as body
from topic_records where topic = 'app_logs' and
  (case when json_valid(decode(value)) then json_type(decode(value)) = 'OBJECT' else false end)
"""

PEG_LOG_UPSERT_SQL = rf"""
with d as (
  select distinct "offset", decode(key) as key, decode(value) as value from topic_records where topic = 'peg_logs'
)
select key as doc_id, 'peg_logs' as "index", 'peg' as doc_type, arg_max(value, "offset") as body, max("offset") as "offset"
from d where key is not null and key <> '' and {_JSON_OBJECT} group by key
"""

LOG_TIME_FORMATS_SQL = f"""
with e as (select topic, "partition", "offset", ts from ({DECODE_LOGS_SQL}) where ts is not null),
f as (
  select *, ts at time zone 'America/New_York' as local, ts at time zone 'UTC' as utc,
         rtrim(lpad(cast(epoch_us(ts) % 1000000 as varchar), 6, '0'), '0') as frac
  from e
), o as (select *, cast(epoch(local) - epoch(utc) as bigint) as off from f)
select topic, "partition", "offset",
  strftime(utc, '%Y-%m-%dT%H:%M:%S') || 'Z' as rfc3339,
  strftime(local, '%Y-%m-%dT%H:%M:%S') || (case when frac = '' then '' else '.' || frac end) ||
  (case when off < 0 then '-' else '+' end) || lpad(cast(abs(off) // 3600 as varchar), 2, '0') || ':' ||
  lpad(cast((abs(off) % 3600) // 60 as varchar), 2, '0') as local_iso
from o
"""

LOG_REJECTS_SQL = rf"""
with d as (
  select distinct topic, "partition", "offset", decode(value) as value
  from topic_records where topic in ('app_logs', 'peg_logs')
), c as (select *, {_JSON_OBJECT} as obj from d),
l as (select *, case when obj then json_extract_string(value, '$.level') end as level from c)
select topic, "partition", "offset",
  case when not obj then 'value is not a JSON object' when level is null then 'missing level'
       else 'unknown level ' || level end as reason,
  value as payload
from l where not obj or level is null or level not in ('ERROR', 'WARN', 'INFO', 'DEBUG', 'TRACE')
"""

ERROR_INCIDENTS_SQL = rf"""
with d as (
  select distinct topic, "partition", "offset", decode(value) as value, "timestamp" as t
  from topic_records where topic in ('app_logs', 'peg_logs')
), e as (select json_extract_string(value, '$.app') as app, json_extract_string(value, '$.HOSTNAME') as host, t
         from d where {_JSON_OBJECT} and json_extract_string(value, '$.level') = 'ERROR'),
g as (select *, coalesce(t > lag(t) over w + interval 30 minute, true)::int as fresh from e window w as (partition by app order by t)),
n as (select *, sum(fresh) over (partition by app order by t) as nth from g)
select app, min(t) as start, max(t) as "end", count(*) as errors, count(distinct host) as hosts from n group by app, nth
"""
