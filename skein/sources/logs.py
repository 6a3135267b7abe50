"""Structured log events carried as JSON in topic records.

A value decodes when it is a JSON object whose ``level`` is one of the five
levels, spelled exactly.  Members map to columns by their JSON names
(``timestamp`` becomes ``ts``, ``HOSTNAME`` becomes ``hostname``); unknown
members are ignored and missing ones are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.csv import strict_integer
from skein.functions.extract import extract_once
from skein.functions.json import is_json_object, json_fields_as_text

# The five log levels, most severe first.
LEVELS = ["ERROR", "WARN", "INFO", "DEBUG", "TRACE"]
JSON_MEMBERS = ["timestamp", "version", "message", "logger_name", "thread_name", "level", "level_value", "HOSTNAME", "app"]
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})\z"
LOG_COLUMNS = ["topic", "partition", "offset", "key", "ts", "version", "message", "logger_name", "thread_name",
               "level", "level_value", "hostname", "app"]


def parse_log_time(text):
    """Instant from ``yyyy-MM-dd'T'HH:mm:ss.SSS`` plus ``Z`` or ``±HH:MM``; any other form gives NULL."""
    return F.when(text.rlike(TS_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))


def _with_members(decoded: DataFrame) -> DataFrame:
    obj = is_json_object(F.col("value"))
    return extract_once(decoded, __object=obj, __m=F.when(obj, json_fields_as_text(F.col("value"), JSON_MEMBERS)))


def classify_logs(decoded: DataFrame) -> DataFrame:
    """Typed log columns plus ``reason``: NULL for a decoded event, else why it was quarantined."""
    m = _with_members(decoded)
    level = F.col("__m.level")
    reason = (
        F.when(~F.col("__object"), F.lit("value is not a JSON object"))
        .when(level.isNull(), F.lit("missing level"))
        .when(~level.isin(*LEVELS), F.concat(F.lit("unknown level "), level))
    )
    return m.select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        parse_log_time(F.col("__m.timestamp")).alias("ts"),
        strict_integer(F.col("__m.version"), "int").alias("version"),
        F.col("__m.message").alias("message"),
        F.col("__m.logger_name").alias("logger_name"),
        F.col("__m.thread_name").alias("thread_name"),
        level.alias("level"),
        strict_integer(F.col("__m.level_value"), "bigint").alias("level_value"),
        F.col("__m.HOSTNAME").alias("hostname"),
        F.col("__m.app").alias("app"),
        reason.alias("reason"),
    )


def decode_logs(decoded: DataFrame, keep_record_time: bool = False) -> DataFrame:
    """Decoded log events; with ``keep_record_time`` the envelope ``timestamp`` is kept too."""
    kept = classify_logs(decoded).where(F.col("reason").isNull())
    extra = ["timestamp"] if keep_record_time else []
    return kept.select(*LOG_COLUMNS, *extra)


def log_rejects(decoded: DataFrame) -> DataFrame:
    """Quarantined records: ``(topic, partition, offset, reason, payload)``."""
    bad = classify_logs(decoded).where(F.col("reason").isNotNull())
    return bad.select("topic", "partition", "offset", "reason", F.col("value").alias("payload"))


def format_logs(events: DataFrame) -> DataFrame:
    """Log events back to JSON text with their JSON member names (``value`` column)."""
    body = F.struct(
        F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("timestamp"), "version", "message",
        "logger_name", "thread_name", "level", "level_value", F.col("hostname").alias("HOSTNAME"), "app",
    )
    return events.select(F.to_json(body).alias("value"))
