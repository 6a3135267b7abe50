"""Event-time window aggregation and routing, usable on static and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def windowed_count(df: DataFrame, keys: Sequence[str | Column], ts: str, length: str = "5 seconds",
                   advance: str | None = None, count_name: str = "count") -> DataFrame:
    """Rows per key in epoch-aligned windows ``[start, end)`` of ``ts``.

    ``advance`` makes hopping windows; ``None`` (or an advance equal to the length,
    or the zero advance that means tumbling) gives tumbling windows.  Output:
    the keys, ``start``, ``end`` and the count.
    """
    if advance is None or advance.strip().startswith("0"):
        window = F.window(ts, length)
    else:
        window = F.window(ts, length, advance)
    grouped = df.groupBy(window.alias("__w"), *keys).agg(F.count(F.lit(1)).alias(count_name))
    key_names = [k if isinstance(k, str) else k._jc.toString() for k in keys]
    return grouped.select(*key_names, F.col("__w.start").alias("start"), F.col("__w.end").alias("end"), count_name)


def route(df: DataFrame, branches: Sequence[tuple[Column, str]], column: str = "topic") -> DataFrame:
    """Tag each row with the target of the first branch whose predicate holds; rows matching none are dropped."""
    target = F.lit(None).cast("string")
    for predicate, name in reversed(branches):
        target = F.when(predicate, F.lit(name)).otherwise(target)
    return df.withColumn(column, target).where(F.col(column).isNotNull())
