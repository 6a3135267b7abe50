"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import scratch_path

#: Rows up to which a table of a few small columns is broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared scratch folder and read it back.

    Cuts the lineage, so a lost executor costs only the tasks of the current
    step, and gives generated ids that no later step can see differently.  Such tables
    are read once or twice, so they are packed tightly.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if its counted rows are at most ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df
