"""Computing expensive per-row extractions once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extract_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, produced by a one-row generator.

    Filters on values derived from these columns (such as "the line is valid")
    would otherwise be pushed below the projection and re-run the expensive
    matching once per reference; a generator's output cannot be pushed through,
    so each line is matched exactly once.
    """
    packed = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
