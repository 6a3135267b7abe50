"""Token operators: one row per token, numeric tokens, token sums and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.text import is_ascii_number


def explode_tokens(df: DataFrame, tokens: Column, keep: Sequence[str], pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per element of ``tokens`` with its 1-based position and the ``keep`` columns."""
    exploded = df.select(*keep, F.posexplode(tokens).alias("__pos", token))
    return exploded.select(*keep, (F.col("__pos") + 1).cast("int").alias(pos), token)


def numeric_tokens(tokens: DataFrame, token: str = "token", number: str = "number") -> DataFrame:
    """Rows whose token is an ASCII number, with its value as bigint (the token column dropped)."""
    t = F.col(token)
    kept = tokens.where(is_ascii_number(t))
    return kept.withColumn(number, t.cast("bigint")).drop(token)


def exact_sum(df: DataFrame, col: str, name: str) -> DataFrame:
    """Global sum of a bigint column without overflow in the partial sums: decimal(38,0) accumulation.

    One row; NULL when there is no value.  A total beyond the bigint range becomes NULL.
    """
    return df.agg(F.sum(F.col(col).cast("decimal(38,0)")).try_cast("bigint").alias(name))


def token_counts(tokens: DataFrame, token: str = "token", word: str = "word", keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each token (per ``keys``), counted with map-side partial aggregation."""
    return tokens.groupBy(*keys, F.col(token).alias(word)).agg(F.count(F.lit(1)).alias("count"))
