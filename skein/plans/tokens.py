"""Jobs over slash-separated token lines ``token_lines(line_id, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import split_literal
from skein.operators.tokens import exact_sum, explode_tokens, numeric_tokens
from skein.sources.tables import load_table


def slash_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``/``-separated token of each non-NULL value, with its 1-based position."""
    lines = load_table(spark, folder, "token_lines").where(F.col("value").isNotNull())
    return explode_tokens(lines, split_literal(F.col("value"), "/"), keep=["line_id"])


def numeric_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens made only of ASCII digits that fit a bigint, with their values."""
    return numeric_tokens(slash_tokens(spark, folder))


def numeric_token_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of every numeric token over the whole table (one row, NULL when there is none)."""
    return exact_sum(numeric_token_rows(spark, folder), "number", "total")


# DuckDB: tokens with 1-based positions (string_split keeps every empty token).
SLASH_TOKENS_SQL = r"""
select line_id, cast(pos as integer) as pos, token
from (select line_id, unnest(string_split(value, '/')) as token,
             unnest(generate_series(1, len(string_split(value, '/')))) as pos
      from token_lines where value is not null)
"""

NUMERIC_TOKENS_SQL = f"""
select line_id, pos, cast(token as bigint) as number
from ({SLASH_TOKENS_SQL})
where regexp_full_match(token, '[0-9]+') and try_cast(token as bigint) is not null
"""

NUMERIC_TOKEN_SUM_SQL = f"select try_cast(sum(cast(number as hugeint)) as bigint) as total from ({NUMERIC_TOKENS_SQL})"
