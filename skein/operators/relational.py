"""Relational building blocks: nesting children under parents, record pairs, filtered counts.

All of them are compositions of joins and aggregations that Catalyst plans;
none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_children(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    name: str,
    sort_by: Sequence[str],
) -> DataFrame:
    """Left-join ``child`` rows to ``parent`` rows and nest them as an array column ``name``.

    Equivalent to ``parent LEFT JOIN child GROUP BY <all parent columns>`` with
    ``collect_list(struct(child.*))``: identical parent rows merge, every joined row
    contributes one element, and a parent without children gets one element whose
    fields are all NULL.  Elements are sorted by ``sort_by`` (NULLs first).

    The plan aggregates each side before joining: children are collected per key
    (with map-side partial aggregation) and parents are counted per distinct row,
    so a key with many children is joined once instead of once per parent copy,
    and the join never multiplies rows.
    """
    child_cols = child.columns
    order_struct = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(sort_by)], F.struct(*child_cols).alias("row"))
    grouped_children = child.groupBy(F.col(child_key).alias("__key")).agg(
        F.sort_array(F.collect_list(order_struct)).alias("__sorted")
    )
    parent_cols = parent.columns
    parents = parent.groupBy(*parent_cols).agg(F.count(F.lit(1)).alias("__copies"))
    joined = parents.join(grouped_children, parents[parent_key] == grouped_children["__key"], "left")
    empty_row = F.struct(*[F.lit(None).cast(child.schema[c].dataType).alias(c) for c in child_cols])
    elements = F.coalesce(F.transform("__sorted", lambda e: e["row"]), F.array(empty_row))
    repeated = F.flatten(F.transform(elements, lambda e: F.array_repeat(e, F.col("__copies").cast("int"))))
    return joined.select(*[parents[c] for c in parent_cols], repeated.alias(name))


def pair_records(left: DataFrame, right: DataFrame, condition_cols: tuple[str, str], how: str = "left",
                 left_name: str = "_1", right_name: str = "_2") -> DataFrame:
    """Join two datasets keeping each side whole as one struct column.

    With ``how='left'`` an unmatched left record pairs with a NULL right struct,
    not a struct of NULLs.  The structs are built after the join so that the
    key comparison stays a plain equi-join on columns.
    """
    lkey, rkey = condition_cols
    l_cols, r_cols = left.columns, right.columns
    l = left.select(*[F.col(c).alias(f"l__{c}") for c in l_cols])
    r = right.select(*[F.col(c).alias(f"r__{c}") for c in r_cols], F.lit(True).alias("r__present"))
    joined = l.join(r, F.col(f"l__{lkey}") == F.col(f"r__{rkey}"), how)
    right_struct = F.when(F.col("r__present").isNotNull(), F.struct(*[F.col(f"r__{c}").alias(c) for c in r_cols]))
    return joined.select(
        F.struct(*[F.col(f"l__{c}").alias(c) for c in l_cols]).alias(left_name),
        right_struct.alias(right_name),
    )


def join_multiplicity(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` with ``matches``: how many rows a left outer join would give for each (at least 1).

    The right side is counted per key first (partial aggregation), so the join
    carries one row per key however skewed the right side is.
    """
    counts = right.groupBy(F.col(right_key).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    joined = left.join(counts, left[left_key] == counts["__key"], "left")
    return joined.select(*[left[c] for c in left.columns], F.coalesce(F.col("__n"), F.lit(1)).alias("matches"))


def count_by(df: DataFrame, keys: Sequence[str], where: Column | None = None, name: str = "count") -> DataFrame:
    """Rows per key combination, optionally after a filter."""
    src = df if where is None else df.where(where)
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose ``col`` lies in ``[lo, hi]``; NULL fails."""
    return df.where(F.col(col).between(lo, hi))


def last_per_key(df: DataFrame, keys: Sequence[str], order: str, value_cols: Sequence[str]) -> DataFrame:
    """For every key, the values of the row with the greatest ``order`` (one row per key; NULL keys are keys too)."""
    latest = F.max_by(F.struct(*value_cols), F.col(order))
    return df.groupBy(*keys).agg(latest.alias("__latest")).select(*keys, "__latest.*")


def fields_to_record(df: DataFrame, col: str, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The first ``len(names)`` items of list column ``col`` as named string fields.

    Returns ``(records, rejects)``; a row whose list is shorter is rejected instead of failing the job.
    """
    short = F.size(F.col(col)) < len(names)
    kept = df.where(~short).select("*", *[F.get(F.col(col), i).alias(n) for i, n in enumerate(names)]).drop(col)
    rejects = df.where(short).withColumn("reason", F.lit(f"fewer than {len(names)} fields"))
    return kept, rejects


def sort_by_value(df: DataFrame, value: str, key: str, ascending: bool = True) -> DataFrame:
    """Rows ordered by ``value``, ties broken by ``key`` so the order is total."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    return df.orderBy(order, F.col(key).asc())
