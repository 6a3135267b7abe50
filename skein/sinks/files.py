"""File sinks: JSON lines and append-only reject folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, path: str, order_by: Sequence[str] | None = None, single_file: bool = False) -> None:
    """Write ``df`` as JSON lines to ``path``, replacing what is there.

    ``order_by`` sorts globally (range partitioning), so part files follow the
    order one after another.  ``single_file`` funnels everything through one
    writer task and is only for small outputs.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the folder ``path``; existing files are never overwritten."""
    df.write.mode("append").format(fmt).save(path)
