"""Tab-separated facts ``subject<TAB>predicate<TAB>object`` from raw lines, with a reject path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classify_fact_lines(lines: DataFrame) -> DataFrame:
    """Non-empty, non-comment lines with their fields and ``reason`` (NULL when the line is kept)."""
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    body = lines.select("file", "line_no", line.alias("line")).where((F.col("line") != "") & ~F.col("line").startswith("#"))
    fields = F.split(F.col("line"), "\t", -1)
    return body.select(
        "file", "line_no", "line",
        F.get(fields, 0).alias("s"), F.get(fields, 1).alias("p"), F.get(fields, 2).alias("o"),
        F.when(F.size(fields) < 3, F.concat(F.lit("expected 3 tab-separated fields, found "), F.size(fields).cast("string"))).alias("reason"),
    )


def read_facts(lines: DataFrame) -> DataFrame:
    """``(file, line_no, s, p, o)`` per kept line; fields kept exactly, extra fields ignored."""
    return classify_fact_lines(lines).where(F.col("reason").isNull()).select("file", "line_no", "s", "p", "o")


def fact_rejects(lines: DataFrame) -> DataFrame:
    return classify_fact_lines(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def read_triples_tsv(spark, path: str) -> DataFrame:
    """Facts from tab-separated text files under ``path``."""
    from skein.sources.tables import read_lines

    return read_facts(read_lines(spark, path))
