"""N-Triples lines ``(file, line_no, line)`` to triple rows, with a reject path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.extract import extract_once
from skein.functions.rdf import TRIPLE_COLUMNS, is_skipped, strip_cr, triple_from_parts, triple_parts


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-skipped lines with the parsed triple struct ``t`` (NULL when the line is invalid)."""
    line = strip_cr(F.col("line"))
    body = lines.select("file", "line_no", line.alias("line")).where(~is_skipped(F.col("line")))
    # Two projections: the line is matched once, then fields are read from the captured parts.
    matched = extract_once(body, __parts=triple_parts(F.col("line")))
    return matched.select("file", "line_no", "line", triple_from_parts(F.col("__parts")).alias("t"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per valid line: ``(file, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang)``."""
    classified = classify_lines(lines)
    return classified.where(F.col("t").isNotNull()).select("file", "line_no", *[F.col(f"t.{c}").alias(c) for c in TRIPLE_COLUMNS])


def rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines: ``(file, line_no, line, reason)``."""
    classified = classify_lines(lines)
    return classified.where(F.col("t").isNull()).select(
        "file", "line_no", "line", F.lit("not a valid N-Triples statement").alias("reason")
    )


def graph(lines: DataFrame) -> DataFrame:
    """The set of distinct triples over the seven triple columns."""
    return parse_lines(lines).select(*TRIPLE_COLUMNS).distinct()


def read_ntriples(spark, path: str) -> DataFrame:
    """Triple rows from N-Triples text files under ``path``."""
    from skein.sources.tables import read_lines

    return parse_lines(read_lines(spark, path))
