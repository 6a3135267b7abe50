"""Loading the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.fixpoint import BROADCAST_ROWS, write_round_table


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``(file, line_no, line)``, line numbers from 1 in each file.

    Large files are read in splits by many tasks.  The lines of each split are counted
    first; running sums over a file's splits then give the number of each line.  Only a
    line feed ends a line, and a final one does not make an extra line.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    splits = write_round_table(lines.groupBy("file", "split").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    if splits.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    return lines.join(before, ["file", "split"]).select("file", (F.col("id") + F.col("shift")).alias("line_no"), "line")
