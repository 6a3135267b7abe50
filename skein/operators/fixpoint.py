"""Driver loops for iterative jobs, with lineage cut through written round tables.

Catalyst has no recursion over data that may hold cycles, so iterative jobs run
a short driver loop.  Every round's result is materialised; every few rounds it
is written as a Parquet table under the shared folder named by
``spark.checkpoint.dir`` and read back, so the plan stays short, a lost
executor recomputes at most a few rounds, and the optimizer sees the real size
of the round's data (a checkpointed DataFrame keeps the size estimate of the
plan it came from, and those estimates compound round after round).  The driver
only ever receives one number per round.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import scratch_path


class FixpointNotReached(RuntimeError):
    """Raised when an iteration cap is hit; a partial result is never returned."""


def _new_table(df: DataFrame) -> str:
    """The path of a new Parquet table under the checkpoint root that holds ``df``, packed tightly, as a loop writes many."""
    path = scratch_path(df.sparkSession, "round")
    df.write.option("compression", "zstd").parquet(path)
    return path


def write_round_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the checkpoint root and read it back."""
    return df.sparkSession.read.parquet(_new_table(df))


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class RoundStore:
    """Materialises one piece of loop state per round and releases what is no longer needed.

    Most rounds persist the state; every ``every``-th round writes it as a round
    table.  Once a round table is written nothing older can be recomputed from,
    so the cached states before it are unpersisted and the previous round table
    (a folder this store created) is deleted.
    """

    def __init__(self, spark: SparkSession, every: int = 4):
        self.spark = spark
        self.every = every
        self._cached: list[DataFrame] = []
        self._table: str | None = None

    def keep(self, df: DataFrame, round_no: int) -> DataFrame:
        if round_no % self.every == 0:
            path = scratch_path(self.spark, "round")
            df.write.parquet(path)
            for cached in self._cached:
                cached.unpersist()
            self._cached = []
            if self._table is not None:
                _delete(self.spark, self._table)
            self._table = path
            return self.spark.read.parquet(path)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(kept)
        return kept


def unknown_rows(rows: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """``rows``, each ``key`` once, without those whose key ``known`` holds.

    They meet by a digest of the key, so 16 bytes of each known row are shuffled instead of all of it.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*key)))).alias("__digest")
    return rows.select("*", digest).dropDuplicates(["__digest"]).join(known.select(digest), "__digest", "left_anti").drop("__digest")


def semi_naive(base: DataFrame, step: Callable[[DataFrame, DataFrame], DataFrame], key: Sequence[str],
               new: DataFrame | None = None) -> DataFrame:
    """Least fixpoint of ``base`` under ``step``, evaluated semi-naively.

    If ``new`` is given, ``base`` holds each fact once, and only steps that use its facts ``new`` can still derive anything.

    ``step(known, delta)`` returns facts derivable with at least one premise from
    ``delta`` (the facts new in the previous round).  Each round keeps only facts
    not yet known (an anti-join on ``key``) and stops when none is new.  ``step``
    must not make new terms without end.
    """
    # A round refers to the known facts several times, so they are read from tables: without that
    # the plan would grow by a constant factor per round.  Each round adds a table of its new facts.
    spark = base.sparkSession
    rounds = [_new_table(base.dropDuplicates(list(key)) if new is None else base)]
    known = spark.read.parquet(*rounds)
    delta = known if new is None else new
    while True:
        path = _new_table(unknown_rows(step(known, delta), known, key))
        delta = spark.read.parquet(path)
        if delta.isEmpty():
            return known
        rounds.append(path)
        known = spark.read.parquet(*rounds)


# Largest table, in exactly counted rows, that a loop broadcasts to its joins every round.
BROADCAST_ROWS = 200_000


def loop_table(df: DataFrame, rows: int, *keys: str, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Prepare a table that a loop joins on ``keys`` every round; ``rows`` is its exact row count.

    Up to ``broadcast_rows`` rows the table is checkpointed and broadcast, so a
    round's join moves nothing but that small table.  A larger table is
    hash-partitioned by ``keys``, sorted, and checkpointed with that
    partitioning and order recorded, so each round's sort-merge join shuffles
    and sorts only the other side.  Adaptive execution is switched off while
    that table is built: its final plan reports unknown partitioning, which the
    checkpoint would keep, and the table would then be shuffled again every
    round.  The large table asks for a sort-merge join, so it is never broadcast.
    """
    if rows <= broadcast_rows:
        return F.broadcast(df.checkpoint(eager=True))
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        kept = df.repartition(_partitions(spark, rows), *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return kept.hint("merge")


def _partitions(spark: SparkSession, rows: int, rows_per_partition: int = 2_000_000) -> int:
    """One partition per ``rows_per_partition`` rows, never fewer than ``spark.sql.shuffle.partitions``:
    the planner shuffles a table with fewer partitions again to meet a join."""
    floor = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, floor, -(-rows // rows_per_partition))
