"""Shards of near equal size by histogram sort.

Documents are ordered by a 64-bit key: the upper half comes from the text, the
lower half from the doc_id, so equal texts share a shard or neighbouring ones.  Shards are key ranges.
Their boundaries are found by counting the exact bytes in each cell of a histogram
over the keys, then counting again inside the cells that hold a boundary, until
every boundary is within the tolerance (Harsh et al., SPAA 2019).  Only then are
rows exchanged, once.

The exchange spreads a shard over many tasks, each of which takes a run of its rows and
numbers them; a table with one row per run shifts the numbers.  A group of copies of
any size can be split, since copies differ in the lower half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.tables import written

SHARDS = 24
#: A boundary may miss its target by this share of a shard.
TOLERANCE = 0.002
#: Key bits that each count resolves, and that boundaries have at most; rows that one task orders, about.
CELL_BITS, MOST_BITS, TASK_ROWS = 12, 60, 2_000_000


def _cell(bits: int) -> Column:
    """The upper ``bits`` bits of the unsigned key."""
    return F.shiftrightunsigned("key", 64 - bits)


def boundaries(rows: DataFrame, shards: int) -> list[int]:
    """``shards - 1`` unsigned keys that split the ``size`` of ``rows`` (key, size) near evenly.

    A boundary is the first key of the next shard.  Each round counts the bytes in
    the cells of one histogram, for open boundaries only, and collects at most
    ``2**CELL_BITS`` numbers for each of them.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = TOLERANCE * total / shards
    found: dict[int, int] = {}
    open_ = {i: (0, 0) for i in range(1, shards)}  # boundary: its cell, and the bytes before that cell
    bits = 0
    while open_:
        finer = bits + CELL_BITS
        inside = rows.where(_cell(bits).isin(sorted({c for c, _ in open_.values()}))) if bits else rows
        children: dict[int, list] = {}
        for r in inside.groupBy(_cell(finer).alias("cell")).agg(F.sum("size").alias("bytes")).orderBy("cell").collect():
            children.setdefault(r.cell >> (finer - bits), []).append(r)
        still = {}
        for i, (cell, before) in open_.items():
            target, at, weight = total * i / shards, 0, 0
            for at, weight in children.get(cell, []):
                if before + weight >= target:
                    break
                before += weight
            missed = min(target - before, before + weight - target)
            if missed <= allowed or finer == MOST_BITS:
                found[i] = (at + (missed != target - before)) << (64 - finer)
            else:
                still[i] = (at, before)
        open_, bits = still, finer
    return [found[i] for i in range(1, shards)]


def sharded(docs: DataFrame, shards: int = SHARDS, task_rows: int = TASK_ROWS, keep: Sequence[str] = ()) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards of near equal size.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; a null text has
    none), ``text_crc32`` (unsigned; 0 for a null or empty text), ``shard``, ``slot``, the
    row's place in its shard, gapless from 0, and the columns named in ``keep``.  Rows
    of a shard stay in the order in which they are read, so a shuffled table gives
    shuffled shards.  A null doc_id is hashed like any other.  Other columns are
    ignored.  With few rows some shards are empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    upper = F.shiftleft(F.xxhash64(text), 32)
    lower = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))).bitwiseAND(F.lit(0xFFFFFFFF))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), *keep,
        upper.bitwiseOR(lower).alias("key"), F.monotonically_increasing_id().alias("row"))
    if keep:
        sizes = written(rows.select("key", "size"), "sizes")
    else:
        sizes = rows = written(rows, "sizes")

    # With the top bit flipped, signed longs order like unsigned ones.
    place = F.col("key").bitwiseXOR(F.lit(-2**63))
    shard = F.lit(0)
    for first in boundaries(sizes, shards):
        shard = shard + (place >= F.lit(first - 2**63)).cast("int") if first < 2**64 else shard
    tasks = max(1, -(-sizes.count() // task_rows), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"), *keep, "row").repartitionByRange(
        tasks, "shard", "row").sortWithinPartitions("shard", "row").drop("row")
    ordered = written(ordered.select("*", F.monotonically_increasing_id().alias("id")), "ordered")

    # The upper 31 bits of such an id number the task, the lower 33 bits the row.
    ranges = ordered.groupBy("shard", F.shiftright("id", 33).alias("task")).agg(
        F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return ordered.withColumn("task", F.shiftright("id", 33)).join(F.broadcast(ranges), ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("id") - F.col("first")).alias("slot"), *keep)
