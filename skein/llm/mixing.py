"""Mixing sources to target weights with exact quotas.

Every source is cut into blocks of documents by the hash of its documents, and the
blocks are put into a fixed random order.  A source's target says how many passes
over its blocks are taken, the last one in part.  Output shards get exact numbers
of blocks of each source by a splitting tree: a node's quota vector is divided
between its two halves by a multivariate hypergeometric draw, which is what
shuffling all blocks and cutting the row in the middle would give.  Each shard then
draws its own disjoint blocks, and documents are shuffled inside their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.tables import written

#: Share of all words that the mix takes, most passes over a source, and weights by a source's place in code point order.
SHARE, MOST_PASSES, WEIGHTS = 1.5, 2.0, (3, 1, 2)
BLOCK_WORDS, SHARDS, SEED = 1_000_000, 16, 17


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST_PASSES) -> dict[str | None, float]:
    """Words to take of each source: by weight, at most ``most`` times its size, the excess shared by the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while len(out) < len(sizes):
        free = [s for s in order if s not in out]
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        for s in full or free:
            out[s] = most * sizes[s] if full else unit * weight[s]
        left -= sum(out[s] for s in full)
    return out


def split_quotas(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Divide the blocks of each source among ``shards`` shards; rows are shards, columns sources, sums are kept."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = draw.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, draw), split_quotas(quotas - left, shards - half, draw)])


def word_count(text: Column) -> Column:
    """Words of a text separated by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _draw_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _planned(rows: DataFrame, stats: DataFrame, shards: int, seed: int, block_words: int) -> DataFrame:
    """``rows`` (source, key, ...) with ``source_size``, ``target`` and ``shards``, drawn from the sizes in
    ``stats`` (source, key, size)."""
    spark = stats.sparkSession
    sizes = {r.source: r.words for r in stats.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    if not names:
        return rows.select("*", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                           F.expr("cast(array() as array<int>)").alias("shards"))
    wanted = targets(sizes)

    def table(ends: np.ndarray | None) -> DataFrame:
        """One row per source, as literals; ``ends`` holds the last block of each shard."""
        made = []
        for i, s in enumerate(names):
            passes = min(int(wanted[s] / sizes[s] + 1e-9), int(MOST_PASSES)) if sizes[s] else 0
            made.append(F.struct(
                F.lit(s).cast("string").alias("name"), F.lit(i).alias("number"), F.lit(sizes[s]).cast("long").alias("source_size"),
                F.lit(float(wanted[s])).alias("target"), F.lit(max(1, -(-sizes[s] // block_words))).cast("long").alias("blocks"),
                F.lit(passes).alias("passes"), F.lit(float(wanted[s] - passes * sizes[s])).alias("rest"),
                F.array(*(F.lit(int(e)).cast("long") for e in (ends[:, i] if ends is not None else [0]))).alias("ends")))
        return F.broadcast(spark.range(1).select(F.inline(F.array(*made))))

    def in_blocks(df: DataFrame, ends: np.ndarray | None = None) -> DataFrame:
        joined = df.join(table(ends), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        return joined.withColumn("block", F.pmod("key", "blocks"))

    # The last pass takes the first blocks of the random order, and documents of one more block.
    order = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "block"), "block")
    placed = in_blocks(stats).groupBy("number", "block", "blocks", "passes", "rest").agg(F.sum("size").alias("words"))
    placed = placed.withColumn("place", (F.row_number().over(order) - 1).cast("long")).withColumn(
        "before", F.sum("words").over(order) - F.col("words"))
    placed = written(placed.withColumn("whole", F.col("before") + F.col("words") <= F.col("rest")).withColumn(
        "cut", ~F.col("whole") & (F.col("before") < F.col("rest"))), "mix-blocks")

    drawn = F.col("passes") * F.count("*") + F.count_if(F.col("whole") | F.col("cut"))
    quotas = np.zeros(len(names), np.int64)
    for r in placed.groupBy("number", "passes").agg(drawn.alias("n")).collect():
        quotas[r.number] = r.n
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0)

    # Of the block that is cut, documents are taken in random order up to the target, and one more that fits the gap best.
    own = Window.partitionBy("number")
    cut = in_blocks(stats).join(placed.where("cut").select("number", "block", "before"), ["number", "block"]).groupBy(
        "number", "before", "rest", "key").agg(F.sum("size").alias("words"))
    cut = cut.withColumn("sum", F.col("before") + F.sum("words").over(own.orderBy("key"))).withColumn(
        "fits", F.col("sum") <= F.col("rest"))
    cut = cut.withColumn("gap", F.col("rest") - F.coalesce(F.max(F.when(F.col("fits"), F.col("sum"))).over(own), "before"))
    off = F.abs(F.col("words") - F.col("gap"))
    cut = cut.withColumn("nth", F.row_number().over(own.orderBy("fits", off, "key")))
    cut = cut.where(F.col("fits") | ((F.col("nth") == 1) & (off < F.col("gap")))).select("number", "key", F.lit(1).alias("chosen"))

    planned = in_blocks(rows, ends).join(placed.select("number", "block", "place", "whole"), ["number", "block"]).join(
        cut, ["number", "key"], "left")
    copies = F.col("passes") + F.greatest(F.col("whole").cast("int"), F.coalesce("chosen", F.lit(0)))
    nth = F.expr("transform(sequence(0, copies), p -> cast(size(filter(ends, e -> e <= p * blocks + place)) as int))")
    return planned.withColumn("copies", copies).withColumn("shards", F.slice(nth, 1, F.col("copies"))).select(
        *(c for c in rows.columns), "source_size", "target", "shards")


def mix_plan(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How often each row of ``docs`` (doc_id, text, source) is taken, and into which output shards.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size`` and ``target`` (words) and
    ``shards``: the output shard of each copy, empty if the document is left out.  No
    document is taken more than twice.  Null sources form one source, which comes
    last.  Null texts have no words.  Fully repeated rows share their fate.  The same
    input and seed always give the same mix.  Other columns are ignored.
    """
    rows = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw_key(seed).alias("key")), "mix-sizes")
    return _planned(rows, rows, shards, seed, block_words).drop("key")


def mixed(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: ``docs`` with all their columns, each row as often as :func:`mix_plan` takes it.

    Rows of one output shard lie together, in random order.
    """
    key = _draw_key(seed).alias("key")
    stats = written(docs.select("source", word_count(F.col("text")).alias("size"), key), "mix-sizes")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "source", key)
    copies = _planned(rows, stats, shards, seed, block_words).select("doc", "key", F.posexplode("shards").alias("copy", "shard"))
    return copies.repartitionByRange("shard", F.xxhash64("key", "copy")).sortWithinPartitions(
        "shard", F.xxhash64("key", "copy")).select("doc.*")
