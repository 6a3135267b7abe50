"""Similarity join of texts on their word n-gram sets, as groups of linked texts.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact and size-aware.  Shingles have one global order,
rarest first, so a common passage comes last.  By the size of a set and the
threshold, at most ``spare`` of its shingles may be missing from a partner:

* a small set enumerates all pairs out of its first ``spare + 2`` shingles, and
  two linked small sets share such a pair;
* a large set is entered in the inverted lists of its first ``spare + 1``
  shingles, and linked sets share such a list.  Small sets that can link with a
  large one are entered too.

The boundary is the largest size at which enumerating pairs costs less than
writing and scanning lists, given the mean list length measured over all texts.

Texts with equal sets are one vertex.  Long lists are not expanded into all
pairs: rounds compare the members with a few pivots per list, and members already
known to be connected are not compared again.  Pairs that remain between
different components are then compared in full, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.tables import sized, written
from skein.llm.words import codes, gram_codes, longs, rows_of, spaced_words
from skein.operators.graph import linked_components

SHINGLE_WORDS = 5
PERCENT = 80

#: Shingles in more texts than this are ordered by their count; the most frequent ones fit in memory of every task.
FREQUENT_ABOVE, FREQUENT_KEPT = 10, 500_000
#: Shingles sorted together when counting, and cells of the histogram that bounds an overlap from above.
BLOCK_SHINGLES, CELLS = 2_000_000, 256
#: Bits of a shingle's code by which it is counted. Shingles that share them share a count, which only orders them.
COUNTED_BITS = 40
#: Lists up to this length are compared in full at once; longer ones first go through rounds with so many pivots each.
SHORT_LIST, PIVOTS = 8, (1, 20, 60)


def shingle_set(text: bytes | None, k: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct codes of the ``k``-word shingles; the whole sequence is one shingle if there are fewer words."""
    words = spaced_words(text.lower() if text else None)
    if 0 < len(words) < k:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    return np.unique(gram_codes(codes(words), k))


def spare(size: int, percent: int = PERCENT) -> int:
    """How many elements of a set of ``size`` a partner at the threshold may lack."""
    return size - -(-size * percent // 100)


def boundary(scanned: float, percent: int = PERCENT) -> int:
    """Largest set size for which enumerating pairs is cheaper than lists whose entries meet ``scanned`` others."""
    size = 1
    while (spare(size + 1, percent) + 2) / 2 <= 1 + scanned:
        size += 1
    return size


def counted(shingles: np.ndarray) -> np.ndarray:
    """The first ``COUNTED_BITS`` bits of shingle codes."""
    return shingles >> np.uint64(64 - COUNTED_BITS)


def packed(values: np.ndarray) -> bytes:
    """Sorted counted codes byte by byte, highest bytes first: those hardly change, so a shuffle compresses them away."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - COUNTED_BITS // 8:].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The codes that ``packed`` got."""
    planes = np.frombuffer(data, np.uint8).reshape(COUNTED_BITS // 8, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, 8 - len(planes):] = planes.T
    return values.view(">u8").ravel().astype(np.uint64)


def _shingle_counts(docs: DataFrame, k: int) -> DataFrame:
    """``(shingle, texts, scanned)``: frequent shingles (their counted bits) with their number of texts, and for each
    block of shingle codes one row without a shingle that sums the texts and squared texts of the others."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(size / 6 / BLOCK_SHINGLES).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(sets: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(counted(np.concatenate(sets)), return_counts=True)
            cuts = np.searchsorted(values, np.arange(1, 2**bits, dtype=np.uint64) << np.uint64(COUNTED_BITS - bits))
            parts = [(i, packed(v), c.astype(np.uint32).tobytes()) for i, (v, c) in enumerate(
                zip(np.split(values, cuts), np.split(counts, cuts), strict=True)) if len(v)]
            return pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in parts], pa.int32()), *(pa.array([p[i] for p in parts], pa.binary())
                                                                for i in (1, 2))], ["block", "shingles", "counts"])
        held, n = [], 0
        for (text,) in rows_of(batches, "text"):
            held.append(shingle_set(text, k))
            n += len(held[-1])
            if n >= BLOCK_SHINGLES:
                yield block(held)
                held, n = [], 0
        if n:
            yield block(held)

    def count(table: pa.Table) -> pa.Table:
        values = np.concatenate([unpacked(b) for b in table["shingles"].to_pylist()])
        counts = np.concatenate([np.frombuffer(b, np.uint32) for b in table["counts"].to_pylist()])
        order = np.argsort(values)
        values, counts = values[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        values, counts = values[starts], np.add.reduceat(counts, starts)
        often = counts > FREQUENT_ABOVE
        rest = counts[~often]
        return pa.table({
            "shingle": pa.array([None, *longs(values[often]).tolist()], pa.int64()),
            "texts": pa.array([int(rest.sum()), *counts[often].tolist()], pa.int64()),
            "scanned": pa.array([int((rest * rest).sum()), *[0] * int(often.sum())], pa.int64())})

    blocks = docs.select("text").mapInArrow(pack, "block int, shingles binary, counts binary")
    return blocks.groupBy("block").applyInArrow(count, "shingle long, texts long, scanned long")


def shingle_table(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document, written to scratch: ``doc_id``, ``text_key`` (MD5 of the text), ``n_shingles``,
    ``set_key`` (digest of the set), ``keys`` (what a linked set shares at least one of), their ``places`` and ``cells``."""
    counts = written(_shingle_counts(docs, k), "shingle-counts")
    rest = counts.where("shingle is null").agg(F.sum("texts"), F.sum("scanned")).first()
    small = boundary((rest[1] or 0) / max(rest[0] or 0, 1), percent)
    top = counts.where("shingle is not null").orderBy(F.desc("texts"), "shingle").limit(FREQUENT_KEPT).toPandas()
    top = top.sort_values("shingle")
    frequent = docs.sparkSession.sparkContext.broadcast((
        top["shingle"].to_numpy(np.int64).view(np.uint64), top["texts"].to_numpy(np.int64)))

    def rarest(shingles: np.ndarray, n: int) -> np.ndarray:
        known, texts = frequent.value
        if not len(known):
            return shingles[:n]
        short = counted(shingles)
        at = np.minimum(np.searchsorted(known, short), len(known) - 1)
        often = known[at] == short
        first = shingles[~often][:n]
        if len(first) < n:
            first = np.r_[first, shingles[often][np.argsort(texts[at[often]], kind="stable")][:n - len(first)]]
        return first

    def keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of a set, and the place in the global order of the first shingle that each stands for."""
        n = len(shingles)
        lacks = spare(n, percent)
        head = rarest(shingles, lacks + 2)
        found, places = [shingles[:0]], [np.zeros(0, np.int32)]
        if 2 <= n <= small:
            pairs = np.array(list(combinations(range(len(head)), 2)))
            found.append(np.concatenate([gram_codes(head[p], 2) for p in pairs]))
            places.append(pairs[:, 0].astype(np.int32))
        if n >= 2 and n * 100 // percent > small:
            found.append(head[:lacks + 1])
            places.append(np.arange(lacks + 1, dtype=np.int32))
        return np.concatenate(found), np.concatenate(places)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = [shingle_set(t, k) for (t,) in rows_of(iter([part]), "text")]
                own = [keys(s) for s in sets]
                starts = pa.array(np.cumsum([0, *(len(k) for k, _ in own)]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_key"), pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(starts, pa.array(longs(np.concatenate([k for k, _ in own])))),
                    pa.ListArray.from_arrays(starts, pa.array(np.concatenate([p for _, p in own]))),
                    pa.array(map(cells, sets), pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "set_key", "keys", "places", "cells"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text").mapInArrow(
        describe, f"doc_id {kind}, text_key binary, n_shingles long, set_key binary, keys array<long>, places array<int>, cells binary")
    return written(rows, "shingles")


def cells(shingles: np.ndarray) -> bytes:
    """Histogram of a set: how many shingles fall in each cell, one byte each, so counts stop at 255."""
    return np.minimum(np.bincount((shingles & np.uint64(CELLS - 1)).astype(np.intp), minlength=CELLS), 255).astype(np.uint8).tobytes()


def most_shared(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray) -> np.ndarray:
    """How many shingles two sets of ``n_x`` and ``n_y`` can share at most, row by row of their ``cells``."""
    # What full cells could not count may all be shared.
    beyond = np.minimum(n_x - x.sum(1, dtype=np.int64), n_y - y.sum(1, dtype=np.int64))
    return np.minimum(x, y).sum(1, dtype=np.int64) + beyond


def _may_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose overlap, bounded from above by cell histograms, can still reach the threshold."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                x, y = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8).reshape(-1, CELLS)
                        for c in ("cells_a", "cells_b"))
                n_x, n_y = (part.column(c).to_numpy() for c in ("n_a", "n_b"))
                both = most_shared(x, y, n_x, n_y)
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * (n_x + n_y - both)))

    side = lambda c: sets.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("cells").alias(f"cells_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "cells_a", "cells_b").mapInArrow(
        bounded, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) that reach the threshold, by comparing their whole sets."""
    pairs = written(_may_link(pairs, sets, percent), "candidate-pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(
        sets.select("id", "text_key"), "id")
    needed = sized(written(needed, "compared-sets"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(
                    [shingle_set(t, k).tobytes() for (t,) in rows_of(iter([part]), "text")], pa.binary())], ["id", "whole"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("whole_a"), batch.column("whole_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    texts = docs.select(F.unhex(F.md5("text")).alias("text_key"), "text").join(needed, "text_key")
    wholes = written(texts.select("id", "text").mapInArrow(whole, "id long, whole binary").dropDuplicates(["id"]), "whole-sets")
    side = lambda c: wholes.select(F.col("id").alias(c), F.col("whole").alias(f"whole_{c}"))
    return written(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "whole_a", "whole_b").mapInArrow(
        compare, "a long, b long"), "links")


def _can_link(a: str, b: str, percent: int) -> F.Column:
    """Whether two members (structs with ``n`` and ``place``) of a list can reach the threshold.

    The list of the first shingle that two sets share is the one that counts: all
    other shared shingles come later in both, which bounds their number.
    """
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    apart = F.col(f"{a}.component") != F.col(f"{b}.component")
    return apart & (left * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent)


def _pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one list."""
    both = lists.select("key", F.col("member").alias("x")).join(lists.select("key", F.col("member").alias("y")), "key")
    return both.where((F.col("x.id") < F.col("y.id")) & _can_link("x", "y", percent)).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _pivot_pairs(lists: DataFrame, round_no: int, percent: int) -> DataFrame:
    """Pairs of each list's pivots with its other members; every round takes other pivots."""
    order = F.xxhash64("member.id", F.lit(round_no)) if round_no else F.col("member.id")
    nth = F.row_number().over(Window.partitionBy("key").orderBy(order))
    pivots = lists.withColumn("nth", nth).where(F.col("nth") <= PIVOTS[round_no]).select("key", F.col("member").alias("pivot"))
    return lists.join(pivots, "key").where(_can_link("member", "pivot", percent)).select(
        F.least("member.id", "pivot.id").alias("a"), F.greatest("member.id", "pivot.id").alias("b"))


def _set_components(sets: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame | None:
    """``(id, component)`` of the sets that link with another one; nothing if none does."""
    by_key = Window.partitionBy("key")
    lists = written(sets.select("id", F.col("n_shingles").cast("int").alias("n"), F.inline(F.arrays_zip("keys", "places")).alias("key", "place")).withColumn(
        "length", F.count("*").over(by_key)).where("length > 1"), "shingle-lists")
    labels = links = None
    for round_no in range(len(PIVOTS) + 1):
        members = lists.withColumn("component", F.col("id"))
        if labels is not None:
            members = lists.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        several = members.withColumn("low", F.min("component").over(by_key)).withColumn(
            "high", F.max("component").over(by_key)).where("low < high").select(
            "key", "length", F.struct("id", "n", "place", "component").alias("member"))
        long = several.where(F.col("length") > SHORT_LIST)
        pairs = _pairs(long, percent) if round_no == len(PIVOTS) else _pivot_pairs(long, round_no, percent)
        if round_no == 0:
            pairs = pairs.unionByName(_pairs(several.where(F.col("length") <= SHORT_LIST), percent))
        found = _links(pairs.distinct(), sets, docs, k, percent)
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        labels = written(linked_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))),
                         "set-components")
    return labels


def linked_texts(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that link directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id of the
    group), ``text_key`` (binary MD5 of the text, null for a null text) and
    ``group_key`` (binary, equal for the texts of one group, null without
    shingles), one row per input row; other input columns are ignored.  A null text or one
    without words has no shingles and links with nothing, so its component is its
    own doc_id.  Rows that repeat a doc_id are grouped by their own texts.  A null
    doc_id counts for a group's smallest id only if the group has no other.
    """
    table = shingle_table(docs, k, percent)
    sets = table.where("n_shingles > 0").dropDuplicates(["set_key"]).select(
        F.monotonically_increasing_id().alias("id"), "set_key", "text_key", "n_shingles", "keys", "places", "cells")
    sets = written(sets, "distinct-sets")
    labels = _set_components(sets, docs, k, percent)
    smallest = table.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    groups = smallest.select("set_key", F.col("first_id").alias("component_id"), F.col("set_key").alias("group_key"))
    if labels is not None:
        linked = written(sets.select("id", "set_key").join(labels, "id").join(smallest, "set_key"), "linked-sets")
        lowest = linked.groupBy("component").agg(
            F.min("first_id").alias("lowest"), F.min("set_key").alias("group_key"))
        linked = linked.join(lowest, "component").select("set_key", "lowest", "group_key")
        groups = smallest.join(linked, "set_key", "left").select(
            "set_key", F.coalesce("lowest", "first_id").alias("component_id"),
            F.coalesce("group_key", "set_key").alias("group_key"))
    rows = table.select("doc_id", "text_key", "n_shingles", "set_key").join(groups, "set_key", "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")).alias("component_id"), "text_key", "group_key")


def one_per_group(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document left of each group of linked texts: the one with the smallest doc_id.

    Documents without words all stay.  Of repeated rows one stays.
    """
    rows = linked_texts(docs, k, percent).where("n_shingles > 0")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = rows.groupBy("group_key").agg(F.min(rank).alias("k")).select(F.struct("k.doc_id", "k.text_key").alias("__row"))
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    # One key, equal also for null ids, serves the join and the removal of repeated rows, so texts are shuffled once.
    keyed = docs.where(has_words).withColumn("__row", F.struct("doc_id", F.unhex(F.md5("text")).alias("text_key")))
    chosen = keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"])
    return chosen.select(docs.columns).unionByName(docs.where(~has_words))
