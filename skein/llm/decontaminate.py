"""Benchmark decontamination: find benchmark passages inside training texts.

Winnowing (Schleimer et al., SIGMOD 2003) keeps the smallest word k-gram hash of
every sliding window of w k-grams.  Two texts that share ``w + k - 1``
consecutive words then share a kept fingerprint, so no shared window is missed.
Fingerprints of documents and benchmark items are joined in Spark; each hit is
extended word by word, and runs of at least a whole window count.

Items shorter than a window count as one window of their own length, with
fingerprints for that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.tables import sized, written
from skein.llm.words import alphanumeric_words, codes, gram_codes, longs, rows_of

WINDOW_WORDS = 10

#: Bits of the map that tells tasks which fingerprints occur in the benchmark; its size does not depend on the data.
MAP_BITS = 2**23


def fingerprints(word_codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Kept k-gram hashes of a text and their word positions; any ``window`` consecutive words hold at least one."""
    k = (window + 1) // 2
    grams = gram_codes(word_codes, k)
    width = window - k + 1
    if len(grams) < width:
        return grams[:0], np.zeros(0, np.int64)
    grams = grams ^ np.uint64(window)
    n = len(grams) - width + 1
    least, at = grams[:n].copy(), np.arange(n)
    for j in range(1, width):
        lower = grams[j:j + n] < least
        least[lower] = grams[j:j + n][lower]
        at[lower] = np.flatnonzero(lower) + j
    at = np.unique(at)
    return grams[at], at


def _prints(passages: DataFrame, window: int) -> DataFrame:
    """``(passage, codes, window, print, at)`` of every fingerprint of the distinct benchmark texts."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, passage in rows_of(iter([batch]), "text", "passage"):
                c = codes(alphanumeric_words(text))
                size = min(window, len(c))
                found, at = fingerprints(c, size) if size else (c, [])
                rows += [(passage, longs(c).tolist(), size, f, a) for f, a in zip(longs(found).tolist(), at, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                 pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.int64()),
                 pa.array([int(r[4]) for r in rows], pa.int32())], ["passage", "codes", "window", "print", "at"])

    return passages.select("passage", "text").mapInArrow(of, "passage long, codes array<long>, window int, print long, at int")


def _print_map(prints: DataFrame) -> np.ndarray:
    """One bit per residue of a fingerprint, as words of 64 bits."""
    words = prints.select(F.pmod("print", F.lit(MAP_BITS)).alias("bit")).groupBy(F.expr("cast(bit div 64 as int)").alias(
        "word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).collect()
    bits = np.zeros(MAP_BITS // 64, np.int64)
    for r in words:
        bits[r.word] = r.bits
    return bits.view(np.uint64)


def _same_run(doc: np.ndarray, item: np.ndarray, p: int, q: int) -> tuple[int, int]:
    """The longest run of equal words around ``doc[p] == item[q]``, as word positions [start, end) of ``doc``."""
    back = min(p, q)
    unlike = np.flatnonzero(doc[p - back:p][::-1] != item[q - back:q][::-1])
    start = p - (int(unlike[0]) if len(unlike) else back)
    ahead = min(len(doc) - p, len(item) - q)
    unlike = np.flatnonzero(doc[p:p + ahead] != item[q:q + ahead])
    return start, p + (int(unlike[0]) if len(unlike) else ahead)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Words of every document that lie inside a ``window``-word passage of a benchmark item.

    Returns one row per row of ``docs``: ``row_id``, ``doc_id``, ``n_words``,
    ``spans`` (disjoint [start, end) word ranges, in order) and ``items`` (distinct
    item_ids as strings, sorted).  Words are lower-cased runs of letters, digits
    and non-ASCII characters.  Null texts have no words; items without words and
    other columns are ignored; a null item_id counts as the empty string.
    """
    items = benchmark.groupBy("text").agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("ids"))
    items = written(items.select(F.monotonically_increasing_id().alias("passage"), "ids", "text"), "benchmark-texts")
    prints = written(_prints(items, window), "benchmark-prints")
    short = [r[0] for r in prints.select("window").distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(_print_map(prints))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in batches:
            counts, words, found = [], [], []
            for (text,) in rows_of(iter([batch]), "text"):
                c = codes(alphanumeric_words(text))
                hits = []
                for size in short:
                    kept, at = fingerprints(c, size)
                    bit = kept % np.uint64(MAP_BITS)
                    maybe = (bits[(bit // np.uint64(64)).astype(np.intp)] >> (bit % np.uint64(64))) & np.uint64(1) == 1
                    hits += zip(longs(kept[maybe]).tolist(), at[maybe].tolist(), strict=True)
                counts.append(len(c))
                words.append(longs(c).tolist() if hits else None)
                found.append([{"print": f, "p": p} for f, p in hits])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(words, pa.list_(pa.int64())), pa.array(
                    found, pa.list_(pa.struct([("print", pa.int64()), ("p", pa.int32())])))],
                ["doc_id", "n_words", "words", "prints"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        of, f"doc_id {kind}, n_words long, words array<long>, prints array<struct<print:long,p:int>>")
    rows = written(rows.select(F.monotonically_increasing_id().alias("row_id"), "*"), "document-prints")

    joined = rows.select("row_id", F.inline("prints")).join(sized(prints.select("print", "passage", "window", "at")), "print")
    joined = joined.groupBy("row_id", "passage", "window", (F.col("p") - F.col("at")).alias("shift")).agg(
        F.min("p").alias("p"), F.collect_set("p").alias("hits"))
    passages = prints.dropDuplicates(["passage"]).select("passage", "codes")
    joined = joined.join(passages, "passage").join(rows.where("words is not null").select("row_id", "words"), "row_id")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row, passage, size, shift, hits, word_codes, item_codes in zip(*(batch.column(c).to_pylist() for c in (
                    "row_id", "passage", "window", "shift", "hits", "words", "codes")), strict=True):
                doc, item, end = np.array(word_codes, np.int64), np.array(item_codes, np.int64), -1
                for p in sorted(hits):
                    if p >= end:
                        start, end = _same_run(doc, item, p, p - shift)
                        if end - start >= size:
                            out.append((row, passage, start, end))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(
                [pa.int64()] * 4)], ["row_id", "passage", "start", "end"])

    runs = joined.select("row_id", "passage", "window", "shift", "hits", "words", "codes").mapInArrow(
        extend, "row_id long, passage long, start long, end long")
    # Runs of one document, in order; a run that meets the one before it joins it.
    merged = F.expr("""aggregate(array_sort(collect_set(struct(start, end))), cast(array() as array<struct<start:long,end:long>>),
        (acc, x) -> if(size(acc) > 0 and element_at(acc, -1).end >= x.start,
            concat(slice(acc, 1, size(acc) - 1), array(struct(element_at(acc, -1).start as start,
                greatest(element_at(acc, -1).end, x.end) as end))), concat(acc, array(x))))""")
    hit = runs.join(items.select("passage", "ids"), "passage").groupBy("row_id").agg(merged.alias("spans"), F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    return rows.select("row_id", "doc_id", "n_words").join(hit, "row_id", "left").select(
        "row_id", "doc_id", "n_words", F.coalesce("spans", F.expr("cast(array() as array<struct<start:long,end:long>>)")).alias(
            "spans"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark.  Equal texts share their fate."""
    keyed = docs.withColumn("__key", F.unhex(F.md5("text")))
    hits = benchmark_hits(keyed.select(F.col("__key").alias("doc_id"), "text"), benchmark, window)
    dirty = written(hits.where(F.size("items") > 0).select(F.col("doc_id").alias("__key")).distinct(), "contaminated")
    return keyed.join(sized(dirty), "__key", "left_anti").select(docs.columns)
