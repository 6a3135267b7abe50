"""Quality rules: base rules on repetition and length, and a likelihood-ratio score against trusted texts.

The score compares two multinomials over hashed byte n-grams: one of trusted
texts, one of the whole corpus (importance weights as in Xie et al., NeurIPS
2023).  A text's score is the mean log ratio over its n-grams, so length does not
matter, and every text is judged by the same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import codes, gram_codes, rows_of, spaced_words

GRAM_BYTES, BUCKETS = 3, 2**15

#: Trusted texts that the target model is fitted on, at most; taken by the hash of their ids.
TRUSTED_TEXTS = 20_000
#: Texts with a lower mean log ratio are rejected.
LOWEST_SCORE = -0.6

MIN_WORDS, REPEAT_WORDS, MAX_REPEAT_PERCENT = 20, 8, 30

_NOT_IN_WORDS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character
_SYMBOLS = b"#*$%&|<>"


def buckets(text: bytes | None) -> np.ndarray:
    """Hash bucket of each byte n-gram of a text."""
    b = np.frombuffer(text or b"", np.uint8).astype(np.uint32)
    if len(b) < GRAM_BYTES:
        return b[:0]
    h = b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]
    return (h * np.uint32(2654435761)) >> np.uint32(17)


def repeated_words(word_codes: np.ndarray, window: int = REPEAT_WORDS) -> int:
    """Words inside a run of ``window`` words that occurs at least twice, the first occurrence included."""
    grams = gram_codes(word_codes, window)
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    twice = np.zeros(len(word_codes) + 1, np.int64)
    at = np.unique(np.r_[order[1:][same], order[:-1][same]]).astype(np.int64)
    twice[at] += 1
    np.subtract.at(twice, at + window, 1)
    return int((np.cumsum(twice) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    text = text or b""
    words = spaced_words(text)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(None, _NOT_IN_WORDS)), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(codes(words)))


def log_ratios(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED_TEXTS) -> np.ndarray:
    """Log ratio of each bucket's probability in trusted texts and in all of ``docs``.

    ``trusted`` holds the ``doc_id`` of trusted documents.  The counts of the corpus
    cover every text; those of the target cover at most ``most`` trusted texts.
    Without any trusted text all ratios are 0.
    """
    ids = trusted.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    flagged = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("trusted", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for text, chosen in rows_of(batches, "text", "trusted"):
            n = np.bincount(buckets(text), minlength=BUCKETS)
            sums[0] += n
            if chosen:
                sums[1] += n
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(s[used]) for s in sums)], ["bucket", "n", "t"])

    found = flagged.select("text", "trusted").mapInArrow(count, "bucket int, n long, t long").groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("t").alias("t")).collect()
    counts = np.zeros((2, BUCKETS))
    for r in found:
        counts[:, r.bucket] = r.n, r.t
    if not counts[1].sum():
        return np.zeros(BUCKETS)
    corpus, target = ((c + 1) / (c.sum() + BUCKETS) for c in counts)
    return np.log(target / corpus)


def _judge(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[list[pa.Array], list[bool], list[bool]]:
    """Columns with the counts and score of each text, which texts fail the base rules, and the scores."""
    counts, scores = [], []
    for (text,) in rows_of(iter([batch]), "text"):
        found = weights[buckets(text)]
        counts.append(text_counts(text))
        scores.append(float(found.mean(dtype=np.float64)) if len(found) else 0.0)
    failed = [c[0] < MIN_WORDS or 100 * c[4] > MAX_REPEAT_PERCENT * c[0] for c in counts]
    return [*(pa.array([c[i] for c in counts], pa.int64()) for i in range(5)), pa.array(scores, pa.float64())], failed, scores


def quality(docs: DataFrame, trusted: DataFrame, lowest: float = LOWEST_SCORE) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``score``, ``base_failed`` (fewer than 20 words, or over 30 % of
    them in repeated 8-word runs) and ``kept``.  A null text counts as empty and
    fails.  A text too short for an n-gram scores 0.  Repeated rows are judged
    alike; other columns are ignored.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted).astype(np.float32))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, failed, scores = _judge(batch, ratios.value)
            kept = [not f and s >= lowest for f, s in zip(failed, scores, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, (
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double, "
        "base_failed boolean, kept boolean"))


def good_documents(docs: DataFrame, trusted: DataFrame, lowest: float = LOWEST_SCORE) -> DataFrame:
    """``docs`` with all their columns, without the documents that :func:`quality` rejects."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted).astype(np.float32))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, failed, scores = _judge(batch, ratios.value)
            yield batch.filter(pa.array([not f and s >= lowest for f, s in zip(failed, scores, strict=True)], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)
