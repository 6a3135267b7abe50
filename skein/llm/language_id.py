"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths run over the
embedded bytes of a window, each keeps its largest response, and a softmax layer
turns these into language probabilities; a text gets the mean over all its windows.
The network is trained in numpy on a bounded sample of labelled texts.

For prediction the embedding and the filters are folded into tables: a filter of
width 4 is the sum of two table rows, one for each pair of bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.words import rows_of

WINDOW, WIDTHS, FILTERS, EMBEDDING = 256, (2, 4), 16, 8
#: Labelled texts of each language that the network is trained on, at most, and windows of each such text.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 600, 4
STEPS, BATCH, RATE, SEED = 500, 64, 0.01, 5

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Network:
    """Trained weights: ``filters`` holds an array (width * EMBEDDING, FILTERS) for each width."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.out, self.out_bias]


def windows(text: bytes) -> np.ndarray:
    """All windows of a text, the last one filled up with zero bytes."""
    n = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(x: np.ndarray, labels: list[str]) -> Network:
    """Fit a network on labelled windows with Adam.  Equal input gives an equal network."""
    draw = np.random.default_rng(SEED)
    languages = sorted(set(labels))
    y = np.array([languages.index(label) for label in labels])
    scaled = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)
    net = Network(languages, draw.normal(0, 1, (256, EMBEDDING)), [scaled(w * EMBEDDING, FILTERS) for w in WIDTHS],
                  np.zeros(FILTERS * len(WIDTHS)), scaled(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages)))
    mean, square = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    for step in range(1, STEPS + 1):
        pick = draw.integers(0, len(x), BATCH)
        for p, g, m, s in zip(net.parameters(), _gradients(net, x[pick], y[pick]), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: Network, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy, in the order of ``Network.parameters``."""
    rows = np.arange(len(x))[:, None]
    patches, best = [], []
    for width, weights in zip(WIDTHS, net.filters, strict=True):
        at = np.lib.stride_tricks.sliding_window_view(x, width, axis=1)
        seen = net.embedding[at].reshape(len(x), -1, width * EMBEDDING)
        response = seen @ weights
        top = response.argmax(1)
        patches.append((at[rows, top], seen[rows, top]))
        best.append(np.take_along_axis(response, top[:, None], 1)[:, 0])
    pooled = np.maximum(np.concatenate(best, 1) + net.bias, 0)
    wrong = _softmax(pooled @ net.out + net.out_bias)
    wrong[np.arange(len(x)), y] -= 1
    wrong /= len(x)
    back = (wrong @ net.out.T) * (pooled > 0)
    embedding, filters = np.zeros_like(net.embedding), []
    for i, (width, weights) in enumerate(zip(WIDTHS, net.filters, strict=True)):
        own = back[:, i * FILTERS:(i + 1) * FILTERS]
        at, seen = patches[i]
        filters.append(np.einsum("nf,nfe->ef", own, seen))
        np.add.at(embedding, at, (own[:, :, None] * weights.T).reshape(*at.shape[:2], width, EMBEDDING))
    return [embedding, *filters, back.sum(0), pooled.T @ wrong, wrong.sum(0)]


def pair_tables(net: Network) -> list[list[np.ndarray]]:
    """For each width, the responses of all filters to each pair of bytes at each even offset of the filter."""
    tables = []
    for width, weights in zip(WIDTHS, net.filters, strict=True):
        single = [(net.embedding @ weights[j * EMBEDDING:(j + 1) * EMBEDDING]).astype(np.float32) for j in range(width)]
        tables.append([(single[j][:, None, :] + single[j + 1][None, :, :]).reshape(-1, FILTERS) for j in range(0, width, 2)])
    return tables


def probabilities(net: Network, tables: list[list[np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Language probabilities of each window."""
    pairs = x[:, :-1].astype(np.intp) << 8 | x[:, 1:]
    best = []
    for width, parts in zip(WIDTHS, tables, strict=True):
        n = WINDOW - width + 1
        response = parts[0].take(pairs[:, :n], axis=0)
        for j, part in enumerate(parts[1:], 1):
            response += part.take(pairs[:, 2 * j:2 * j + n], axis=0)
        best.append(response.max(1))
    return _softmax(np.maximum(np.concatenate(best, 1) + net.bias, 0) @ net.out + net.out_bias)


def fold(doc_id: Column) -> Column:
    """Fold 0 to 3 of a document, by the checksum of its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4, F.lit(0))


def trained_on(docs: DataFrame) -> Network | None:
    """A network trained on a bounded sample of ``docs`` (doc_id, text, lang); nothing if no text has a language."""
    labelled = docs.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count()
    chance = F.least(F.lit(1.0), TEXTS_PER_LANGUAGE / F.col("count"))
    drawn = labelled.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000)) < chance * 1_000_000)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, lang in rows_of(iter([batch]), "text", "lang"):
                own = windows(text)
                chosen = np.random.default_rng(len(text)).permutation(len(own))[:WINDOWS_PER_TEXT]
                found += [(lang, own[i].tobytes()) for i in chosen]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array(
                [f[1] for f in found], pa.binary())], ["lang", "piece"])

    rows = drawn.select("text", "lang").mapInArrow(pieces, "lang string, piece binary").orderBy("lang", "piece").collect()
    x = np.frombuffer(b"".join(bytes(r.piece) for r in rows), np.uint8).reshape(-1, WINDOW)
    return train(x, [r.lang for r in rows]) if rows else None


def languages(docs: DataFrame, net: Network | None) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text) from its whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the mean probability of that
    language over all windows of the text.  A text that is null or has no letter
    gets ``und`` and score 0, and so do all texts without a network.  Ties go to the
    language that sorts first.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((net, pair_tables(net) if net else None))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, tables = shared.value
        for batch in batches:
            names, scores = [], []
            for (text,) in rows_of(iter([batch]), "text"):
                if net is None or not text or not _LETTER.search(text.decode()):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                x, total = windows(text), 0
                for start in range(0, len(x), 64):
                    total = total + probabilities(net, tables, x[start:start + 64]).sum(0)
                best = int(np.argmax(total))
                names.append(net.languages[best])
                scores.append(min(1.0, float(total[best]) / len(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
