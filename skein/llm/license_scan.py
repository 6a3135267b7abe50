"""Licence scan by diagonal voting.

Every run of two words of every document is joined to the positions where it
stands in a licence template.  A match votes for a diagonal, the document
position minus the template position: a copy of a template puts all its votes on
one diagonal.  Words added or left out move the rest of a copy to a diagonal
nearby, so neighbouring diagonals are merged before a span is verified by the
share of the template that it covers.  Notices that differ in a word or two match
the same place; the one covered best gives the label.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.license_texts import IDENTIFIERS, NAMES, NOTICES, PHRASES
from skein.llm.words import alphanumeric_words, codes, gram_codes, longs, rows_of

GRAM_WORDS = 2
BITS = 63

#: A notice is found if a span covers this share of its word pairs, and as large a share of the span is covered.
COVERED = 0.6
#: Diagonals of a notice merge across gaps of up to this share of its length.
DRIFT = 0.1


def _template_grams(spark: SparkSession) -> tuple[DataFrame, list[str]]:
    """Word pairs of the templates with their position ``at``, also as one bit in one of the columns named beside."""
    names = NAMES + [(label, f"SPDX-License-Identifier: {name}") for label, name in IDENTIFIERS]
    texts = [("place", *p) for p in PHRASES] + [("name", *n) for n in names] + [("notice", *n) for n in NOTICES]
    pairs = [longs(gram_codes(codes(alphanumeric_words(text.encode())), GRAM_WORDS)).tolist() for *_, text in texts]
    columns = [f"b{i}" for i in range(1 + max(map(len, pairs)) // BITS)]
    rows = []
    for number, ((kind, label, _), grams) in enumerate(zip(texts, pairs, strict=True)):
        drift = int(len(grams) * DRIFT) if kind == "notice" else 0
        for at, gram in enumerate(grams):
            bits = [1 << at % BITS if at // BITS == i else 0 for i in range(len(columns))]
            rows.append((gram, number, at, label, kind, len(grams), drift, *bits))
    return spark.createDataFrame(rows, "gram long, template int, at int, label string, kind string, size int, drift int, "
                                 + ", ".join(f"{c} long" for c in columns)), columns


def license_spans(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every row of ``docs`` (doc_id, text).

    Returns ``row_id``, ``doc_id``, ``n_words``, ``spans``: an array of
    ``(start, label, kind, covered)``, where ``start`` is the word at which the
    copy begins, ``kind`` is ``place`` or ``name`` for a licence's name, found word for
    word, or ``notice``, and ``covered`` is the share of the template found.  Null texts have no words; repeated rows are
    scanned one by one; other columns are ignored.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [codes(alphanumeric_words(t)) for (t,) in rows_of(iter([part]), "text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, found), pa.int64()),
                     pa.array([longs(gram_codes(c, GRAM_WORDS)) for c in found], pa.list_(pa.int64()))],
                    ["doc_id", "n_words", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, n_words long, grams array<long>").withColumn(
        "row_id", F.monotonically_increasing_id())
    grams = rows.select("row_id", "doc_id", "n_words", F.posexplode_outer("grams").alias("pos", "gram"))
    templates, bits = _template_grams(docs.sparkSession)
    row, template = ["row_id", "doc_id", "n_words"], ["template", "label", "kind", "size", "drift"]
    votes = grams.join(F.broadcast(templates), "gram", "left").groupBy(
        *row, *template, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        *(F.bit_or(b).alias(b) for b in bits), F.count("at").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))

    along = Window.partitionBy("row_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift"), F.lit(True))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(along)).groupBy(
        *row, *template, "copy").agg(
        sum(F.bit_count(F.bit_or(b)) for b in bits).alias("found"), F.min("first").alias("first"), F.max("last").alias(
            "last"), F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("start"))
    covered = F.col("found") / F.col("size")
    dense = F.col("found") / (F.col("last") - F.col("first") + 1)
    right = F.when(F.col("kind") != "notice", F.col("found") == F.col("size")).otherwise((covered >= COVERED) & (dense >= COVERED))
    span = F.when(right, F.struct("start", "label", "kind", covered.alias("covered")))
    place = F.when(right, F.struct("start", "kind"))
    best = merged.groupBy(*row, place.alias("place")).agg(F.max_by(span, F.struct(covered, "size", "label")).alias("span"))
    return best.groupBy(*row).agg(F.collect_list("span").alias("spans"))


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document with its licence labels.

    ``doc_id``, ``n_words``, ``n_base`` (places of the names counted), ``first_word`` and
    ``last_word`` (their first and last start, else null), ``base_labels`` (labels of
    these names) and ``labels`` (those and the labels of other names, tags and notices), both sorted and
    comma-joined, and ``score``: the largest share found of any template, 0 without one.
    """
    base = F.filter("spans", lambda s: s.kind == "place")
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    starts = F.transform(base, lambda s: s.start.cast("long"))
    return license_spans(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.covered)), F.lit(0.0)).alias("score"))
