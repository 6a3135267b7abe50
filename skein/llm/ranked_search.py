"""Exact ranking of documents for queries, with blocks of similar documents skipped by safe bounds.

A document becomes a vector of what each query term is worth in it.  A task indexes one
segment of documents after another.  Similar vectors lie on the same sides of random
planes, and this orders the documents; the posting list of each term is cut in this order
into blocks, and a block stores the greatest worth of every term among its documents.
The sum of these over a query's terms is at least the score of every document in the
block, so a block is left out only if the sum is below the score that the query's results
have reached.  Nothing is approximate, and only each task's best results are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.tables import written
from skein.llm.words import alphanumeric_words, rows_of

#: Documents times terms in the table of one segment, at most documents in it, and documents in a block.
SEGMENT_CELLS, SEGMENT_DOCS, BLOCK_DOCS = 4_000_000, 1024, 16
PLANES = 16
#: Characters of queries that one pass over the documents serves; more queries take more passes.
PASS_CHARS = 1_000_000


class Query:
    """The terms of a query as places in the vocabulary, its best results so far, and the score they have reached."""

    def __init__(self, words: list[bytes], vocabulary: dict[bytes, int], k: int) -> None:
        counts = sorted(Counter(vocabulary[w] for w in words).items())
        self.terms, self.repeats = np.array(counts, np.int64).reshape(-1, 2).T
        self.k, self.reached = k, 1
        self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the ``k`` best of the old and the given results: highest score, then smallest id."""
        real = scores >= self.reached
        ids, scores = np.concatenate([self.ids, ids[real]]), np.concatenate([self.scores, scores[real]])
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.k:
            self.reached = int(self.scores[-1])


class Segment:
    """Documents with the worth of each term, their posting lists, and summaries of the lists that queries read."""

    def __init__(self, ids: np.ndarray, table: np.ndarray, columns: list[np.ndarray]) -> None:
        planes = np.random.default_rng(7).standard_normal((table.shape[1], PLANES))
        order = np.lexsort((table @ planes > 0).T)
        self.ids, self.table, self.columns = ids[order], table[order], columns
        self.most = table.max(axis=0, initial=0)
        self.summaries: dict[int, np.ndarray] = {}

    @cached_property
    def postings(self) -> list[np.ndarray]:
        """The documents that hold each term."""
        terms, docs = np.nonzero(self.table.T)
        return np.split(docs, np.searchsorted(terms, np.arange(1, self.table.shape[1])))

    def bounds(self, term: int, query: Query) -> np.ndarray:
        """For every block of a posting list, a score that no document in it exceeds."""
        columns = self.columns[term]
        if term not in self.summaries:
            docs = self.postings[term]
            self.summaries[term] = np.maximum.reduceat(self.table[np.ix_(docs, columns)], np.arange(0, len(docs), BLOCK_DOCS))
        return self.summaries[term][:, np.searchsorted(columns, query.terms)] @ query.repeats

    def candidates(self, query: Query) -> np.ndarray:
        """All documents that can reach the score of the query's results.

        Lists are read in the order of what their term can add, until the remaining terms
        cannot reach the score even together.
        """
        most = self.most[query.terms] * query.repeats
        order = np.argsort(-most, kind="stable")
        remaining = np.cumsum(most[order][::-1])[::-1]
        found = [np.zeros(0, np.int64)]
        for term in query.terms[order[remaining >= query.reached]]:
            docs = self.postings[term]
            if len(docs):
                found.append(docs[np.repeat(self.bounds(term, query) >= query.reached, BLOCK_DOCS)[:len(docs)]])
        return np.unique(np.concatenate(found))

    def answer(self, query: Query) -> None:
        """Add the segment's best documents to the results of the query."""
        docs = self.candidates(query) if len(query.ids) == query.k else np.arange(len(self.ids))
        query.add(self.ids[docs], self.table[np.ix_(docs, query.terms)] @ query.repeats)


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: the number of all terms, and places and counts of those in the vocabulary."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, doc in rows_of(iter([batch]), "text", "doc_id"):
                words = alphanumeric_words(text)
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                out.append((doc, len(words), list(counts.keys()), list(counts.values())))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())), strict=True)],
                ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(vectors, "doc_id long, n long, terms array<int>, counts array<int>")


def _best_of_tasks(vectors: DataFrame, words: list[list[bytes]], vocabulary: dict[bytes, int], k: int) -> DataFrame:
    """``(query, doc_id, score)``: the ``k`` best documents of every task for each query."""
    total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_terms = total[0], total[1] or 0
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [Query(w, vocabulary, k) for w in words]
        beside: list[list[np.ndarray]] = [[] for _ in vocabulary]
        for query in queries:
            for term in query.terms:
                beside[term].append(query.terms)
        columns = [np.unique(np.concatenate(b)) for b in beside]
        size = max(BLOCK_DOCS, min(SEGMENT_DOCS, SEGMENT_CELLS // max(1, len(vocabulary))))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                part = part.filter(part.column("doc_id").is_valid())
                ids, lengths = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
                terms, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
                rows = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy(zero_copy_only=False))
                length = 75 + 25 * lengths * n_docs // n_terms if n_terms else lengths
                table = np.zeros((len(ids), len(vocabulary)), np.int64)
                table[rows, terms] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[rows]))
                segment = Segment(ids, table, columns)
                for query in queries:
                    segment.answer(query)
        for number, query in enumerate(queries):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(query.ids), number), "doc_id": query.ids, "score": query.scores})

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def _answers(docs: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """Results of a bounded number of queries (item_id, text)."""
    words = [alphanumeric_words((q.text or "").encode()) for q in queries]
    vocabulary = {w: i for i, w in enumerate(sorted({w for q in words for w in q}))}
    best = _best_of_tasks(written(term_vectors(docs, vocabulary), "term-vectors"), words, vocabulary, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``queries`` (item_id, text).

    Returns ``(item_id, rank, doc_id, score)``; equal scores rank by doc_id, and documents
    that hold no term of weight are left out.  A term weighs more the fewer documents hold
    it; a document gains less from every further occurrence and from being long.

    Null and empty texts have no terms, and queries without terms no results.  Equal
    rows of ``queries`` count once, and rows that share only the item_id are ranked
    apart.  Documents without a doc_id count in the weights but are not returned.  Other columns are ignored.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").distinct()
    passes = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    results = []
    for number in range(passes):
        some = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        ids = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(some)], T.StructType([
            T.StructField("query", T.LongType()), queries.schema["item_id"]]))
        results.append(_answers(docs, some, k).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, results)
