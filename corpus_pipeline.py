"""A corpus pipeline: quality rules, near duplicates, benchmark passages, source mix and shards.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables of
trusted labels and benchmark items, and returns a DataFrame.  All but the last
return documents with the columns that they got.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skein.llm import decontaminate, jaccard_join, mixing, quality, sharding
from skein.llm.queries import trusted_documents
from skein.llm.tables import written
from skein.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs, trusted_documents(spark, folder))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, load_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document to a shard and a slot; shards keep the order of the mix."""
    return sharding.sharded(docs, keep=[c for c in docs.columns if c != "doc_id"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written and read again."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
