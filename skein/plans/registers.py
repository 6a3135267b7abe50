"""Jobs that bring the archive dumps and the partner registers together as one graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.rdf import TRIPLE_COLUMNS
from skein.operators.fixpoint import write_round_table
from skein.operators.inference import SAME_AS, equal_terms, replace_terms
from skein.plans.kb import write_ntriples
from skein.session import scratch_path
from skein.sources import ntriples as nt
from skein.sources.tables import load_table


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    lines = load_table(spark, folder, "kb_lines").unionByName(load_table(spark, folder, "register_lines"))
    return nt.parse_lines(lines)


def equal_archive_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Every term that reasoning proves equal to another one, with the smallest term of its group."""
    return equal_terms(_parsed(spark, folder).select(*TRIPLE_COLUMNS).distinct()).select("term", "kind", "canonical")


def merged_graph(triples: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct triples over canonical terms, without ``owl:sameAs``, and the number of files that state each."""
    kept = replace_terms(triples.where(F.col("p") != SAME_AS), groups, predicates=False)
    return kept.groupBy(*TRIPLE_COLUMNS).agg(F.count_distinct("file").alias("files"))


def integrated_graph(spark: SparkSession, folder: str) -> DataFrame:
    """One graph of both sources with one node per real thing, also written as N-Triples text."""
    triples = _parsed(spark, folder)
    merged = write_round_table(merged_graph(triples, equal_terms(triples.select(*TRIPLE_COLUMNS).distinct())))
    write_ntriples(merged.select(*TRIPLE_COLUMNS), scratch_path(spark, "integrated-graph"))
    return merged
