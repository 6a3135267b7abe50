"""Jobs over the follower graph given as N-Triples lines (``follow_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import clustering as cl
from skein.operators import graph as g
from skein.operators.fixpoint import write_round_table
from skein.operators.suggestions import suggested_links
from skein.sources import ntriples as nt
from skein.sources.tables import load_table

FOLLOWS = "http://social.example.org/follows"


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst)`` for every valid follows triple (follower, followed), repeats kept."""
    triples = nt.parse_lines(load_table(spark, folder, "follow_lines"))
    kept = triples.where((F.col("p") == FOLLOWS) & (F.col("s_kind") == "iri") & (F.col("o_kind") == "iri"))
    return kept.select(F.col("s").alias("src"), F.col("o").alias("dst"))


def follower_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every user over the distinct directed follows edges (self-loops included)."""
    edges = follow_edges(spark, folder).distinct()
    vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return g.pagerank(vertices, edges).select(F.col("id").alias("vertex"), "rank")


def follower_modularity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of the undirected follower graph by greedy modularity merging."""
    return cl.modularity_clusters(follow_edges(spark, folder))


def follower_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Newman modularity of the clustering of the follower graph, one row."""
    edges = follow_edges(spark, folder)
    return cl.modularity(edges, cl.modularity_clusters(edges))


def follower_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts that most of those whom a user follows follow already, without those that the user follows."""
    edges = write_round_table(follow_edges(spark, folder).where("src != dst").distinct())
    return suggested_links(edges, k).toDF("user", "pos", "suggestion", "common")


# DuckDB: distinct follower pairs without self-loops, and the ten suggestions with most common accounts.
FOLLOWER_SUGGESTIONS_SQL = r"""
with m as (
  select regexp_extract(line, '^[ \t]*<([^<>" ]+)>[ \t]+<http://social.example.org/follows>[ \t]+<([^<>" ]+)>[ \t]*\.[ \t]*\r?$', ['a', 'b']) as r from follow_lines
), e as (select distinct r.a as a, r.b as b from m where r.a <> '' and r.a <> r.b),
c as (
  select x.a as "user", y.b as suggestion, count(*) as common from e x join e y on x.b = y.a
  where x.a <> y.b group by all
), f as (select c.* from c anti join e on c."user" = e.a and c.suggestion = e.b)
select "user", pos, suggestion, common from (
  select *, cast(row_number() over (partition by "user" order by common desc, suggestion) as int) as pos from f
) where pos <= 10
"""
