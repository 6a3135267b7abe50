"""Links to suggest in a directed graph: for each vertex the ends of most paths of two links.

A hub with many links in and out joins every pair of its two sides, so such paths grow with
the square of its links.  Only paths through other vertices are therefore counted one by
one.  What hubs add depends only on the set of hubs that a vertex links to, and few sets
occur.  For each set it is enough to rank as many ends as can be wanted: ``k``, and one for
each end that may be left out since the vertex links to it already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.fixpoint import write_round_table

#: Vertices with more links out than this are hubs.
HUB_LINKS = 500


def suggested_links(edges: DataFrame, k: int, hub_links: int = HUB_LINKS) -> DataFrame:
    """``(src, pos, dst, common)``: for each ``src`` the ``k`` ends of most paths src-by-dst, ties by ``dst``.

    ``edges`` (src, dst) are distinct and without loops.  Ends that ``src`` links to are left out.
    """
    hubs = edges.groupBy(F.col("src").alias("by")).count().where(F.col("count") > hub_links).select("by")
    first, second = edges.toDF("src", "by"), edges.toDF("by", "dst")
    counted = first.join(second.join(hubs, "by", "left_anti"), "by").where("src != dst").groupBy("src", "dst").agg(
        F.count("*").alias("common"))

    to_hubs = first.join(hubs, "by").groupBy("src").agg(F.array_sort(F.collect_list("by")).alias("hubs"))
    from_hubs = second.join(hubs, "by")
    by_hubs = from_hubs.groupBy("dst").agg(F.collect_list("by").alias("linked_by"))
    # Ends of other paths get the number of paths through hubs as well.
    through = F.coalesce(F.size(F.array_intersect("hubs", "linked_by")), F.lit(0))
    counted = counted.join(to_hubs, "src", "left").join(by_hubs, "dst", "left").select(
        "src", "dst", (F.col("common") + through).alias("common"))

    # The number of ends wanted is rounded up to a power of two, so that few lists are made.
    links = edges.groupBy("src").agg(F.count("*").alias("links"))
    wanted = F.pow(F.lit(2), F.ceil(F.log2(F.col("links") + k + 1))).cast("long")
    users = write_round_table(to_hubs.join(links, "src").select("src", "hubs", wanted.alias("wanted")))
    lists = users.select("hubs", "wanted").distinct().select("hubs", "wanted", F.explode("hubs").alias("by"))
    # An end linked by one hub only counts if it is among the first of that hub; one linked by several always may.
    place = F.row_number().over(Window.partitionBy("by").orderBy("dst"))
    ends = write_round_table(from_hubs.withColumn("place", place).join(
        by_hubs.select("dst", (F.size("linked_by") > 1).alias("shared")), "dst"))
    ranked = lists.join(ends, "by").where("shared or place <= wanted").groupBy("hubs", "wanted", "dst").agg(F.count("*").alias("common"))
    best = F.row_number().over(Window.partitionBy("hubs", "wanted").orderBy(F.desc("common"), "dst"))
    ranked = ranked.withColumn("best", best).where("best <= wanted").select("hubs", "wanted", "dst", "common")
    through_hubs = users.join(ranked, ["hubs", "wanted"]).where("src != dst").select("src", "dst", "common")

    # An end found both ways has its full count in one of the rows, which is the greater.
    found = counted.union(through_hubs).groupBy("src", "dst").agg(F.max("common").alias("common"))
    fresh = found.join(edges, ["src", "dst"], "left_anti")
    pos = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("common"), "dst"))
    return fresh.withColumn("pos", pos).where(F.col("pos") <= k).select("src", "pos", "dst", "common")
