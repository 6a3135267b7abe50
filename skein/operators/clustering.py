"""Greedy modularity clustering (Newman 2004) as a contraction loop over community tables.

Let ``m`` be the number of undirected edges, ``d(A)`` the degree sum of
community ``A`` and ``e(A, B)`` the edges between two communities.  Merging
``A`` and ``B`` changes modularity in proportion to ``2m·e(A,B) − d(A)·d(B)``,
an exact integer.

Each round every community picks its best neighbour (largest positive gain,
ties by the smaller id).  Mutually best pairs are the seeds of groups; a
community whose best partner belongs to a pair joins that pair's group.  A group
merges whole when its exact gain ``2m·E_inside − ((Σd)² − Σd²)/2`` is positive,
otherwise only its pair merges, so every round raises modularity.  The globally
best pair is always mutual, so a round merges something while any positive gain
remains, and the loop ends exactly when no adjacent pair has a positive gain.

Only community-level tables travel between rounds: the community edge list
(which shrinks as communities merge), degree sums, and the vertex membership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.fixpoint import FixpointNotReached, RoundStore
from skein.session import checkpoint_root

_GAIN = "decimal(38,0)"


def _relabel(col: str, mapping: DataFrame) -> DataFrame:
    return mapping.select(F.col("old").alias(f"__{col}_old"), F.col("new").alias(f"__{col}_new"))


def modularity_clusters(edges: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """``(vertex, cluster)`` for an undirected simple graph given as ``edges(src, dst)``.

    Self-loops are dropped and each unordered pair counts once.  ``cluster`` is
    the smallest vertex id of the community.
    """
    checkpoint_root(edges.sparkSession)
    simple = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()
    spark = edges.sparkSession
    stores = {name: RoundStore(spark, every=1) for name in ["simple", "members", "cdeg", "cedges", "best", "groups", "mapping"]}
    simple = stores["simple"].keep(simple, 0)
    m = simple.count()
    ends = simple.select(F.col("a").alias("v")).unionByName(simple.select(F.col("b").alias("v")))
    degrees = ends.groupBy("v").agg(F.count(F.lit(1)).cast(_GAIN).alias("d"))
    members = stores["members"].keep(degrees.select(F.col("v").alias("vertex"), F.col("v").alias("c")), 0)
    cdeg = stores["cdeg"].keep(degrees.select(F.col("v").alias("c"), "d"), 0)
    cedges = stores["cedges"].keep(simple.groupBy("a", "b").agg(F.count(F.lit(1)).cast(_GAIN).alias("w")), 0)
    two_m = F.lit(2 * m).cast(_GAIN)
    for round_no in range(1, max_rounds + 1):
        da = cdeg.select(F.col("c").alias("a"), F.col("d").alias("da"))
        db = cdeg.select(F.col("c").alias("b"), F.col("d").alias("db"))
        gains = cedges.join(da, "a").join(db, "b").select("a", "b", (two_m * F.col("w") - F.col("da") * F.col("db")).alias("g"))
        positive = gains.where(F.col("g") > 0)
        both = positive.select(F.col("a").alias("x"), F.col("b").alias("y"), "g").unionByName(
            positive.select(F.col("b").alias("x"), F.col("a").alias("y"), "g"))
        best = both.groupBy("x").agg(F.min(F.struct((-F.col("g")).alias("ng"), F.col("y").alias("y"))).alias("__b")).select(
            "x", F.col("__b.y").alias("y"))
        # Read several times below: computed once per round.
        best = stores["best"].keep(best, round_no)
        other = best.select(F.col("x").alias("y2"), F.col("y").alias("x2"))
        mutual = best.join(other, (F.col("x") == F.col("x2")) & (F.col("y") == F.col("y2"))).where(F.col("x") < F.col("y"))
        pair = mutual.select(F.col("x").alias("root_a"), F.col("y").alias("root_b"))
        # Groups: a mutually best pair plus the communities whose best partner is in it.
        roots = pair.select(F.col("root_a").alias("c"), F.col("root_a").alias("g")).unionByName(
            pair.select(F.col("root_b").alias("c"), F.col("root_a").alias("g")))
        leaves = best.join(roots.select(F.col("c").alias("x")), "x", "left_anti").join(
            roots.select(F.col("c").alias("y"), "g"), "y").select(F.col("x").alias("c"), "g")
        members_g = stores["groups"].keep(roots.unionByName(leaves), round_no)
        sized = members_g.join(cdeg, "c").groupBy("g").agg(
            F.sum("d").alias("sd"), F.sum(F.col("d") * F.col("d")).alias("sd2"), F.min("c").alias("gid"))
        ga = members_g.select(F.col("c").alias("a"), F.col("g").alias("ga"))
        gb = members_g.select(F.col("c").alias("b"), F.col("g").alias("gb"))
        inside = cedges.join(ga, "a").join(gb, "b").where(F.col("ga") == F.col("gb")).groupBy(F.col("ga").alias("g")).agg(
            F.sum("w").alias("e"))
        gain = two_m * F.col("e") - (F.col("sd") * F.col("sd") - F.col("sd2")) / 2
        whole = sized.join(inside, "g").where(gain > 0).select("g", "gid")
        grouped = members_g.join(whole, "g").select(F.col("c").alias("old"), F.col("gid").alias("new"))
        pairs_only = pair.join(whole.select(F.col("g").alias("root_a")), "root_a", "left_anti").select(
            F.col("root_b").alias("old"), F.col("root_a").alias("new"))
        merges = grouped.where(F.col("old") != F.col("new")).unionByName(pairs_only)
        mapping = stores["mapping"].keep(merges, round_no)
        if mapping.isEmpty():
            return members.select("vertex", F.col("c").alias("cluster"))
        ma, mb = _relabel("a", mapping), _relabel("b", mapping)
        moved = cedges.join(ma, F.col("a") == F.col("__a_old"), "left").join(mb, F.col("b") == F.col("__b_old"), "left")
        na, nb = F.coalesce("__a_new", "a"), F.coalesce("__b_new", "b")
        cedges = stores["cedges"].keep(
            moved.where(na != nb).select(F.least(na, nb).alias("a"), F.greatest(na, nb).alias("b"), "w")
            .groupBy("a", "b").agg(F.sum("w").alias("w")), round_no)
        mc = _relabel("c", mapping)
        cdeg = stores["cdeg"].keep(
            cdeg.join(mc, F.col("c") == F.col("__c_old"), "left").select(F.coalesce("__c_new", "c").alias("c"), "d")
            .groupBy("c").agg(F.sum("d").alias("d")), round_no)
        members = stores["members"].keep(
            members.join(mc, F.col("c") == F.col("__c_old"), "left").select("vertex", F.coalesce("__c_new", "c").alias("c")),
            round_no)
    raise FixpointNotReached(f"clustering still merging after {max_rounds} rounds")


def modularity(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Newman modularity ``Q`` of a partition, one row."""
    simple = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    ca = clusters.select(F.col("vertex").alias("a"), F.col("cluster").alias("ca"))
    cb = clusters.select(F.col("vertex").alias("b"), F.col("cluster").alias("cb"))
    tagged = simple.join(ca, "a").join(cb, "b")
    per = tagged.select(F.explode(F.array(
        F.struct(F.col("ca").alias("c"), (F.col("ca") == F.col("cb")).cast("long").alias("inside"), F.lit(1).alias("deg")),
        F.struct(F.col("cb").alias("c"), F.lit(0).cast("long").alias("inside"), F.lit(1).alias("deg")),
    )).alias("e")).groupBy("e.c").agg(F.sum("e.inside").alias("l"), F.sum("e.deg").alias("d"))
    # The edge total is a one-row aggregate, so joining it to every community is bounded.
    totals = simple.agg(F.count(F.lit(1)).alias("m"))
    return per.join(F.broadcast(totals), how="inner").agg(
        F.sum(F.col("l") / F.col("m") - F.pow(F.col("d") / (2 * F.col("m")), 2)).alias("modularity"))
