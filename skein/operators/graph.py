"""Graph algorithms on ``vertices(id)`` and ``edges(src, dst)`` DataFrames.

All of them are loops of joins and aggregations whose per-round state is one
row per vertex; edges are partitioned once and reused across rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.fixpoint import BROADCAST_ROWS, FixpointNotReached, RoundStore, loop_table, semi_naive, write_round_table
from skein.session import checkpoint_root


# Out-edges per piece of a source.  A source with more out-edges than this is split into
# ceil(degree / HOT_DEGREE) pieces, each a separate join key, so no single task holds a hub's edges.
HOT_DEGREE = 50_000
#: Tasks that handle up to ``BROADCAST_ROWS`` links in a round of the component search.
FEW_LINKS_TASKS = 8


def split_sources(edges: DataFrame, hot_degree: int = HOT_DEGREE) -> tuple[DataFrame, DataFrame]:
    """Spread each source's out-edges over ``ceil(degree / hot_degree)`` join keys.

    Returns the edges with a ``__piece`` column (a hash of ``dst`` modulo the
    source's piece count) and ``(src, __n, __k)``: out-degree and piece count
    per source.  The vertex side of a join with these edges repeats each row
    ``__k`` times (see :func:`by_piece`), which adds at most
    ``edges / hot_degree`` rows in total.
    """
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("__n"))
    outdeg = outdeg.select("src", "__n", F.ceil(F.col("__n") / F.lit(hot_degree)).cast("int").alias("__k"))
    pieces = edges.join(outdeg, "src").withColumn(
        "__piece", F.pmod(F.xxhash64("dst"), F.col("__k")).cast("int"))
    return pieces, outdeg


def by_piece(state: DataFrame, split: bool = True) -> DataFrame:
    """One row per piece of each vertex (``__rp`` from 0 to ``__k - 1``) to meet :func:`split_sources` edges.

    With ``split`` false every vertex has a single piece, and the row is kept as it is.
    """
    if not split:
        return state.withColumn("__rp", F.lit(0))
    return state.withColumn("__rp", F.explode(F.sequence(F.lit(0), F.col("__k") - 1)))


def has_split_sources(outdeg: DataFrame) -> bool:
    """Whether any source of :func:`split_sources` has more than one piece."""
    return outdeg.where(F.col("__k") > 1).limit(1).count() > 0


def _rank_step(ranks: DataFrame, weighted: DataFrame, reset: float, carry: tuple[str, ...] = (),
               split: bool = True) -> DataFrame:
    """One power step; returns ``(id, rank, __old, __k, __base, *carry)``.  The previous ranks are read once:
    each vertex piece emits its contributions along its out-edges, and piece 0 also emits a record
    of the vertex itself (which carries ``__k``, the part ``__base`` of its rank that never changes and the
    ``carry`` columns), so vertices without in-edges are kept."""
    carry = ("__k", "__base", *carry)
    pieces = by_piece(ranks, split)
    joined = pieces.join(weighted, (pieces["id"] == weighted["src"]) & (pieces["__rp"] == weighted["__piece"]), "left")
    nothing = F.lit(None).cast("double")
    emitted = joined.select(F.explode(F.array(
        F.struct(F.col("dst").alias("v"), (F.col("rank") * F.col("w")).alias("c"), nothing.alias("old"),
                 *[F.lit(None).cast(ranks.schema[c].dataType).alias(c) for c in carry]),
        F.struct(F.when(F.col("__rp") == 0, F.col("id")).alias("v"), F.lit(0.0).alias("c"),
                 F.col("rank").alias("old"), *[F.col(c).alias(c) for c in carry]),
    )).alias("e")).where(F.col("e.v").isNotNull())
    summed = emitted.groupBy(F.col("e.v").alias("id")).agg(
        F.sum("e.c").alias("__s"), F.max("e.old").alias("__old"), *[F.max(f"e.{c}").alias(c) for c in carry])
    return summed.select("id", (F.col("__base") + F.lit(1.0 - reset) * F.col("__s")).alias("rank"), "__old", *carry)


def _moving_part(weighted: DataFrame, outdeg: DataFrame, reset: float) -> tuple[DataFrame, DataFrame]:
    """The vertices and edges whose ranks have to be found by iteration.

    A vertex without in-edges has the rank ``reset``, and one without out-edges passes nothing on.
    Returns ``(id, __k, __base)`` of the vertices that have both, where ``__base`` is ``reset`` and what the
    vertices without in-edges give, and the edges of ``weighted`` between them.
    """
    both = write_round_table(outdeg.join(weighted.select(F.col("dst").alias("src")).distinct(), "src").select("src", "__k"))
    marked = weighted.join(both.select("src", F.lit(True).alias("__moves")), "src", "left")
    given = marked.where(F.col("__moves").isNull()).groupBy(F.col("dst").alias("src")).agg(F.sum("w").alias("__given"))
    vertices = both.join(given, "src", "left").select(
        F.col("src").alias("id"), "__k", (F.lit(reset) + F.lit((1.0 - reset) * reset) * F.coalesce("__given", F.lit(0.0))).alias("__base"))
    edges = marked.where("__moves").join(both.select(F.col("src").alias("dst")), "dst", "left_semi").select(*weighted.columns)
    return vertices, edges


def _all_ranks(ranks: DataFrame, weighted: DataFrame, reset: float, split: bool) -> DataFrame:
    """``(number, rank, __old)`` of every vertex with in-edges: a power step over all edges from ``rank``, and one from ``__old``."""
    pieces = by_piece(ranks, split)
    joined = weighted.join(pieces, (pieces["id"] == weighted["src"]) & (pieces["__rp"] == weighted["__piece"]), "left")
    received = lambda c: F.lit(reset) + F.lit(1.0 - reset) * F.sum(F.coalesce(c, F.lit(reset)) * F.col("w"))
    return joined.groupBy(F.col("dst").alias("number")).agg(received("rank").alias("rank"), received("__old").alias("__old"))


def _largest_move() -> F.Column:
    return F.max(F.abs(F.col("rank") - F.col("__old")))


def _extrapolate(r0: F.Column, r2: F.Column, r4: F.Column) -> F.Column:
    """Aitken's delta-squared estimate from iterates two steps apart, where they shrink geometrically.

    Two-step spacing turns the alternating error of two-cycles into a one-signed one.
    Elsewhere the latest iterate is kept.
    """
    d1, d2 = r2 - r0, r4 - r2
    ratio = F.try_divide(d2, d1)
    usable = (F.abs(d1) > 1e-12) & (ratio > 0) & (ratio < 0.99)
    return F.when(usable, r4 - F.try_divide(d2 * d2, d2 - d1)).otherwise(r4)


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 1e-5,
             max_rounds: int = 1000, extrapolate: bool = True, hot_degree: int = HOT_DEGREE,
             broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Unnormalised PageRank: the fixed point of ``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))``.

    Nothing is redistributed from vertices without out-edges, so a vertex
    without in-edges keeps ``reset``.  Iteration continues until no rank moves
    by more than ``tol`` between two consecutive power steps.  ``edges`` must be
    distinct ``(src, dst)`` pairs over ids of ``vertices``.  Returns ``(id, rank)``.

    Only vertices with both in-edges and out-edges take part in the iteration
    (see :func:`_moving_part`); once they have settled, one step over all edges
    gives the ranks of all vertices, and the stopping test is made on these.

    The weighted edge list is prepared once by :func:`loop_table`: broadcast
    when it counts at most ``broadcast_rows`` rows, otherwise hash-partitioned
    by source piece (see :func:`split_sources`), sorted and checkpointed, so each
    step shuffles only the rank table to meet it and a source with millions of
    out-edges spreads over many tasks; per-destination sums aggregate partially
    before their shuffle, so popular destinations do not pile raw edges into one
    task either.  Four power steps run per Spark job.  With ``extrapolate``, each job ends with an Aitken extrapolation of every rank
    (Kamvar et al., WWW 2003) that restarts the power steps closer to the fixed
    point; the stopping test always compares two plain power steps.
    """
    checkpoint_root(edges.sparkSession)
    # Every step joins, sorts and shuffles ids, so the steps use short numbers in their place.
    numbers = write_round_table(vertices.select("id", F.monotonically_increasing_id().alias("number")))
    edges = write_round_table(edges.join(numbers.toDF("src", "__src"), "src").join(numbers.toDF("dst", "__dst"), "dst").select(
        F.col("__src").alias("src"), F.col("__dst").alias("dst")))
    pieces, outdeg = split_sources(edges, hot_degree)
    split = has_split_sources(outdeg)
    weighted = write_round_table(pieces.select("src", "__piece", "dst", (F.lit(1.0) / F.col("__n")).alias("w")))
    moving, inner = (write_round_table(part) for part in _moving_part(weighted, outdeg, reset))
    inner = loop_table(inner, inner.count(), "src", "__piece", broadcast_rows=broadcast_rows)
    store = RoundStore(edges.sparkSession, every=3)
    ranks = moving.select("id", F.lit(reset).alias("rank"), "__k", "__base")
    steps = 0
    while steps < max_rounds:
        s1 = _rank_step(ranks, inner, reset, (), split).select("id", "rank", "__k", "__base", F.col("__old").alias("h0"))
        s2 = _rank_step(s1, inner, reset, ("h0",), split).select(
            "id", "rank", "__k", "__base", "h0", F.col("rank").alias("h2"))
        s3 = _rank_step(s2, inner, reset, ("h0", "h2"), split).drop("__old")
        s4 = _rank_step(s3, inner, reset, ("h0", "h2"), split)
        steps += 4
        s4 = store.keep(s4, steps // 4)
        moved = s4.agg(_largest_move()).first()[0]
        if moved is None or moved <= tol:
            final = write_round_table(_all_ranks(s4, weighted, reset, split))
            moved = final.agg(_largest_move()).first()[0]
            if moved is None or moved <= tol:
                return numbers.join(final, "number", "left").select("id", F.coalesce("rank", F.lit(reset)).alias("rank"))
        nxt = _extrapolate(F.col("h0"), F.col("h2"), F.col("rank")) if extrapolate else F.col("rank")
        ranks = s4.select("id", nxt.alias("rank"), "__k", "__base")
    raise FixpointNotReached(f"PageRank did not converge in {max_rounds} steps")


def transitive_closure(edges: DataFrame, group: list[str] | None = None) -> DataFrame:
    """All ``(src, dst)`` with ``dst`` reachable from ``src`` in one or more steps, per ``group``.

    Round n knows all pairs up to 2^n steps apart.  Pairs exactly that far apart,
    each followed by a known pair, give those up to twice as far, so a chain of a
    thousand links takes ten rounds.  Cycles give pairs of a vertex with itself; no
    other reflexive pairs appear.
    """
    keys = list(group or [])
    pair = [*keys, "src", "dst"]
    known_store, far_store, fresh_store = (RoundStore(edges.sparkSession, every=1) for _ in range(3))
    far = known = known_store.keep(edges.select(*pair).distinct(), 0)

    def followed_by(pairs: DataFrame) -> DataFrame:
        onward = pairs.select(*keys, F.col("src").alias("dst"), F.col("dst").alias("__to"))
        return far.join(onward, [*keys, "dst"]).select(*keys, "src", F.col("__to").alias("dst")).distinct()

    while True:
        fresh = fresh_store.keep(followed_by(known).join(known, pair, "left_anti"), 1)
        if fresh.isEmpty():
            return known
        far = far_store.keep(followed_by(far).join(fresh, pair, "left_semi"), 1)
        known = known_store.keep(known.unionByName(fresh), 1)


def link_distances(links: DataFrame, group: list[str]) -> DataFrame:
    """``(<group>, src, dst, distance)``: the smallest number of links (src, dst) from each ``src`` to all it reaches.

    Round n finds the pairs that are n links apart, so the first find is the smallest.
    """
    following = links.select(*group, F.col("src").alias("dst"), F.col("dst").alias("__to"))

    def step(_known: DataFrame, delta: DataFrame) -> DataFrame:
        return delta.join(following, [*group, "dst"]).select(*group, "src", F.col("__to").alias("dst"), (F.col("distance") + 1).alias("distance"))

    return semi_naive(links.withColumn("distance", F.lit(1)), step, [*group, "src", "dst"])


def linked_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every end of an undirected edge ``(src, dst)``; ``component`` is the smallest id reached.

    Star contraction (Kiveris et al., SoCC 2014): alternately every vertex links
    its larger and its smaller neighbours to the smallest one it knows, until all
    vertices point at the smallest vertex of their component.  The number of
    rounds grows with the logarithm of a component's size, so long chains are
    cheap.  A hub's edges meet its one-row minimum in a join that adaptive
    execution can split.  Up to ``BROADCAST_ROWS`` links the minima are broadcast
    and tasks are few, since such a round takes as long as starting its tasks.
    """
    store = RoundStore(edges.sparkSession, every=1)
    known = store.keep(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("to")).distinct(), 0)
    before = _fingerprint(known)
    while True:
        few = before[0] <= BROADCAST_ROWS
        packed = lambda df: df.coalesce(FEW_LINKS_TASKS) if few else df
        minima = lambda df: F.broadcast(df) if few else df
        both = known.unionByName(known.select(F.col("to").alias("v"), F.col("v").alias("to")))
        low = packed(both.groupBy("v").agg(F.min("to").alias("low"))).select("v", F.least("v", "low").alias("low"))
        larger = both.join(minima(low), "v").where(F.col("to") > F.col("v")).select(F.col("to").alias("v"), F.col("low").alias("to"))
        larger = larger if few else larger.distinct()
        low = packed(larger.groupBy("v").agg(F.min("to").alias("low")))
        smaller = larger.join(minima(low), "v").where(F.col("to") != F.col("low")).select(
            F.col("to").alias("v"), F.col("low").alias("to"))
        known = store.keep(packed(smaller.unionByName(low.withColumnRenamed("low", "to")).distinct()), 1)
        after = _fingerprint(known)
        if after == before:
            roots = known.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
            return known.select(F.col("v").alias("id"), F.col("to").alias("component")).unionByName(roots)
        before = after


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and the sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("v", "to").cast("decimal(38,0)"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` where ``component`` is the smallest id of the vertex's undirected component."""
    linked = linked_components(edges)
    return vertices.select("id").distinct().join(linked, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
