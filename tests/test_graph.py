"""Iterative graph jobs against plain-Python references on small graphs with cycles."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

import brute
from skein.functions.rdf import RDF_TYPE, RDFS
from skein.operators import clustering as cl
from skein.operators import graph as g


def _random_edges(n, m, seed):
    rnd = random.Random(seed)
    edges = {(f"v{rnd.randrange(n):02d}", f"v{rnd.randrange(n):02d}") for _ in range(m)}
    return sorted(edges)


def test_pagerank_matches_power_iteration(spark):
    edges = _random_edges(25, 70, 3) + [("v00", "v01"), ("v01", "v00")]
    edges = sorted(set(edges))
    vertices = sorted({v for e in edges for v in e} | {"lonely"})
    want = brute.pagerank(vertices, edges)
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    got = {r.id: r.rank for r in g.pagerank(v, e, tol=1e-9).collect()}
    assert set(got) == set(vertices)
    for k in vertices:
        assert got[k] == pytest.approx(want[k], rel=1e-6)
    assert got["lonely"] == pytest.approx(0.15)


@pytest.mark.parametrize("broadcast_rows", [0, 200_000])
def test_pagerank_splits_hub_sources(spark, broadcast_rows):
    # A hub with out-edges to every vertex, split into pieces of at most two edges.
    edges = _random_edges(20, 40, 7) + [("hub", f"v{i:02d}") for i in range(20)] + [("v03", "hub")]
    edges = sorted(set(edges))
    vertices = sorted({v for e in edges for v in e} | {"lonely"})
    want = brute.pagerank(vertices, edges)
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    got = {r.id: r.rank for r in g.pagerank(v, e, tol=1e-9, hot_degree=2, broadcast_rows=broadcast_rows).collect()}
    assert set(got) == set(vertices)
    for k in vertices:
        assert got[k] == pytest.approx(want[k], rel=1e-6)


def test_transitive_closure_with_cycle(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")]
    e = spark.createDataFrame([("p", s, d) for s, d in pairs], "p string, src string, dst string")
    got = {(r.src, r.dst) for r in g.transitive_closure(e, group=["p"]).collect()}
    assert got == brute.closure(set(pairs))
    assert ("a", "a") in got and ("x", "x") not in got


def test_connected_components(spark):
    edges = _random_edges(40, 30, 5)
    vertices = sorted({v for e in edges for v in e})
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    got = {r.id: r.component for r in g.connected_components(v, e).collect()}
    assert got == brute.components(vertices, edges)


def test_connected_components_with_hubs(spark):
    # Two hubs joined through one shared leaf.
    edges = _random_edges(40, 30, 5) + [("h1", f"v{i:02d}") for i in range(0, 40, 3)] + [("h2", "v03"), ("h2", "zz")]
    vertices = sorted({v for e in edges for v in e} | {"alone"})
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    got = {r.id: r.component for r in g.connected_components(v, e).collect()}
    assert got == brute.components(vertices, edges)


def test_linked_components_of_a_long_chain(spark):
    order = list(range(1500))
    random.Random(3).shuffle(order)
    e = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = g.linked_components(e).collect()
    assert len(got) == 1500 and {r.component for r in got} == {0}


def _no_positive_merge(edges, clusters):
    simple = {tuple(sorted(e)) for e in edges if e[0] != e[1]}
    m = len(simple)
    deg, between = {}, {}
    for a, b in simple:
        ca, cb = clusters[a], clusters[b]
        deg[ca] = deg.get(ca, 0) + 1
        deg[cb] = deg.get(cb, 0) + 1
        if ca != cb:
            key = tuple(sorted((ca, cb)))
            between[key] = between.get(key, 0) + 1
    return all(2 * m * w - deg[a] * deg[b] <= 0 for (a, b), w in between.items())


def test_components_of_few_links_are_joined_without_a_shuffle(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30) if i != 15] + [(40, 3), (3, 40), (50, 50)], "src long, dst long")
    states, keep = [], g.RoundStore.keep
    monkeypatch.setattr(g.RoundStore, "keep", lambda store, df, n: states.append(df) or keep(store, df, n))
    expected = {i: 1 if i < 16 or i == 40 else 16 for i in [*range(1, 31), 40]}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {r.id: r.component for r in g.linked_components(edges).collect()} == expected
        assert len(states) > 2
        assert not any("SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString() for df in states)
        monkeypatch.setattr(g, "BROADCAST_ROWS", 0)
        assert {r.id: r.component for r in g.linked_components(edges).collect()} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_modularity_clusters_sample_graph(spark):
    # The 8-vertex, 13-edge graph shape used to illustrate the clustering.
    pairs = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (1, 6), (2, 3), (3, 4), (4, 5), (4, 7), (5, 6), (5, 7), (6, 7)]
    e = spark.createDataFrame([(f"v{a}", f"v{b}") for a, b in pairs], "src string, dst string")
    got = {r.vertex: r.cluster for r in cl.modularity_clusters(e).collect()}
    assert got == {f"v{i}": ("v0" if i < 4 else "v4") for i in range(8)}
    q = cl.modularity(e, spark.createDataFrame(list(got.items()), "vertex string, cluster string")).first()[0]
    assert q == pytest.approx(0.3432, abs=1e-4)


def test_modularity_clusters_random_graph(spark):
    rnd = random.Random(11)
    groups = [[f"g{k}_{i}" for i in range(rnd.randrange(4, 9))] for k in range(5)]
    edges = [(a, b) for grp in groups for a, b in itertools.combinations(grp, 2) if rnd.random() < 0.7]
    flat = [v for grp in groups for v in grp]
    edges += [(rnd.choice(flat), rnd.choice(flat)) for _ in range(12)]
    edges += [(edges[0][1], edges[0][0]), (flat[0], flat[0])]
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.cluster for r in cl.modularity_clusters(e).collect()}
    assert _no_positive_merge(edges, got)
    for c in set(got.values()):
        members = {v for v, k in got.items() if k == c}
        assert c == min(members)
        inner = [(a, b) for a, b in edges if a in members and b in members and a != b]
        assert brute.components(sorted(members), inner) == {v: c for v in members}


def _typed(spark, triples):
    rows = [(s, "iri", p, o, "iri", "", "") for s, p, o in triples]
    return spark.createDataFrame(rows, "s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string")


def test_follower_clusters_meet_the_stopping_condition(spark, small_dir):
    from skein.plans import follows

    edges = [(r.src, r.dst) for r in follows.follow_edges(spark, small_dir).collect()]
    got = {r.vertex: r.cluster for r in follows.follower_modularity_clusters(spark, small_dir).collect()}
    assert set(got) == {v for e in edges for v in e}
    assert _no_positive_merge(edges, got)
    for c in set(got.values()):
        members = {v for v, k in got.items() if k == c}
        inner = [(a, b) for a, b in edges if a in members and b in members and a != b]
        assert brute.components(sorted(members), inner) == {v: min(members) for v in members}


def test_rdfs_simple_on_a_dump_matches_naive_closure(spark, small_dir):
    from pyspark.sql import functions as F

    from skein.functions.rdf import term_text
    from skein.plans import kb

    def encoded(df):
        s = F.when(F.col("s_kind") == "literal", F.col("s")).otherwise(term_text(F.col("s"), F.col("s_kind")))
        o = term_text(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang"))
        return {(r.s, r.p, r.o) for r in df.select(s.alias("s"), "p", o.alias("o")).collect()}

    graph = encoded(kb.kb_graph(spark, small_dir))
    # Schema subjects that name predicates are written <iri>; rebuild the rules over encoded terms.
    facts = set(graph)
    sc, sp, dom, rng = RDFS + "subClassOf", RDFS + "subPropertyOf", RDFS + "domain", RDFS + "range"
    while True:
        by_p = {}
        for s, p, o in facts:
            by_p.setdefault(p, set()).add((s, o))
        new = set()
        dom_of = {(a, c) for a, c in by_p.get(dom, set()) if a.startswith("<")}
        rng_of = {(a, c) for a, c in by_p.get(rng, set()) if a.startswith("<")}
        sub_p = {(a, b) for a, b in by_p.get(sp, set()) if a.startswith("<") and b.startswith("<")}
        for s, p, o in facts:
            key = f"<{p}>"
            new |= {(s, RDF_TYPE, c) for a, c in dom_of if a == key}
            new |= {(o, RDF_TYPE, c) for a, c in rng_of if a == key}
            new |= {(s, q[1:-1], o) for a, q in sub_p if a == key}
        for pred in (sp, sc):
            pairs = by_p.get(pred, set())
            new |= {(a, pred, d) for a, b in pairs for c, d in pairs if b == c}
        new |= {(x, RDF_TYPE, d) for x, c in by_p.get(RDF_TYPE, set()) for a, d in by_p.get(sc, set()) if a == c}
        if new <= facts:
            break
        facts |= new
    assert encoded(kb.kb_rdfs_simple(spark, small_dir)) == facts


def test_triple_graph_pagerank_counts_parallel_edges(spark, small_dir):
    from skein.operators import triples as tr
    from skein.plans import kb

    edges = [((r.s_kind, r.s), (r.o_kind, r.o)) for r in tr.edges(kb.kb_graph(spark, small_dir)).collect()]
    assert len(set(edges)) < len(edges)
    want = brute.pagerank(sorted({v for e in edges for v in e}), edges)
    top = kb.kb_pagerank_top50(spark, small_dir).collect()
    assert len(top) == 50
    for r in top:
        assert r.rank == pytest.approx(want[(r.kind, r.term)], rel=1e-3)


def test_closure_of_a_long_chain_and_a_cycle(spark):
    n = 1100
    edges = spark.range(n).select(F.lit("chain").alias("p"), F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).unionByName(
        spark.range(5).select(F.lit("ring").alias("p"), F.col("id").alias("src"), ((F.col("id") + 1) % 5).alias("dst")))
    closed = g.transitive_closure(edges, group=["p"])
    rows = {r.p: (r.n, r.d) for r in closed.groupBy("p").agg(F.count("*").alias("n"), F.countDistinct("src", "dst").alias("d")).collect()}
    assert rows == {"chain": (n * (n + 1) // 2, n * (n + 1) // 2), "ring": (25, 25)}
    assert closed.where("p = 'chain' and src >= dst").isEmpty()
