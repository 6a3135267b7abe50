"""Path patterns, withdrawn facts and blank nodes that are local to files, against plain-Python searches."""

from __future__ import annotations

import random

from skein.functions.rdf import RDF_TYPE, TRIPLE_COLUMNS
from skein.operators.blank_nodes import merged_graph, same_nodes
from skein.operators.paths import Part, path_pairs
from skein.plans import kb

COLUMNS = ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)


def searched(edges, parts):
    """Pairs found by walking from every term, one automaton state for each part."""
    out = set()
    for start in {e[0] for e in edges} | {e[2] for e in edges}:
        seen, todo = set(), [(start, 0)]
        while todo:
            at, i = todo.pop()
            if (at, i) in seen:
                continue
            seen.add((at, i))
            if i == len(parts):
                out.add((start, at))
                continue
            part = parts[i]
            onward = [d for s, p, d in edges if s == at and p in part.forward] + [s for s, p, d in edges if d == at and p in part.backward]
            todo += [(t, i if part.repeated else i + 1) for t in onward]
            if part.repeated:
                todo.append((at, i + 1))
    return out


def test_path_pairs(spark):
    rnd = random.Random(1)
    parts = [Part(["shows"], ["shown"], True), Part(["by", "with"]), Part(["same"], ["same"], True)]
    edges = [(rnd.randrange(40), rnd.choice(["shows", "shown", "by", "same", "with", "else"]), rnd.randrange(40)) for _ in range(90)]
    edges += [(i, "shows", i + 1) for i in range(100, 140)] + [(140, "shows", 100), (120, "by", 3)]
    got = path_pairs(spark.createDataFrame(edges, "src long, p string, dst long"), parts).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == searched(edges, parts)
    assert path_pairs(spark.createDataFrame([], "src long, p string, dst long"), parts).count() == 0


def test_rights_holders(spark, small_dir):
    edges = [(tuple(r.src), r.p, tuple(r.dst)) for r in kb._node_edges(kb.kb_graph(spark, small_dir)).collect()]
    prop = kb.ARCHIVE + "prop/"
    same = "http://www.w3.org/2002/07/owl#sameAs"
    wanted = [e for e in edges if e[1] == same or e[1].removeprefix(prop) in ("depicts", "depictedIn", "author", "photographer", "illustrator")]
    parts = [Part([prop + "depicts"], [prop + "depictedIn"], True), Part([prop + "author", prop + "photographer", prop + "illustrator"]),
             Part([same], [same], True)]
    got = kb.kb_rights_holders(spark, small_dir).collect()
    assert {((r.work, r.work_kind), (r.holder, r.holder_kind)) for r in got} == searched(wanted, parts) and got


def same_by_hand(triples):
    """Groups of (file, label), split until every group's nodes have the same triples."""
    local = lambda f, t, k: (f, t) if k == "bnode" else None
    nodes = {n for f, s, sk, p, o, ok in triples for n in (local(f, s, sk), local(f, o, ok)) if n}
    group = dict.fromkeys(nodes, 0)
    while True:
        seen = {n: set() for n in nodes}
        for f, s, sk, p, o, ok in triples:
            a, b = local(f, s, sk), local(f, o, ok)
            triple = (group[a] if a else s, sk, p, group[b] if b else o, ok)
            for place, n in (("s", a), ("o", b)):
                if n:
                    seen[n].add((place, triple))
        numbers = {}
        new = {n: numbers.setdefault(frozenset(seen[n]), len(numbers)) for n in sorted(nodes)}
        if len(numbers) == len(set(group.values())):
            first = {}
            for n in sorted(nodes):
                first.setdefault(new[n], n)
            return {(*n, *first[new[n]]) for n in nodes}
        group = new


def test_blank_nodes_of_several_files(spark):
    rnd = random.Random(3)
    triples = [("a", f"_:n{i}", "bnode", "next", f"_:n{i + 1}", "bnode") for i in range(12)] + [("a", "_:n12", "bnode", "name", "end", "literal")]
    for _ in range(60):
        s, o = ((f"_:b{rnd.randrange(14)}", "bnode") if rnd.random() < 0.6 else (f"i{rnd.randrange(3)}", "iri") for _ in range(2))
        triples.append((rnd.choice("ab"), *s, rnd.choice("pq"), *o))
    renamed = [("c", s + "x" * (sk == "bnode"), sk, p, o + "x" * (ok == "bnode"), ok) for f, s, sk, p, o, ok in triples if f == "a"]
    table = lambda rows: spark.createDataFrame([(*r, "", "") for r in rows], f"file string, {COLUMNS}")
    got = same_nodes(table(triples + renamed + triples[:5]))
    assert {tuple(r)[:4] for r in got.collect()} == same_by_hand(triples + renamed)
    own = same_nodes(table(triples))
    assert merged_graph(table(triples + renamed), got).count() == merged_graph(table(triples), own).count()
    assert same_nodes(table([("a", "i", "iri", "p", "j", "iri")])).count() == 0


def test_work_documents(spark, small_dir):
    closed = [tuple(r) for r in kb.kb_rdfs_simple(spark, small_dir).select(*TRIPLE_COLUMNS).collect()]
    prop, by_subject = kb.ARCHIVE + "prop/", {}
    for s, sk, p, *o in closed:
        by_subject.setdefault((s, sk), {}).setdefault(p, []).append(tuple(o))

    def links(node, p):
        return {(o, k) for o, k, _, _ in by_subject.get(node, {}).get(p, []) if k != "literal"}

    def texts(node, p):
        return {(o, lang) for o, k, _, lang in by_subject.get(node, {}).get(p, []) if k == "literal"}

    want = {}
    for node in by_subject:
        if node[1] == "literal" or kb.ARCHIVE + "class/Work" not in {o for o, _ in links(node, RDF_TYPE)}:
            continue
        above, todo = set(), list(links(node, prop + "category"))
        while todo:
            if (term := todo.pop()) not in above:
                above.add(term)
                todo += links(term, prop + "broader")
        people = [(o, sorted({t for t, _ in texts((o, k), kb.NAME)})) for o, k in links(node, prop + "contributor")]
        want[node] = (sorted({o for o, _ in links(node, RDF_TYPE)}), sorted(texts(node, prop + "description")), sorted(people),
                      sorted({o for o, _ in above}), sorted({o for o, _ in links(node, kb.LICENCE)}))
    rows = kb.kb_work_documents(spark, small_dir).collect()
    got = {(r.work, r.kind): (r.types, [tuple(d) for d in r.descriptions], [(c.term, c.names) for c in r.contributors], r.categories, r.licences)
           for r in rows}
    assert len(got) == len(rows) and got == want and any(w[2] for w in want.values())
