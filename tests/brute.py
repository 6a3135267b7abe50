"""Plain-Python reference implementations used to check the distributed jobs on small inputs."""

from __future__ import annotations

from collections import defaultdict


def pagerank(vertices, edges, reset=0.15, tol=1e-12):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    r = {v: reset for v in vertices}
    while True:
        acc = {v: 0.0 for v in vertices}
        for s, ds in out.items():
            for d in ds:
                acc[d] += r[s] / len(ds)
        new = {v: reset + (1 - reset) * acc[v] for v in vertices}
        if max(abs(new[v] - r[v]) for v in vertices) < tol:
            return new
        r = new


def closure(pairs):
    reach = set(pairs)
    while True:
        step = {(a, d) for (a, b) in reach for (c, d) in pairs if b == c}
        if step <= reach:
            return reach
        reach |= step


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"


def rdfs_closure(triples, rules):
    """Naive closure of (s, p, o) triples whose terms are opaque strings (IRIs only)."""
    facts = set(triples)
    while True:
        new = set()
        by_p = defaultdict(set)
        for s, p, o in facts:
            by_p[p].add((s, o))
        sp, sc = by_p[RDFS + "subPropertyOf"], by_p[RDFS + "subClassOf"]
        for s, p, o in facts:
            if "rdfs2" in rules:
                new |= {(s, RDF_TYPE, c) for (q, c) in by_p[RDFS + "domain"] if q == p}
            if "rdfs3" in rules:
                new |= {(o, RDF_TYPE, c) for (q, c) in by_p[RDFS + "range"] if q == p}
            if "rdfs7" in rules:
                new |= {(s, q, o) for (a, q) in sp if a == p}
        if "rdfs5" in rules:
            new |= {(a, RDFS + "subPropertyOf", d) for (a, b) in sp for (c, d) in sp if b == c}
        if "rdfs11" in rules:
            new |= {(a, RDFS + "subClassOf", d) for (a, b) in sc for (c, d) in sc if b == c}
        if "rdfs9" in rules:
            new |= {(x, RDF_TYPE, d) for (x, c) in by_p[RDF_TYPE] for (a, d) in sc if a == c}
        if new <= facts:
            return facts
        facts |= new
