"""Suggested links against plain counting, with hubs of every size."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from skein.operators.suggestions import suggested_links


@pytest.mark.parametrize("hub_links", [0, 3, 8, 1000])
def test_suggestions_through_hubs(spark, hub_links):
    rng = random.Random(5)
    draw = lambda: f"v{min(int(rng.paretovariate(0.6)), 60):02d}"
    edges = sorted({(a, b) for a, b in ((draw(), draw()) for _ in range(500)) if a != b})
    out: dict[str, set[str]] = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
    want = []
    for a in out:
        common = Counter(c for b in out[a] for c in out.get(b, ()) if c != a and c not in out[a])
        best = sorted(common.items(), key=lambda x: (-x[1], x[0]))[:4]
        want += [(a, i + 1, c, n) for i, (c, n) in enumerate(best)]
    got = suggested_links(spark.createDataFrame(edges, "src string, dst string"), 4, hub_links)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
