"""Rule mining on facts made for the test: a value that very many facts share."""

from __future__ import annotations

from skein.operators.rules import mine_rules


def test_rules_through_a_popular_value(spark):
    """Fifty thousand people of one country make 2.5 billion pairs, none of which is formed."""
    n = 50_000
    people = spark.range(n)
    facts = people.selectExpr("concat('p', id) as s", "'citizenOf' as p", "'land' as o").union(
        people.selectExpr("concat('p', id)", "'livesIn'", "concat('c', id % 100)")).union(
        spark.range(100).selectExpr("concat('c', id)", "'locatedIn'", "'land'"))
    got = {(r.head, *r.body): (r.support, r.head_coverage, r.pca_confidence) for r in mine_rules(facts).collect()}
    assert got == {("citizenOf(x,y)", "livesIn(x,z)", "locatedIn(z,y)"): (n, 1, 1), ("locatedIn(x,y)", "citizenOf(z,y)", "livesIn(z,x)"): (100, 1, 1)}
