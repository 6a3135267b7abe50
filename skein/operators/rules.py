"""Closed Horn-rule mining in the style of AMIE (Galárraga et al., WWW 2013), on fact DataFrames.

A rule has head ``r(x,y)`` and a body of one atom on ``x, y``, two atoms on
``x, y``, or a chain ``a(x,z) ∧ b(z,y)``, any atom possibly reversed.

- support: distinct ``(x, y)`` with ``r(x, y)`` whose body holds;
- head coverage: support / distinct pairs of ``r``;
- PCA confidence: support / distinct ``(x, y)`` where the body holds and
  ``r(x, y')`` holds for some ``y'``.

All rules are scored together, in steps that grow with the facts and not with the pairs
that a chain has at a popular ``z``.  Support starts from the facts of the head: the
``z`` of a chain are looked up from the end with fewer facts.  Rules short of the head
coverage go first.  A chain leads from ``x`` to at least as many ``y`` as its best ``z``
has, which bounds the confidence from counts per value; only chains that can still
reach the threshold have their pairs counted, and only for an ``x`` with several ``z``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.fixpoint import write_round_table


def _atom(pred: Column, first: str, second: str) -> Column:
    return F.concat(pred, F.lit(f"({first},{second})"))


def _oriented(facts: DataFrame, first: str, second: str, a: str, b: str) -> DataFrame:
    """Each fact as an atom over variables ``first``/``second``: forwards on (a, b), reversed on (b, a)."""
    fwd = facts.select(F.col("s").alias(a), F.col("o").alias(b), _atom(F.col("p"), first, second).alias("atom"))
    rev = facts.select(F.col("o").alias(a), F.col("s").alias(b), _atom(F.col("p"), second, first).alias("atom"))
    return fwd.unionByName(rev)


def _pairs_on_xy(facts: DataFrame) -> DataFrame:
    """Distinct ``(x, y, body)`` for bodies of one or two atoms on ``x, y``; ``body`` is a sorted array of atom texts."""
    on_xy = _oriented(facts, "x", "y", "x", "y").distinct()
    atoms = on_xy.groupBy("x", "y").agg(F.array_sort(F.collect_set("atom")).alias("atoms"))
    doubles = F.flatten(F.transform("atoms", lambda a: F.transform(F.filter("atoms", lambda b: b > a), lambda b: F.array(a, b))))
    return atoms.select("x", "y", F.explode(F.concat(F.transform("atoms", lambda a: F.array(a)), doubles)).alias("body"))


def _chain_support(facts: DataFrame, heads: DataFrame) -> DataFrame:
    """``(head, a1, a2, support)`` of the chains ``a1(x,z) ∧ a2(z,y)`` that hold for facts ``(x, y, head)``."""
    first, second = _oriented(facts, "x", "z", "x", "z"), _oriented(facts, "z", "y", "z", "y")
    sizes = first.groupBy(F.col("x").alias("v")).agg(F.count("*").alias("n"))
    sized = heads.join(sizes.toDF("x", "nx"), "x").join(sizes.toDF("y", "ny"), "y")
    first, second = first.withColumnRenamed("atom", "a1"), second.withColumnRenamed("atom", "a2")
    from_x = sized.where("nx <= ny").join(first, "x").join(second, ["z", "y"])
    from_y = sized.where("nx > ny").join(second, "y").join(first, ["x", "z"])
    columns = ["x", "y", "head", "a1", "a2"]
    return from_x.select(columns).union(from_y.select(columns)).distinct().groupBy("head", "a1", "a2").agg(F.count("*").alias("support"))


def _chain_pairs(facts: DataFrame, subjects: DataFrame, chains: DataFrame, min_confidence: float) -> DataFrame:
    """``(head, a1, a2, pca_pairs)`` of those ``chains`` (head, a1, a2, support) that can reach ``min_confidence``."""
    first = _oriented(facts, "x", "z", "x", "z").withColumnRenamed("atom", "a1").distinct()
    second = _oriented(facts, "z", "y", "z", "y").withColumnRenamed("atom", "a2").distinct()
    reached = first.join(chains.select("a1", "a2").distinct(), "a1").join(
        second.groupBy("z", "a2").agg(F.count("*").alias("n")), ["z", "a2"])
    per_x = write_round_table(reached.groupBy("x", "a1", "a2").agg(F.max("n").alias("least"), F.count("*").alias("ways")))
    by_head = per_x.join(subjects, "x").join(chains, ["head", "a1", "a2"])
    possible = write_round_table(by_head.groupBy("head", "a1", "a2", "support").agg(F.sum("least").alias("least")).where(
        F.col("support") >= F.col("least") * min_confidence).select("head", "a1", "a2"))
    several = per_x.where("ways > 1").join(possible.select("a1", "a2").distinct(), ["a1", "a2"]).select("x", "a1", "a2")
    counted = several.join(first, ["x", "a1"]).join(second, ["z", "a2"]).select("x", "a1", "a2", "y").distinct().groupBy(
        "x", "a1", "a2").agg(F.count("*").alias("n"))
    exact = per_x.where("ways = 1").select("x", "a1", "a2", F.col("least").alias("n")).union(counted)
    return exact.join(subjects, "x").join(possible, ["head", "a1", "a2"]).groupBy("head", "a1", "a2").agg(F.sum("n").alias("pca_pairs"))


def mine_rules(facts: DataFrame, min_head_coverage: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Rules with their support, head coverage and PCA confidence, filtered by the two thresholds.

    Columns: ``head`` (like ``citizenOf(x,y)``), ``body`` (sorted atoms), ``support``,
    ``head_coverage``, ``pca_confidence``.
    """
    f = write_round_table(facts.select("s", "p", "o").distinct())
    heads = f.select(F.col("s").alias("x"), F.col("o").alias("y"), _atom(F.col("p"), "x", "y").alias("head"))
    head_size = heads.groupBy("head").agg(F.count("*").alias("head_pairs"))
    subjects = heads.select("x", "head").distinct()

    def covering(support: DataFrame) -> DataFrame:
        return write_round_table(support.join(head_size, "head").where(F.col("support") / F.col("head_pairs") >= min_head_coverage))

    pairs = _pairs_on_xy(f)
    other = ~F.array_contains("body", F.col("head"))
    direct = covering(pairs.join(heads, ["x", "y"]).where(other).groupBy("head", "body").agg(F.count("*").alias("support")))
    direct_pairs = pairs.groupBy("x", "body").agg(F.count("*").alias("n")).join(subjects, "x").join(
        direct.select("head", "body"), ["head", "body"]).groupBy("head", "body").agg(F.sum("n").alias("pca_pairs"))

    chains = covering(_chain_support(f, heads))
    chain_pairs = _chain_pairs(f, subjects, chains.select("head", "a1", "a2", "support"), min_confidence)
    chained = chains.join(chain_pairs, ["head", "a1", "a2"]).withColumn("body", F.array_sort(F.array("a1", "a2")))

    columns = ["head", "body", "support", (F.col("support") / F.col("head_pairs")).alias("head_coverage"),
               (F.col("support") / F.col("pca_pairs")).alias("pca_confidence")]
    scored = direct.join(direct_pairs, ["head", "body"]).select(columns).union(chained.select(columns))
    return scored.where(F.col("pca_confidence") >= min_confidence)


def apply_rules(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Facts that ``rules`` (head, body, pca_confidence) predict and ``facts`` lacks: ``(s, p, o, rules, confidence)``.

    Only atoms that some rule's body names are joined, rule by rule.  ``rules``
    counts the rules that predict a fact, ``confidence`` is the greatest of theirs.
    """
    f = facts.select("s", "p", "o").distinct()
    atoms = rules.select("head", "pca_confidence", F.col("body")[0].alias("a1"), F.try_element_at("body", F.lit(2)).alias("a2"))
    chained = F.col("a1").endswith("(x,z)") | F.col("a1").endswith("(z,x)") | F.col("a1").endswith("(z,y)") | F.col("a1").endswith("(y,z)")
    from_x = F.col("a1").endswith("(x,z)") | F.col("a1").endswith("(z,x)")
    chains = atoms.where(chained).select("head", "pca_confidence", F.when(from_x, F.col("a1")).otherwise(F.col("a2")).alias("a1"),
                                         F.when(from_x, F.col("a2")).otherwise(F.col("a1")).alias("a2"))
    on_xy = _oriented(f, "x", "y", "x", "y").distinct()
    first = on_xy.withColumnRenamed("atom", "a1").join(atoms.where(~chained), "a1")
    single = first.where("a2 is null")
    double = first.join(on_xy.withColumnRenamed("atom", "a2"), ["x", "y", "a2"])
    chain = _oriented(f, "x", "z", "x", "z").withColumnRenamed("atom", "a1").join(chains, "a1").join(
        _oriented(f, "z", "y", "z", "y").withColumnRenamed("atom", "a2"), ["z", "a2"])
    columns = [F.col("x").alias("s"), F.expr("substring(head, 1, length(head) - 5)").alias("p"), F.col("y").alias("o"), "a1", "a2", "pca_confidence"]
    found = single.select(columns).union(double.select(columns)).union(chain.select(columns)).distinct()
    return found.join(f, ["s", "p", "o"], "left_anti").groupBy("s", "p", "o").agg(
        F.count("*").alias("rules"), F.max("pca_confidence").alias("confidence"))


def rule_lines(rules: DataFrame) -> DataFrame:
    """One text line per rule: ``head <= atom ∧ atom``."""
    return rules.select(F.concat(F.col("head"), F.lit(" <= "), F.array_join("body", " ∧ ")).alias("line"))
