"""Operators on triple DataFrames: patterns, term sets, statistics and the property-graph view.

A term is identified by ``(term, kind, datatype, lang)``.  A subject is
``(s, s_kind, '', '')``; an object ``(o, o_kind, o_datatype, o_lang)``.  When a
literal has to stand in subject position (generalised triples from inference)
its ``s`` holds the literal's N-Triples text with ``s_kind = 'literal'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.rdf import TRIPLE_COLUMNS, parse_triple_line, term_text
from skein.functions.text import local_name

TERM_COLUMNS = ["term", "kind", "datatype", "lang"]


def find(triples: DataFrame, s: str | None = None, p: str | None = None, o: str | None = None,
         o_kind: str | None = None) -> DataFrame:
    """Triples matching a pattern; ``None`` is the wildcard ANY."""
    cond = F.lit(True)
    for col, val in [("s", s), ("p", p), ("o", o), ("o_kind", o_kind)]:
        if val is not None:
            cond = cond & (F.col(col) == val)
    return triples.where(cond)


def subject_terms(triples: DataFrame) -> DataFrame:
    return triples.select(F.col("s").alias("term"), F.col("s_kind").alias("kind"), F.lit("").alias("datatype"), F.lit("").alias("lang"))


def object_terms(triples: DataFrame) -> DataFrame:
    return triples.select(F.col("o").alias("term"), F.col("o_kind").alias("kind"), F.col("o_datatype").alias("datatype"),
                          F.col("o_lang").alias("lang"))


def distinct_terms(triples: DataFrame) -> DataFrame:
    """Distinct terms per position: ``(position, term, kind, datatype, lang)``."""
    subj = subject_terms(triples).withColumn("position", F.lit("subject"))
    pred = triples.select(F.col("p").alias("term"), F.lit("iri").alias("kind"), F.lit("").alias("datatype"), F.lit("").alias("lang"),
                          F.lit("predicate").alias("position"))
    obj = object_terms(triples).withColumn("position", F.lit("object"))
    return subj.unionByName(pred).unionByName(obj).distinct().select("position", *TERM_COLUMNS)


def triple_stats(graph: DataFrame) -> DataFrame:
    """Exact distinct triples, subjects, predicates and objects of a set of distinct triples."""
    return graph.agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_distinct(F.col("s"), F.col("s_kind")).alias("subjects"),
        F.count_distinct(F.col("p")).alias("predicates"),
        F.count_distinct(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang")).alias("objects"),
    )


def approx_triple_stats(triples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the four counts in one pass, without a shuffle of the triples."""
    return triples.agg(
        F.approx_count_distinct(F.xxhash64(*TRIPLE_COLUMNS), rsd).cast("double").alias("triples"),
        F.approx_count_distinct(F.xxhash64("s", "s_kind"), rsd).cast("double").alias("subjects"),
        F.approx_count_distinct("p", rsd).cast("double").alias("predicates"),
        F.approx_count_distinct(F.xxhash64("o", "o_kind", "o_datatype", "o_lang"), rsd).cast("double").alias("objects"),
    )


def property_usage(graph: DataFrame) -> DataFrame:
    """Triples per predicate with the predicate's local name, most used first."""
    counts = graph.groupBy(F.col("p").alias("predicate")).agg(F.count(F.lit(1)).alias("triples"))
    return counts.select("predicate", local_name(F.col("predicate")).alias("local_name"), "triples").orderBy(
        F.desc("triples"), "predicate"
    )


def edges(graph: DataFrame) -> DataFrame:
    """Property-graph edges: triples whose object is an IRI or blank node."""
    return graph.where(F.col("o_kind") != "literal")


def vertex_degrees(graph: DataFrame) -> DataFrame:
    """Every subject and object term with its in- and out-degree over the edges."""
    e = edges(graph)
    out_deg = e.groupBy(F.col("s").alias("term"), F.col("s_kind").alias("kind")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("o").alias("term"), F.col("o_kind").alias("kind")).agg(F.count(F.lit(1)).alias("in_degree"))
    vertices = subject_terms(graph).unionByName(object_terms(graph)).distinct()
    joined = vertices.join(out_deg, ["term", "kind"], "left").join(in_deg, ["term", "kind"], "left")
    is_node = F.col("kind") != "literal"
    return joined.select(
        *TERM_COLUMNS,
        F.when(is_node, F.coalesce("in_degree", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("in_degree"),
        F.when(is_node, F.coalesce("out_degree", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("out_degree"),
    )


def merge_dumps(parsed: DataFrame) -> DataFrame:
    """Set union of the triples of all files, with the number of files holding each triple."""
    return parsed.groupBy(*TRIPLE_COLUMNS).agg(F.count_distinct("file").alias("files")).select("files", *TRIPLE_COLUMNS)


def object_node(prefix: str = "") -> Column:
    """Object term as a subject-position key: the IRI or label, or a literal's N-Triples text."""
    o, kind = F.col(f"{prefix}o"), F.col(f"{prefix}o_kind")
    return F.when(kind == "literal", term_text(o, kind, F.col(f"{prefix}o_datatype"), F.col(f"{prefix}o_lang"))).otherwise(o)


def subject_as_object(s: Column, s_kind: Column) -> Column:
    """Struct ``(o, o_kind, o_datatype, o_lang)`` for a subject term moved to object position."""
    parsed = parse_triple_line(F.concat(F.lit("<x:s> <x:p> "), s, F.lit(" .")))
    node = F.struct(s.alias("o"), s_kind.alias("o_kind"), F.lit("").alias("o_datatype"), F.lit("").alias("o_lang"))
    lit = F.struct(parsed["o"].alias("o"), F.lit("literal").alias("o_kind"), parsed["o_datatype"].alias("o_datatype"),
                   parsed["o_lang"].alias("o_lang"))
    return F.when(s_kind == "literal", lit).otherwise(node)


def ntriples_lines(graph: DataFrame, include_literal_subjects: bool = False) -> DataFrame:
    """Canonical N-Triples text of each triple as column ``line``."""
    from skein.functions.rdf import triple_line

    src = graph if include_literal_subjects else graph.where(F.col("s_kind") != "literal")
    s_text = F.when(F.col("s_kind") == "literal", F.col("s"))
    line = F.when(F.col("s_kind") == "literal", F.concat_ws(" ", s_text, F.concat(F.lit("<"), F.col("p"), F.lit(">")),
                                                             term_text(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang")),
                                                             F.lit("."))).otherwise(
        triple_line(*[F.col(c) for c in TRIPLE_COLUMNS]))
    return src.select(line.alias("line"))


def filter_terms(triples: DataFrame, position: str, kind: str) -> DataFrame:
    """Triples whose subject or object (``position``) is of ``kind`` (iri, bnode or literal)."""
    col = {"subject": "s_kind", "object": "o_kind"}[position]
    return triples.where(F.col(col) == kind)


def merge_graphs(*graphs: DataFrame) -> DataFrame:
    """Set union of triple DataFrames."""
    out = graphs[0].select(*TRIPLE_COLUMNS)
    for g in graphs[1:]:
        out = out.unionByName(g.select(*TRIPLE_COLUMNS))
    return out.distinct()


def _pattern_frame(triples: DataFrame, pattern: tuple[str, str, str]) -> DataFrame:
    """Bindings of one triple pattern: a column per variable (``?name``), constants filtered.

    Subject and object variables bind the term text; ``<kind>`` columns keep the term kind so
    that joins on a shared variable compare whole terms.
    """
    s, p, o = pattern
    cond = F.lit(True)
    cols: dict[str, F.Column] = {}
    for term, col, kind in [(s, "s", "s_kind"), (p, "p", None), (o, "o", "o_kind")]:
        if term.startswith("?"):
            name = term[1:]
            if name in cols:
                cond = cond & (F.col(col) == cols[name])
            else:
                cols[name] = F.col(col)
                cols[f"{name}__kind"] = F.col(kind) if kind else F.lit("iri")
        else:
            cond = cond & (F.col(col) == term)
            if kind == "o_kind":
                cond = cond & (F.col("o_kind") != "literal")
    return triples.where(cond).select(*[c.alias(n) for n, c in cols.items()]).distinct()


def match_patterns(triples: DataFrame, patterns: list[tuple[str, str, str]],
                   optional: list[tuple[str, str, str]] = ()) -> DataFrame:
    """Solutions of a basic graph pattern, with optional patterns as left joins.

    Terms starting with ``?`` are variables; others are IRIs matched as IRIs.  Patterns are
    joined on their shared variables (term and kind), never as a Cartesian product: a
    pattern sharing no variable with the ones before it is rejected.
    """
    result = _pattern_frame(triples, patterns[0])
    for pattern in list(patterns[1:]) + list(optional):
        frame = _pattern_frame(triples, pattern)
        shared = [c for c in frame.columns if c in result.columns]
        if not shared:
            raise ValueError(f"pattern {pattern} shares no variable with the patterns before it")
        how = "left" if pattern in optional else "inner"
        result = result.join(frame, shared, how)
    variables = [c for c in result.columns if not c.endswith("__kind")]
    return result.select(*variables).distinct()
