"""Sink round trips and ontology document parsing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skein.functions.rdf import TRIPLE_COLUMNS
from skein.plans import kb, logs
from skein.sinks import search
from skein.sources import ntriples


def test_ntriples_export_parses_back_to_the_graph(spark, small_dir, tmp_out):
    graph = kb.kb_graph(spark, small_dir)
    path = os.path.join(tmp_out, "nt")
    kb.write_ntriples(graph, path)
    lines = spark.read.text(path).select(F.lit("x").alias("file"), F.lit(1).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    back = ntriples.parse_lines(lines).select(*TRIPLE_COLUMNS)
    assert back.count() == graph.count()
    assert back.exceptAll(graph).count() == 0 and graph.exceptAll(back).count() == 0


def test_bulk_files_hold_action_and_source_lines(spark, small_dir, tmp_out):
    docs = logs.app_log_documents(spark, small_dir)
    path = os.path.join(tmp_out, "bulk")
    search.write_bulk_files(docs, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    lines = [ln for ln in text.split("\n") if ln]
    assert len(lines) == 2 * docs.count()
    assert lines[0].startswith('{"index":{"_index":"app_logs","_id":"app_logs+')


def test_merge_snapshot_keeps_greatest_offset(spark):
    old = spark.createDataFrame([("k1", "i", "t", "a", 5), ("k2", "i", "t", "b", 7)], "doc_id string, index string, doc_type string, body string, offset bigint")
    new = spark.createDataFrame([("k1", "i", "t", "c", 9), ("k2", "i", "t", "d", 6)], "doc_id string, index string, doc_type string, body string, offset bigint")
    got = {r.doc_id: (r.body, r.offset) for r in search.merge_snapshot(old, new).collect()}
    assert got == {"k1": ("c", 9), "k2": ("b", 7)}


# Made-up ontology documents for the parser tests.
FUNCTIONAL = """Prefix(:=<http://o.example/d#>)
Prefix(x:=<http://o.example/x#>)
Ontology(<http://o.example/ont>
# comment with ( parenthesis
Annotation(:note "two
lines")
Declaration(Class(x:A))
Declaration(Class(x:B))
SubClassOf(x:A ObjectSomeValuesFrom(x:p x:B))
DataPropertyRange(x:d "5"^^x:int)
)
"""

MANCHESTER = """Prefix: : <http://o.example/d#>
Prefix: x: <http://o.example/x#>

Ontology: <http://o.example/ont>

Annotations:
    :note "header only"

ObjectProperty: x:p

    Domain:
        x:A

    Range:
        x:B

Class: x:A

    SubClassOf:
        x:B,
        x:p some x:B

Individual: :i1

    Types:
        x:A

"""


def test_rejects_are_appended_never_overwritten(spark, small_dir, tmp_out):
    from skein.plans import people

    path = os.path.join(tmp_out, "rejects")
    first = people.quarantine_csv_rejects(spark, small_dir, path).count()
    second = people.quarantine_csv_rejects(spark, small_dir, path).count()
    assert first > 0 and second == 2 * first
