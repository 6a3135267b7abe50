"""Small building blocks: file readers, record helpers, graph union, pattern matching, log round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skein.functions.rdf import TRIPLE_COLUMNS
from skein.operators import relational as rel
from skein.operators import triples as tr
from skein.sources import csv_lines, logs, ntriples
from skein.sources.tables import read_lines


def test_read_lines_numbers_each_file(spark, tmp_out):
    with open(os.path.join(tmp_out, "a.csv"), "w") as fh:
        fh.write("id,name,age,numFriends\n1,Ann,30,5\n2,Bob,x,1\n")
    with open(os.path.join(tmp_out, "b.csv"), "w") as fh:
        fh.write("id,name,age,numFriends\n3,Cy,14,2")
    lines = read_lines(spark, tmp_out)
    got = sorted((os.path.basename(r.file), r.line_no, r.line) for r in lines.collect())
    assert got[:3] == [("a.csv", 1, "id,name,age,numFriends"), ("a.csv", 2, "1,Ann,30,5"), ("a.csv", 3, "2,Bob,x,1")]
    assert len(got) == 5
    people = csv_lines.read_people_csv(spark, tmp_out)
    assert sorted(r.id for r in people.collect()) == [1, 3]


def test_fields_to_record_rejects_short_lists(spark):
    df = spark.createDataFrame([(1, ["u1", "m1", "5"]), (2, ["u2", "m2"]), (3, ["u3", "m3", "4", "extra"])], "n int, f array<string>")
    kept, rejects = rel.fields_to_record(df, "f", ["userId", "movieId", "rating"])
    assert sorted((r.n, r.userId, r.rating) for r in kept.collect()) == [(1, "u1", "5"), (3, "u3", "4")]
    assert [r.n for r in rejects.collect()] == [2]


def test_sort_by_value_is_total(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "k string, v int")
    assert [r.k for r in rel.sort_by_value(df, "v", "k").collect()] == ["c", "a", "b"]
    assert [r.k for r in rel.sort_by_value(df, "v", "k", ascending=False).collect()] == ["a", "b", "c"]


def _graph(spark, rows):
    lines = spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(rows)], "file string, line_no bigint, line string")
    return ntriples.parse_lines(lines).select(*TRIPLE_COLUMNS)


def test_match_patterns_and_merge(spark):
    # Made-up triples: two files authored by users, one with a licence; one user has two names.
    g1 = _graph(spark, ['<http://e/f1> <http://e/author> <http://e/u1> .', '<http://e/f2> <http://e/author> <http://e/u2> .',
                        '<http://e/f1> <http://e/licence> <http://e/L> .', '<http://e/f2> <http://e/licence> <http://e/L> .'])
    g2 = _graph(spark, ['<http://e/u1> <http://e/name> "Ann" .', '<http://e/u1> <http://e/name> "Annie" .',
                        '<http://e/f1> <http://e/author> <http://e/u1> .'])
    merged = tr.merge_graphs(g1, g2)
    assert merged.count() == 6
    sols = tr.match_patterns(merged, [("?f", "http://e/author", "?u"), ("?f", "http://e/licence", "http://e/L")],
                             optional=[("?u", "http://e/name", "?n")])
    assert sorted((r.f, r.u, r.n) for r in sols.collect()) == [
        ("http://e/f1", "http://e/u1", "Ann"), ("http://e/f1", "http://e/u1", "Annie"), ("http://e/f2", "http://e/u2", None)]
    with pytest.raises(ValueError):
        tr.match_patterns(merged, [("?a", "http://e/author", "?b"), ("?c", "http://e/name", "?d")])
    assert tr.filter_terms(merged, "object", "literal").count() == 2


def test_format_logs_round_trip(spark):
    # A made-up log record.
    value = ('{"timestamp": "2026-03-05T05:51:19.568Z", "version": 1, "message": "m", "logger_name": "l", '
             '"thread_name": "t", "level": "WARN", "level_value": 30000, "HOSTNAME": "h", "app": "a"}')
    rec = spark.createDataFrame([("app_logs", 0, 1, None, value, None)],
                                "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")
    events = logs.decode_logs(rec)
    again = logs.decode_logs(rec.drop("value").join(logs.format_logs(events).withColumn("offset", F.lit(1).cast("bigint")), "offset"))
    cols = [c for c in events.columns if c != "key"]
    assert events.select(cols).collect() == again.select(cols).collect()


def test_line_numbers_of_files_read_in_splits(spark, tmp_out):
    """Files of different lengths, cut into splits that fall inside lines."""
    texts = {f"{n}.txt": "".join(f"{n} {i} {'x' * (i * 7 % 50)}\r\n" if i % 9 else "\n" for i in range(n)) for n in (0, 1, 700, 2000)}
    texts["open.txt"] = "a\n\nlast"
    for name, text in texts.items():
        with open(os.path.join(tmp_out, name), "w", newline="") as out:
            out.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, tmp_out)
        assert lines.rdd.getNumPartitions() > 50
        got = sorted((r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [(n, i, x) for n, t in texts.items() for i, x in enumerate(t.removesuffix("\n").split("\n") if t else [], 1)]
    assert got == sorted(want)
