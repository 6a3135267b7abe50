"""Parsers and tokenisers on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skein.functions import text as tx
from skein.functions.rdf import TRIPLE_COLUMNS
from skein.functions.time import ordinal, time_of_day, to_iso_offset, to_rfc3339_utc
from skein.sources import csv_lines, facts, ntriples


def _lines(spark, rows):
    return spark.createDataFrame([("f.csv", i + 1, r) for i, r in enumerate(rows)], "file string, line_no bigint, line string")


def test_people_csv_rules(spark):
    rows = [
        "id,name,age,numFriends",
        "1,Ann,30,5",
        '2,"Doe, ""J""",41,null',
        "3,null,,7",
        "4,Bob, 27,3",
        "5,Cy,27.5,3",
        "6,Dee,1e2,3",
        ",Eve,20,1",
        "7,Fay,20",
        "8,Gus,20,1,extra",
        "",
        "9,Hal,20,3000000000",
        "-10,Ivy,-3,0",
        "1,Ann,30,5",
    ]
    classified = csv_lines.classify_people(_lines(spark, rows))
    kept = {r.line_no: (r.id, r.name, r.age, r.numFriends) for r in classified.where("reason is null").collect()}
    assert kept == {
        2: (1, "Ann", 30, 5),
        3: (2, 'Doe, "J"', 41, None),
        4: (3, None, None, 7),
        13: (-10, "Ivy", -3, 0),
        14: (1, "Ann", 30, 5),
    }
    rejected = {r.line_no for r in classified.where("reason is not null").collect()}
    assert rejected == {5, 6, 7, 8, 9, 10, 12}


def test_skills_keep_text_exactly(spark):
    rows = ["pid,skill,level", "1,scala,1", "1, scala,2", "1,Scala,", "2,java,high", "x,go,1"]
    kept = csv_lines.parse_skills(_lines(spark, rows)).orderBy("line_no").collect()
    assert [(r.pid, r.skill, r.level) for r in kept] == [(1, "scala", 1), (1, " scala", 2), (1, "Scala", None)]


def test_tokenisers_follow_their_rules(spark):
    df = spark.createDataFrame([(" Hi, you!",), ("a  b ",), ("",), ("  ",), ("café été",), ("a/b//",)], "v string")
    got = df.select(tx.split_spaces(F.col("v")).alias("sp"), tx.split_words(F.col("v")).alias("w"),
                    tx.split_literal(F.col("v"), "/").alias("sl")).collect()
    assert [r.sp for r in got[:5]] == [["", "Hi,", "you!"], ["a", "", "b"], [""], [], ["café", "été"]]
    assert [r.w for r in got[:5]] == [["", "hi", "you"], ["a", "b"], [], [], ["caf", "t"]]
    assert got[5].sl == ["a", "b", "", ""]
    assert got[2].sl == [""]


def test_words_are_found_in_one_pass(spark):
    df = spark.createDataFrame([("!a",), ("a!",), ("!!",), ("\n É_b 9\n",), (None,)], "v string").select(tx.split_words(F.col("v")).alias("w"))
    assert [r.w for r in df.collect()] == [["", "a"], ["a"], [], ["", "_b", "9"], None]
    # Long texts are costly to scan, so the plan must not lower-case and search them more than once.
    assert df._jdf.queryExecution().analyzed().toString().count("lower(") == 1


def test_numeric_tokens(spark):
    df = spark.createDataFrame([("007",), ("-1",), ("1.5",), ("12a",), (" 7",), ("12\n",), ("١٢",), ("99999999999999999999",), ("",)], "t string")
    got = [r.t for r in df.where(tx.is_ascii_number(F.col("t"))).collect()]
    assert got == ["007"]


def test_ntriples_lines(spark):
    # Made-up triples covering escapes, blank nodes, tabs, comments and broken lines.
    rows = [
        '<http://e.org/a> <http://e.org/p> "caf\\u00e9 \\U0001F600 \\"q\\" \\\\ \\t end"@en-GB .',
        "_:b1\t<http://e.org/p>   <http://e.org/o>.",
        "<rel> <http://e.org/p> <http://e.org/o> .",
        "   # a comment",
        "",
        '<http://e.org/a> <http://e.org/p> "5"^^<http://www.w3.org/2001/XMLSchema#integer>   .  \r',
        '<http://e.org/a> <http://e.org/p> "unbalanced .',
        '<http://e.org/a> <http://e.org/p> "a . b" .',
        '<http://e.org/a> <http://e.org/p> "no dot"',
    ]
    lines = _lines(spark, rows)
    parsed = {r.line_no: tuple(r[c] for c in TRIPLE_COLUMNS) for r in ntriples.parse_lines(lines).collect()}
    assert parsed[1] == ("http://e.org/a", "iri", "http://e.org/p", 'café 😀 "q" \\ \t end', "literal", "", "en-GB")
    assert parsed[2] == ("_:b1", "bnode", "http://e.org/p", "http://e.org/o", "iri", "", "")
    assert parsed[6][3:6] == ("5", "literal", "http://www.w3.org/2001/XMLSchema#integer")
    assert parsed[8][3] == "a . b"
    assert set(parsed) == {1, 2, 6, 8}
    assert {r.line_no for r in ntriples.rejects(lines).collect()} == {3, 7, 9}


def test_fact_lines(spark):
    rows = ["a\tlivesIn\tb", "# comment", "", "a\tknows", "a\tknows\tc \r", "x\ty\tz\textra"]
    got = {r.line_no: (r.s, r.p, r.o) for r in facts.read_facts(_lines(spark, rows)).collect()}
    assert got == {1: ("a", "livesIn", "b"), 5: ("a", "knows", "c "), 6: ("x", "y", "z")}
    assert [r.line_no for r in facts.fact_rejects(_lines(spark, rows)).collect()] == [4]


def test_time_formats_cross_dst(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 6, 59, 59, 120000, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2026, 3, 8, 7, 0, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    got = df.select(to_rfc3339_utc(F.col("ts")).alias("a"), to_iso_offset(F.col("ts"), "America/New_York").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("2026-03-08T06:59:59Z", "2026-03-08T01:59:59.12-05:00"),
                                         ("2026-03-08T07:00:00Z", "2026-03-08T03:00:00-04:00")]


def test_ordinals(spark):
    df = spark.createDataFrame([(n,) for n in [1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 31, 111]], "n int")
    assert [r.o for r in df.select(ordinal(F.col("n")).alias("o")).collect()] == [
        "1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "22nd", "23rd", "31st", "111st"]


def test_only_whole_json_objects_count(spark):
    from skein.functions.json import is_json_object

    # Made-up values, some deliberately broken.
    good = ['{"id":1}', " {} ", '{"a":{"b":[1]}}']
    bad = ["{'id':'1'}", '{"id":1} x', "[1]", "1", '{"id":', "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select(is_json_object(F.col("v")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)


def test_escapes_of_impossible_characters_are_rejected(spark):
    from skein.functions.rdf import parse_triple_line

    cases = {r"\uD83D\uDE00": "\U0001F600", r"\U0001F600x": "\U0001F600x", r"\u00e9\u0041": "éA", r"\uD800": None,
             r"\uDE00\uD83D": None, r"\U00110000": None, r"\U0000D800": None}
    lines = spark.createDataFrame([(f'<a:s> <a:p> "{c}" .',) for c in cases], "line string")
    got = [r.t.o if r.t else None for r in lines.select(parse_triple_line(F.col("line")).alias("t")).collect()]
    assert got == list(cases.values())


def test_time_text_ignores_the_session_zone(spark):
    # New York has no 02:30 on 2026-03-08 and has 01:30 twice on 2026-11-01.
    instants = ["2026-03-08T02:30:00.120Z", "2026-11-01T01:30:00Z", "2026-11-01T06:30:00Z", "1969-12-31T23:59:59.5Z"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = F.col("s").cast("timestamp")
        rows = spark.createDataFrame([(s,) for s in instants], "s string").select(
            to_rfc3339_utc(ts), time_of_day(ts), to_iso_offset(ts, "America/New_York")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [
        ("2026-03-08T02:30:00Z", "02:30:00", "2026-03-07T21:30:00.12-05:00"),
        ("2026-11-01T01:30:00Z", "01:30:00", "2026-10-31T21:30:00-04:00"),
        ("2026-11-01T06:30:00Z", "06:30:00", "2026-11-01T01:30:00-05:00"),
        ("1969-12-31T23:59:59Z", "23:59:59", "1969-12-31T18:59:59.5-05:00")]
