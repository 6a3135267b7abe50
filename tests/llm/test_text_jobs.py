"""Corpus jobs on whole texts against plain-Python versions, on small rows made for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from skein.llm import decontaminate, jaccard_join, license_scan, quality

SCHEMA = "doc_id long, text string, lang string, source string, key long, row_id string, size int"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACED = r"[^\x20\x09-\x0D]+"


def table(spark, texts):
    """Documents with extra columns whose names also occur inside the jobs."""
    return spark.createDataFrame([(i, t, None, "s", 1, "x", 2) for i, t in texts], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented(n, rnd):
    return " ".join("".join(rnd.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(4)) for _ in range(n))


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "One two THREE"), (905, "one two three"), (None, "lone words in a row here"),
       (906, "é" * 30_000 + " x"), (907, "word " * 30_000)]


def edited(text, edits, rnd):
    words = text.split(" ")
    for _ in range(edits):
        words[rnd.randrange(len(words))] = invented(1, rnd)
    return " ".join(words)


def linked_by_hand(rows):
    def shingles(text):
        words = re.findall(SPACED, lowered(text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 80 * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[root(i)] = min(ids.get(root(i), doc), doc)
    return sorted(((d, len(sets[i]), ids.get(root(i)) if sets[i] else d) for i, (d, _) in enumerate(rows)), key=str)


def test_linked_texts(spark):
    rnd = random.Random(1)
    base, rows = invented(120, rnd), []
    rows += [(i, edited(base, rnd.randrange(7), rnd)) for i in range(60)]  # one large group, partly out of reach
    for i in range(60, 100, 4):
        text = invented(rnd.choice([5, 8, 12, 20, 60]), rnd)
        rows += [(i, text), (i + 1, text.upper()), (i + 2, edited(text, 1, rnd)), (i + 3, text + " " + invented(1, rnd))]
    rows += [(i, base[:400] + invented(30, rnd)) for i in range(100, 130)]  # a passage that many texts share
    rows += [*ODD, (3, rows[3][1]), (3, rows[70][1])]  # a repeated row, and a repeated id with another text
    got = jaccard_join.linked_texts(table(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == linked_by_hand(rows)


def test_one_per_group_keeps_the_smallest_id(spark):
    text, other = "a b c d e f g", "k l m n o p q"
    docs = table(spark, [(5, text), (2, text), (2, text), (7, other), (2, other), (8, None), (9, ""), (None, "z y x")])
    kept = jaccard_join.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(2, text), (2, other), (8, None), (9, ""), (None, "z y x")], key=str)


def test_texts_are_shuffled_once_to_keep_one_per_group(spark, capsys):
    docs = table(spark, [(i, f"a b c d e f {i // 2}") for i in range(8)] + [(None, "z y x")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jaccard_join.one_per_group(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Repeated rows are removed where the join left them.
    after_join = capsys.readouterr().out.split("SortMergeJoin")[0]
    assert "Aggregate" in after_join and "Exchange" not in after_join


def test_packed_codes_and_full_cells():
    shingles = np.unique(np.random.default_rng(3).integers(0, 2**64, 5000, np.uint64))
    codes = np.unique(jaccard_join.counted(shingles))
    assert (jaccard_join.unpacked(jaccard_join.packed(codes)) == codes).all()
    # Sets of 400 shingles in one cell, which counts 255 of them, and of 300 in it and 100 elsewhere.
    x = np.arange(400, dtype=np.uint64) * np.uint64(jaccard_join.CELLS)
    y = np.r_[x[:300], np.arange(1, 101, dtype=np.uint64)]
    a, b = (np.frombuffer(jaccard_join.cells(s), np.uint8)[None] for s in (x, y))
    assert a.nbytes == jaccard_join.CELLS and jaccard_join.most_shared(a, b, np.array([400]), np.array([400]))[0] == 300


def test_boundary_between_small_and_large_sets_follows_the_cost():
    assert jaccard_join.boundary(1.0) == 14 and jaccard_join.boundary(3.0) == 34


def test_license_names_and_notices(spark):
    from skein.llm.license_texts import NOTICES

    rnd = random.Random(2)
    notice = NOTICES[0][1].replace("free of charge", "at no charge").replace("without limitation", "")
    rows = [(1, "The MIT  License, mit-license and MIT/License"), (2, "GNU General\nPublic License. apache license"),
            (3, f"{invented(50, rnd)} {notice} {invented(50, rnd)}"), (4, "license mit public general of the to the"), *ODD]
    got = {r.doc_id: r for r in license_scan.license_labels(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        words = re.findall(ALPHANUMERIC, lowered(text))
        places = [(i, label) for label, name in license_scan.PHRASES for i in range(len(words))
                  if words[i:i + len(name.split())] == name.lower().split()]
        starts = [i for i, _ in places] or [None]
        r = got[doc]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert (got[3].base_labels, got[3].labels) == ("", "mit") and 0.6 < got[3].score < 1
    assert got[4].labels == "" and got[4].score == 0


def test_license_variants_get_their_own_label(spark):
    names = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
    forms = ["Licensed under CC {} 4.0", "some words. Licensed under CC {} 3.0, more words", "see CC {} 4.0"]
    rows = [(f"cc-{name.lower()}", form.format(name)) for name in names for form in forms]
    rows += [(f"cc-{name.lower()}", f"Licensed under a CC {name} 4.0 license") for name in names[1:]]
    rows.append(("cc-by-nc,cc-by-sa", "Licensed under CC BY-NC 4.0. Licensed under CC BY-SA 4.0."))
    got = {r.doc_id: r.labels for r in license_scan.license_labels(table(spark, [(i, text) for i, (_, text) in enumerate(rows)])).collect()}
    assert [(got[i], text) for i, (_, text) in enumerate(rows)] == rows


@pytest.mark.parametrize("text, labels", [
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the "
     "above copyright notice and this permission notice appear in all copies.", "isc"),
    ("// SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: MPL-2.0", "mpl"), ("BSD 3-Clause License", "bsd"), ("CC0 1.0 Universal", "cc0"),
    ("GNU Lesser General Public License", "gpl,lgpl"), ("SPDX-License-Identifier: none of MIT", ""), ("BSD 3-Clause", "")])
def test_license_names_and_tags(spark, text, labels):
    r = license_scan.license_labels(table(spark, [(1, f"some words {text} more words")])).first()
    assert r.labels == labels and r.n_base == labels.count("gpl,")


def test_long_license_texts(spark, monkeypatch):
    text = invented(400, random.Random(8))
    monkeypatch.setattr(license_scan, "NOTICES", [("long", text)])
    docs = [(1, text), (2, text[:len(text) // 2]), (3, text[len(text) // 3:])]
    got = {r.doc_id: (r.labels, round(r.score, 1)) for r in license_scan.license_labels(table(spark, docs)).collect()}
    assert got == {1: ("long", 1.0), 2: ("", 0.0), 3: ("long", 0.7)}


def hits_by_hand(text, items, window=10):
    words, hit, found = re.findall(ALPHANUMERIC, lowered(text)), set(), set()
    for item, passage in items:
        own = re.findall(ALPHANUMERIC, lowered(passage))
        size = min(window, len(own))
        parts = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in parts:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_hits(spark):
    rnd = random.Random(3)
    few = lambda n: " ".join(rnd.choice("abc") for _ in range(n))  # few words, so passages also meet by chance
    items = [(1, invented(30, rnd)), (2, invented(12, rnd)), (3, "tiny item of five words"), (4, few(14)), (4, few(11)), (5, None), (6, "")]
    long, short = items[0][1].split(), items[1][1].upper()
    rows = [(1, f"{invented(9, rnd)} {' '.join(long[3:14])} {invented(5, rnd)}"), (2, " ".join(long[:9])), (3, short + ", " + short),
            (4, "A tiny; item of\nfive words! tiny item of four words"), *((10 + i, few(60)) for i in range(20)), *ODD]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(table(spark, rows), bench).collect()}
    for doc, text in rows:
        r = got[doc]
        assert (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) == hits_by_hand(text, items)
    kept = {r.doc_id for r in decontaminate.without_benchmark(table(spark, rows), bench).collect()}
    assert kept == {doc for doc, text in rows if not hits_by_hand(text, items)[1]}


def test_quality_counts_and_verdict(spark):
    rnd = random.Random(4)
    good = [(i, invented(80, rnd)) for i in range(40)]
    junk = [(100 + i, " ".join(w.upper() + "!!" for w in invented(80, rnd).split())) for i in range(10)]
    run = "one two three four five six seven eight nine"
    rows = [*good, *junk, (200, f"{run} {invented(60, rnd)} {run}\n\nx\nx\n x\n#|\n"), (201, f"{run} {run} {run}"), *ODD]
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    got = {r.doc_id: r for r in quality.quality(table(spark, rows), trusted).collect()}
    for doc, text in rows:
        text, r = text or "", got[doc]
        words = re.findall(SPACED, text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)] if len(words) < 5000 else None
        lines = [line for line in text.split("\n") if re.search(SPACED, line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if windows is not None:
            inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
            assert r.n_repeat_words == len(inside)
            assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in junk) and not got[201].kept


@pytest.mark.parametrize("job", [
    lambda d, s: jaccard_join.linked_texts(d), lambda d, s: jaccard_join.one_per_group(d), lambda d, s: license_scan.license_labels(d),
    lambda d, s: decontaminate.benchmark_hits(d, s.createDataFrame([], "item_id long, text string")),
    lambda d, s: quality.good_documents(d, d.select("doc_id"))])
def test_empty_table(spark, job):
    assert job(table(spark, []), spark).count() == 0


