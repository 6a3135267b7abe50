"""Ranked search, conversation repair and text fingerprints against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from skein.llm import fingerprints, ranked_search, turn_repair

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS = "doc_id long, text string, score long, query string, rank int"


def terms_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(docs, items, k):
    terms = {doc: Counter(terms_of(text)) for doc, text in docs}
    n_docs, n_all = sum(bool(c) for c in terms.values()), sum(c.total() for c in terms.values())
    held = Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in terms.items():
            m = 75 + 25 * c.total() * n_docs // max(1, n_all)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms_of(text))
            scores.append((-score, doc))
        out += [(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("pass_chars", [1_000_000, 300])
def test_ranked_documents(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(ranked_search, "PASS_CHARS", pass_chars)
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", 40)
    rnd = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzäß"
    text = lambda n: " ".join(letters[min(int(rnd.expovariate(0.2)), 27)] + rnd.choice("xyz") for _ in range(n))
    docs = [(i, text(rnd.choice([3, 20, 60]))) for i in range(900)]
    docs += [(1000 + i, docs[i][1]) for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "..."), (2003, "AX, bx!" * 20_000)]
    items = [(i, text(12)) for i in range(12)] + [(20, "ax AX bx"), (21, None), (22, "unseen words"), (23, ""), (24, docs[3][1])]
    table = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], DOCS).repartition(2)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = ranked_search.best_documents(table, queries, 7)
    assert sorted(map(tuple, got.collect())) == ranked_by_hand(docs, items, 7)


def test_segments_leave_out_documents():
    """With a score to beat, whole blocks go unread; what is left holds every document that can beat it."""
    import numpy as np

    rnd = np.random.default_rng(3)
    vocabulary = {bytes([65 + i]): i for i in range(20)}
    query = ranked_search.Query([b"A", b"B", b"C", b"C"], vocabulary, 5)
    table = rnd.integers(0, 100, (500, 20)) * (rnd.random((500, 20)) < 0.2)
    segment = ranked_search.Segment(np.arange(500), table, [query.terms] * 20)
    scores = segment.table[:, :3] @ np.array([1, 1, 2])
    query.reached = int(np.sort(scores)[-5])
    docs = segment.candidates(query)
    assert set(np.flatnonzero(scores >= query.reached)) <= set(docs) and len(docs) < 200


def test_search_in_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a", 1, "x", 2)], DOCS)
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(none, queries).count() == 0
    assert ranked_search.best_documents(one, queries.limit(0)).count() == 0


# The conversations below are made up for the test, damaged turns included.
def repaired_by_hand(rows):
    """Every text of edits up to one more than the turns, tried on rows (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    for length in range(len(rows) + 2):
        for edits in product("DIKR", repeat=length):
            if length - edits.count("I") != len(rows):
                continue
            left, cost, roles, lines = iter(zip(rows, faults, strict=True)), 0, "", []
            for edit in edits:
                turn = "u" if roles[-1:] in ("", "s", "a") else "a"
                if edit == "I":
                    cost, roles = cost + 5, roles + turn
                    lines.append({"u": "user:", "a": "assistant:"}[turn])
                    continue
                (_, role, text), fault = next(left)
                if edit == "D":
                    cost += 2
                    continue
                cost += 5 * (fault == "truncated") + (edit == "R") + 1000 * (fault in ("blank", "duplicate"))
                role = role if edit == "K" else {"u": "user", "a": "assistant"}[turn]
                roles += (role or " ")[0]
                lines.append(f"{role}:{text}")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, "".join(edits)) < best[:2]):
                best = cost, "".join(edits), hashlib.sha256("\n".join(lines).encode()).hexdigest()
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [(role or " ")[0] for _, role, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), *best)


@pytest.mark.parametrize("block", [256, 2])
def test_repaired_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    rnd, talks = random.Random(6), {}
    for conv in range(150):
        talks[conv] = [(rnd.choice([None, *range(9)]), rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                        rnd.choice(["Yes.", "No!", "cut off", " \n", "", "Why? \t", "äö.", "then", f"{conv}.", "So?"])) for _ in range(rnd.randrange(1, 6))]
    rows = [(c, *r, 1) for c, turns in talks.items() for r in turns] + [(500, None, None, None, 1)]
    got = turn_repair.repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")).collect()
    kept = {c: [r for r in turns if r[1:] != (None, None)] for c, turns in talks.items()}
    assert {r[0]: tuple(r)[1:] for r in got} == {c: repaired_by_hand(t) for c, t in kept.items()} | {
        500: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_repair_of_a_long_conversation(spark):
    turns = [(None, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(20_001)]
    got = turn_repair.repair_reports(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.cost, len(r.audit), r.audit[:2]) for r in got] == [(None, 2, 20_001, "DK")]
    assert turn_repair.repair_reports(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def test_likeness_is_the_edit_distance_of_codes():
    rnd = random.Random(7)
    for _ in range(200):
        a, b = ([rnd.choice(["aa", "ab", "ba", "bb", "cc"]) for _ in range(rnd.randrange(1, 70))] for _ in range(2))
        got = fingerprints.likeness_of(f"5:{''.join(a)}:xx", f"5:{''.join(b)}:yy")
        assert got == pytest.approx(2 * longest_common(a, b) / (len(a) + len(b)))
    assert fingerprints.likeness_of("5:aabb:aa", "6:aa:bb") == 1 and fingerprints.likeness_of("5:aabb:aa", "7:aa:aa") == 0


def test_fingerprints_tell_edited_texts_from_others(spark):
    rnd = random.Random(8)
    text = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    texts = [text(n) for n in (300, 1500, 6000, 60_000, 3_000_000)]
    rows = [(t, t[:len(t) // 2] + text(9) + t[len(t) // 2:], text(len(t))) for t in texts]
    rows += [("", None, "x"), (None, None, "x"), (texts[1] * 50, texts[1] * 45, texts[2] * 15), ("é", "é", "e")]
    table = spark.createDataFrame(rows, "one string, near string, far string")
    one, near, far = (fingerprints.fingerprint(c) for c in ("one", "near", "far"))
    got = table.select(fingerprints.likeness(one, near).alias("near"), fingerprints.likeness(one, far).alias("far"), one.alias("f")).collect()
    assert all(r.near > 0.85 and r.far < 0.15 for r in got[:5]) and all(r.near == 1 and r.far == 0 for r in got[5:7])
    assert got[7].near > 0.6 and got[7].far < 0.2 and got[8].near == 1
    assert all(len(r.f) < 270 for r in got)


def test_boundaries_do_not_depend_on_pieces(monkeypatch):
    data = random.Random(9).randbytes(5000)
    whole = fingerprints.fingerprint_of(data)
    monkeypatch.setattr(fingerprints, "PIECE", 3)
    assert fingerprints.fingerprint_of(data) == whole
