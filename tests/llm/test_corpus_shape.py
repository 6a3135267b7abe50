"""Sharding, mixing, language, page, archive and chat jobs on small rows made for the tests."""

from __future__ import annotations

import gzip
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import archives, chat_roles, html_text, language_id, mixing, sharding

SCHEMA = "doc_id long, text string, lang string, source string, key long, shards string, size int"


def documents(n, seed=1, copies=0.3):
    """A third of all rows copy one text; sources differ in size; some values are missing."""
    rnd = random.Random(seed)
    rows = [(i, "same text " * 20 if rnd.random() < copies else "w " * rnd.randrange(1, 300), "en", rnd.choice(["a", "b", "b", "b", "é", None]), 0, "", 0)
            for i in range(n)]
    return [*rows, rows[0], (None, None, None, None, None, None, None), (n, "", "en", "a", 0, "", 0)]


def test_shards_are_even_and_slots_gapless(spark):
    rows = documents(3000)
    got = sharding.sharded(spark.createDataFrame(rows, SCHEMA), shards=7, task_rows=100).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (r[0] or -1, len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    sizes, total = {}, sum(r.size for r in got)
    for r in got:
        sizes.setdefault(r.shard, []).append(r)
    assert sorted(sizes) == list(range(7))
    for own in sizes.values():
        assert abs(sum(r.size for r in own) - total / 7) < 0.02 * total / 7 + 700
        assert sorted(r.slot for r in own) == list(range(len(own)))
    copies = {r.shard for r in got if r.text_crc32 == zlib.crc32(("same text " * 20).encode())}
    assert max(copies) - min(copies) == len(copies) - 1


def test_few_rows_and_none(spark):
    assert sharding.sharded(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.slot for r in sharding.sharded(spark.createDataFrame(documents(1, copies=0)[:1], SCHEMA)).collect()] == [0]
    assert mixing.mix_plan(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).count() == 0


def test_targets_stop_at_twice_the_source():
    got = mixing.targets({"b": 100, "a": 10, None: 1000, "c": 0})
    assert got == {"a": 20, "b": pytest.approx(200), "c": 0, None: pytest.approx(1665 - 220)}


def test_split_quotas_keeps_every_block():
    quotas = np.array([5, 0, 17, 100])
    got = mixing.split_quotas(quotas, 6, np.random.default_rng(1))
    assert (got.sum(0) == quotas).all() and set(got.sum(1)) <= {20, 21}


@pytest.mark.parametrize("block_words", [2_000, 1_000_000])
def test_mix_meets_its_targets(spark, block_words):
    docs = spark.createDataFrame(documents(2000), SCHEMA)
    got = mixing.mix_plan(docs, block_words=block_words).collect()
    assert len(got) == docs.count() and max(len(r.shards) for r in got) <= 2
    for source in ("a", "b", "é", None):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) < 300
    again = mixing.mix_plan(docs.repartition(5), block_words=block_words).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mix = mixing.mixed(docs, block_words=block_words)
    assert mix.columns == docs.columns and mix.count() == sum(len(r.shards) for r in got)


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(5)
    syllables = {"xa": ["tion", "the", "ing", "er"], "xb": ["ñe", "os", "ción", "ar"], "xc": ["sch", "ung", "über", "en"]}
    text = lambda lang, n: " ".join("".join(rnd.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, rnd.randrange(5, 200)), lang) for i, lang in enumerate(list(syllables) * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.trained_on(docs.where("doc_id < 180"))
    odd = [(900, None, "xa"), (901, "", None), (902, "12 34 !", None), (903, "é" * 50_000, None)]
    got = {r.doc_id: r for r in language_id.languages(spark.createDataFrame(rows[180:] + odd, docs.schema), net).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[180:]) >= 57
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and 0 < got[903].score <= 1
    assert language_id.trained_on(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language_id.languages(docs, None).collect()} == {"und"}


def test_pair_tables_equal_the_network():
    x = np.random.default_rng(1).integers(0, 256, (40, language_id.WINDOW)).astype(np.uint8)
    net = language_id.train(x, ["a", "b"] * 20)
    best = []
    for width, weights in zip(language_id.WIDTHS, net.filters, strict=True):
        at = np.lib.stride_tricks.sliding_window_view(x, width, axis=1)
        best.append((net.embedding[at].reshape(40, -1, width * language_id.EMBEDDING) @ weights).max(1))
    straight = np.maximum(np.concatenate(best, 1) + net.bias, 0) @ net.out + net.out_bias
    p = language_id.probabilities(net, language_id.pair_tables(net), x)
    assert np.allclose(np.log(p[:, 0] / p[:, 1]), straight[:, 0] - straight[:, 1], atol=1e-3)


def test_page_texts(spark):
    page = ('<html><body class="x1"><header>Site</header><ul class="menu"><li><a href="/">Home</a></ul><div class="post p{0}"><h1>Title {0}</h1>'
            '<p class=intro>One &amp; two<br>three</p><p><b>bold<p>next   line<script>var a="</div>";</script><div class="user-comments">'
            '<p>I disagree</p></div><aside>Read more</aside></div><footer>&copy; me</footer>{1}')
    rows = [(i, f"https://h.example/{i}", page.format(i, "</body></html>" if i % 2 else "<di")) for i in range(6)]
    rows += [(10, None, None), (11, "https://h.example/x", ""), (12, "no url", "<p>plain"), (13, "https://h.example/y", "a < b <section>other layout</section>"),
             (14, "https://h.example/z", "<div>" * 3000 + "deep" + "</div>" * 3000)]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "path", F.lit("clash"))).collect()}
    for i in range(6):
        assert got[i] == f"Title {i}\n\nOne & two three\n\nbold\n\nnext line"
    assert (got[10], got[11], got[12], got[14]) == ("", "", "plain", "deep") and "other layout" in got[13]


def test_page_texts_keep_lead_and_text_elsewhere(spark):
    page = ('<body><div class="top">My site</div><div class="page"><article><h1>Title {0}</h1><p>Lead {0}</p><div class="body"><p>{1}</p></div>'
            '</article></div><div class="end">Made by me</div>')
    rows = [(i, f"https://h.example/{i}", page.format(i, f"long text {i} " * 20)) for i in range(6)]
    rows += [(6, "https://h.example/6", '<div class="page"><article><p>short</p></article></div><section>' + "elsewhere " * 30 + "</section>"),
             (7, "https://one.example/", page.format(7, "alone " * 20))]
    rows += [(8 + i, f"https://copies.example/{i}", page.format("same", "copied " * 20)) for i in range(3)]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert got[i] == f"Title {i}\n\nLead {i}\n\n" + (f"long text {i} " * 20).strip()
    assert got[6] == "short\n\n" + ("elsewhere " * 30).strip()
    assert "Title 7\n\nLead 7\n\nalone" in got[7] and all("Title same\n\nLead same\n\ncopied" in got[i] for i in (8, 9, 10))


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">{}</div>', '<div class="sidebar-layout">{}</div>', '<article class="post category-social">{}</article>',
    "<form>{}</form>", '<div class="sidebar"><main>{}</main></div>', '<form><div class="social-page">{}</div></form>'])
def test_marked_wrappers_keep_the_article(wrapper):
    around = '<nav><a href="/">{0}</a></nav>{1}<div class="user-comments"><article>{0}</article></div><div class="site-footer">Made by me</div>'
    page = around.format("other words " * 30, wrapper.format('<h1>Title</h1><p>Some text of the page<div class="share-box">Tell others</div>'))
    assert [text for _, text, score in html_text.blocks(page) if score > 0] == ["Title", "Some text of the page"]


def test_small_marked_parts_stay_outside():
    page = ('<article><p>A short post</p></article><section class="comments">{0}<article>{0}</article></section><aside>{0}</aside>'
            '<div class="related-posts">{0}</div>').format("other words " * 30)
    assert [text for _, text, score in html_text.blocks(page) if score > 0] == ["A short post"]
    assert all(score < 0 for *_, score in html_text.blocks('<nav><a href="/">Home</a></nav><footer>Made by me</footer>'))
    assert html_text.blocks('<div class="comments-page"><article>Alone</article></div>') == [("/div.comments-page/article", "Alone", 5)]


def test_sections_keep_their_text_whatever_their_names(spark):
    names = ["social-history", "search-algorithms", "share-prices", "notice-period", "related-work", "menu-design", "footer-notes"]
    sections = "".join(f'<section class="{n}"><h2>{n}</h2><p>{{0}} text about {n}</p></section>' for n in names)
    page = (f'<nav><a href="/">Home</a></nav><article><header><h1>Headline {{0}}</h1></header><p>Lead {{0}}</p>{sections}'
            '<div class="share-box"><p>Tell {0}</p></div></article><div class="comments"><p>I disagree {0}</p></div>')
    rows = [(i, f"https://h{i % 3}.example/", page.format(i)) for i in range(8)]
    got = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in got:
        parts = [p for n in names for p in (n, f"{r.page_id} text about {n}")]
        assert r.text == "\n\n".join([f"Headline {r.page_id}", f"Lead {r.page_id}", *parts])


def test_votes_of_the_host_decide(spark, monkeypatch):
    """A short page whose comments look like its article is read like the other pages of its host."""
    page = '<div class="text"><p>{0}</p></div><div class="talk widget"><a href="/u">{1}</a></div>'
    rows = [(i, "https://h.example/", page.format(f"article {i} " * 30, f"reader {i}")) for i in range(5)]
    rows.append((9, "https://h.example/", '<div class="text"><p>short</p></div><div class="talk widget">no link here, but many words</div>'))
    rows += [rows[0]] * 3
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit("clash"))
    got = [(r.page_id, r.text) for r in html_text.page_texts(table).collect()]
    assert sorted(got) == sorted([(i, ("article %d " % i * 30).strip()) for i in [0, 0, 0, *range(5)]] + [(9, "short")])
    monkeypatch.setattr(html_text, "winning_paths", lambda votes: votes.select("host", "path").limit(0))
    assert all(r.text == "" for r in html_text.page_texts(table).collect())
    assert html_text.page_texts(table.limit(0)).count() == 0


def test_winning_paths_by_hand(spark):
    rnd = random.Random(12)
    votes = [(rnd.choice("abcd"), rnd.randrange(6), rnd.randrange(-9, 12), rnd.choice([1, 1, 2, 3, 4, 5])) for _ in range(70)]
    votes = [(h, p, p < 2, s, t) for h, p, s, t in votes]
    want = set()
    sums = lambda rows: sum(v[3] for v in rows)
    for host, path in {v[:2] for v in votes}:
        own = [v for v in votes if v[:2] == (host, path)]
        same = Counter(v[4] for v in own)
        repeated = sum(n for n in same.values() if n >= 3)
        whole = sum(max(0, sums([v for v in votes if v[:2] == (host, p)])) for p in range(6))
        template = path >= 2 and 2 * repeated > len(own) and 2 * sums(own) <= whole
        if sums(own if len(own) >= 3 else [v for v in votes if v[1] == path]) > 0 and not template:
            want.add((host, path))
    table = spark.createDataFrame(votes, "host string, path long, in_article boolean, score long, text long")
    got = [tuple(r) for r in html_text.winning_paths(table).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 5


def arc(version, pages):
    """An ARC file with pages made for the test."""
    head = f"{version} 0 Test\nURL IP-address Archive-date ...\n".encode()
    more = " 200 - - 0 f.arc" if version == 2 else ""
    out = f"filedesc://f.arc 0.0.0.0 20010101000000 text/plain{more} {len(head)}\n".encode() + head
    for number, url, body in pages:
        block = f"HTTP/1.0 200 OK\r\nX-Id: {number}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body
        out += f"\n{url} 192.0.2.1 20010203040506 text/html{more} {len(block)}\n".encode() + block
    return out


def test_archives_round_trip(spark):
    odd = b"\r\n\r\nWARC/1.1\r\n\xff\x00 \n\n"
    files = [("a.arc", arc(1, [(7, "http://a/ b", b"same"), (8, "http://b/", odd), (9, "http://c/", b"")])),
             ("b.arc", arc(2, [(3, "http://d/", b"same"), (12, "http://e/", b"same"), (2, "http://f/", b""), (1, "http://g/", "é".encode() * 99_999)])),
             ("cut.arc", arc(1, [(20, "http://h/", b"whole"), (21, "http://i/", b"cut off")])[:-3]), ("empty.arc", b""), ("none.arc", None)]
    got = {r.page_id: r for r in archives.rewritten(spark.createDataFrame(files, "name string, content binary"), "X-Id").collect()}
    bodies = {7: b"same", 3: b"same", 12: b"same", 8: odd, 9: b"", 2: b"", 1: "é".encode() * 99_999, 20: b"whole"}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in got.items()} == {i: (len(b), archives.digest(b)) for i, b in bodies.items()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {7: 3, 12: 3, 9: 2}


@pytest.mark.parametrize("version", [1, 2])
def test_damaged_and_gzipped_archives(spark, version):
    pages = [(i, f"http://a/{i}", f"page {i}\nline".encode() * (i + 1)) for i in range(6)]
    whole = arc(version, pages)
    members = b"".join(gzip.compress(whole[i:i + 300]) for i in range(0, len(whole), 300))
    no_length = whole.replace(b"http://a/2 192.0.2.1 20010203040506", b"http://a/2 192.0.2.1 when?")
    at = whole.index(b"http://a/4 ")
    line = whole[at:whole.index(b"\n", at)]
    too_long = whole.replace(line, line + b"999")
    files = [("whole", whole), ("members", members), ("no date", no_length), ("too long", too_long), ("damaged", members[:-40]),
             ("text", b"no archive at all"), ("empty", b""), ("null", None)]
    table = spark.createDataFrame([(*f, "x") for f in files], "name string, content binary, digest string")
    got = {}
    for name, content in files:
        records = [(int(archives.http_field(b, "X-Id")), archives.http_parts(b)[1]) for _, h, b in archives.arc_records(content or b"") if h]
        got[name] = [i for i, _ in records]
        assert all(body == pages[i][2] for i, body in records)
    assert got["whole"] == got["members"] == [*range(6)] and got["damaged"][:4] == [0, 1, 2, 3]
    assert got["no date"] == [0, 1, 3, 4, 5] and got["too long"] == [0, 1, 2, 3, 5] and got["text"] == got["empty"] == got["null"] == []
    assert archives.convert(table).count() == sum(map(len, got.values()))
    lost = {(r.name, r.reason) for r in archives.unread_parts(table).collect()}
    assert {("no date", "no header"), ("too long", "cut off"), ("text", "no header")} <= lost and not {n for n, _ in lost} & {"whole", "members", "empty"}
    assert archives.convert(table.limit(0)).count() == 0


def test_warc_headers(spark, tmp_out):
    files = spark.createDataFrame([("a.arc", arc(1, [(7, "http://a/", b"x")]))], "name string, content binary")
    archives.write_warc(archives.convert(files), f"{tmp_out}/warc")
    r = archives.read_warc(spark, f"{tmp_out}/warc").first()
    assert (r.type, r.url, r.date, bytes(r.payload)) == ("response", "http://a/", "2001-02-03T04:05:06Z", b"x")


def test_chat_turns(spark):
    # Made-up dialogue for the test.
    said = {"system": ["Be brief."], "user": ["Where is it?", "And then?\nI wonder"], "assistant": ["It is over there, behind the house.", "Then you wait.\nNote: wait long."]}
    styles = [("System", "User", "Assistant"), ("System", "Q", "A"), ("System", "Maria", "Tom")]
    rnd, rows, truth = random.Random(6), [], {}
    for i in range(120):
        names = dict(zip(said, styles[i % 3], strict=True))
        roles = ["system"] * (i % 2) + ["user", "assistant"] * rnd.randrange(1, 4)
        truth[i] = [(r, rnd.choice(said[r])) for r in roles]
        states = [s for r, t in truth[i] for s in [r, *[f"{r}+"] * t.count("\n")]]
        rows.append((i, "\n".join(f"{names[r]}: {t}" for r, t in truth[i]), states))
    made = spark.createDataFrame(rows, "conv_id long, transcript string, states array<string>")
    model = chat_roles.fit(made.where("conv_id < 60"))
    odd = spark.createDataFrame([(500, None, None), (501, "", None), (502, "\n \n", None), (503, "x", None)], made.schema)
    got = {}
    for r in chat_roles.chat_turns(made.where("conv_id >= 60").union(odd), model).orderBy("conv_id", "turn").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.rendered == f"<|{r.role}|>\n{r.text}\n"
    assert sum(got[i] == truth[i] for i in range(60, 120)) >= 57
    assert set(got) - set(truth) == {503}


def test_first_words_before_a_colon_stay_in_unmarked_turns(spark):
    # Made-up dialogue for the test.
    asked, answered = ["Where is it?", "What now?"], ["Summary: it is over there.", "Then you wait."]
    unmarked = [(asked[i % 2], answered[i // 2 % 2], asked[i // 4 % 2], "It is behind the house.") for i in range(8)]
    texts = ["\n\n".join(t) for t in unmarked] + ["\n".join(f"{n}: {x}" for n, x in zip(["Maria", "Tom"] * 2, t, strict=True)) for t in unmarked]
    model = chat_roles.fit(spark.createDataFrame([(t, ["user", "assistant"] * 2) for t in texts * 5], "transcript string, states array<string>"))
    for i, text in enumerate(texts):
        assert chat_roles.turns(model, text) == list(zip(["user", "assistant"] * 2, unmarked[i % 8], strict=True))
    assert chat_roles.turns(model, "Summary: the plan")[0][1] == "Summary: the plan"
    assert [t for _, t in chat_roles.turns(model, "System: Be brief.\n\nWhat now?\n\nNote: wait.")] == ["Be brief.", "What now?", "Note: wait."]


@pytest.fixture(scope="module")
def chat_model(spark):
    # Made-up dialogue for the test.
    code = "Try this:\n\n    x = 1\n    y = 2\n\nIt works."
    said = [("user", "Where is it?"), ("assistant", code), ("user", "And then?"), ("assistant", "You wait.\n- first\n- last")]
    rows = []
    for names in ({"user": "User: ", "assistant": "Assistant: "}, {"user": "Q: ", "assistant": "A: "}, {"user": "Tom: ", "assistant": "Eva: "}, {}):
        for first in range(2):
            part = said[first * 2:] + said[:first * 2]
            states = [s for r, t in part for s in [r, *[f"{r}+"] * (len([x for x in t.split("\n") if x]) - 1)]]
            rows.append(("\n\n".join(names.get(r, "") + t for r, t in part), states))
    rows += [("Where is it?\n\nIt is there.\n\nAnd then?\n\nYou wait.", ["user", "assistant"] * 2)] * 3
    return chat_roles.fit(spark.createDataFrame(rows * 5, "transcript string, states array<string>"))


@pytest.mark.parametrize("transcript, want", [
    ("Assistant: How can I help?\nUser: Hm.", [("assistant", "How can I help?"), ("user", "Hm.")]),
    ("User: Show me.\nAssistant: Here:\n\n    a = 1\n      b = 2\n\nDone.", [("user", "Show me."), ("assistant", "Here:\n\n    a = 1\n      b = 2\n\nDone.")]),
    ("User: Which option is best?\nA: apples\nB: pears\nAssistant: B: pears", [
        ("user", "Which option is best?\nA: apples\nB: pears"), ("assistant", "B: pears")]),
    ("What is it?\n\nAnswer: a house.\n\nWhose is it?\n\nQuestion: do you know Tom.", [
        ("user", "What is it?"), ("assistant", "Answer: a house."), ("user", "Whose is it?"), ("assistant", "Question: do you know Tom.")]),
    ("Q: Why?\n\nA: Because.\nNote: not always.", [("user", "Why?"), ("assistant", "Because.\nNote: not always.")]),
    ("System: Be brief.\nUser: Hi\n\n\n", [("system", "Be brief."), ("user", "Hi")]), (" \n", []), (None, [])])
def test_markers_and_text_of_turns(chat_model, transcript, want):
    # Made-up dialogue for the test.
    assert chat_roles.turns(chat_model, transcript) == want


def test_most_likely_states_by_trying_all():
    rnd = np.random.default_rng(5)
    for n in (1, 2, 4, 5):
        model = np.log(rnd.random((6, 1 + 6 + chat_roles.SYMBOLS)))
        seen, kinds = rnd.integers(0, chat_roles.SYMBOLS, n).tolist(), rnd.choice([0, 0, 0, 2, 4], n).tolist()
        allowed = chat_roles.possible(kinds)

        def likelihood(path):
            steps = list(zip(path, path[1:], strict=False))
            if not all(allowed[i][s] for i, s in enumerate(path)) or any(b % 2 and a // 2 != b // 2 for a, b in steps):
                return -np.inf
            return model[path[0], 0] + sum(model[a, 1 + b] for a, b in steps) + sum(model[s, 7 + x] for s, x in zip(path, seen, strict=True))

        best = max(product(range(6), repeat=n), key=likelihood)
        assert chat_roles.decode(model, seen, allowed) == [chat_roles.STATES[s] for s in best]


def test_chat_turns_of_odd_tables(spark, chat_model):
    # Made-up dialogue for the test.
    long = "User: Go on.\nAssistant: " + "And on.\n" * 30_000
    rows = spark.createDataFrame([(1, long, "x", 1), (2, "User: a", "y", 2), (2, "User: a", "y", 2)], "conv_id long, transcript string, role string, turn int")
    got = sorted((r.conv_id, r.turn, r.role, len(r.text)) for r in chat_roles.chat_turns(rows, chat_model).collect())
    assert got == [(1, 0, "user", 6), (1, 1, "assistant", 30_000 * 8 - 1), (2, 0, "user", 1), (2, 0, "user", 1)]
    assert chat_roles.chat_turns(rows.limit(0), chat_model).count() == 0
