"""Main text of web pages by consensus of the pages of a host.

Pages of one host share a template.  Each page scores its containers (elements that hold
blocks of text) by their text: letters count for a container, or against it where it
looks like a menu, an advert or another part beside the article.  The scores of all
pages of a host are added up for every path of tags and classes, text that repeats from
page to page counts as template text, and each page's text is taken from the paths that
won.  A path that few pages of the host have is judged by the pages of all hosts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.tables import sized, written

#: Elements outside the main text, unless the page's articles are in them.
OUTSIDE = set("""aside audio button canvas dialog footer head header iframe menu nav noscript object select svg
template video""".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title".split())
#: Names (in a class, id or role) of text beside the article, alone or together with a word for a part of a page.
OUTSIDE_NAMES = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice
notices notification pagination popup promo promotion related replies search share sharing sidebar social sponsor sponsored
subscribe toolbar""".split())
PAGE_PARTS = set("""area bar block bottom box button buttons column container form global group icons inner item items left link
links list main outer page panel post posts primary right row secondary section site slot thread top user widget wrap wrapper""".split())
#: Those of the names that stand for text which can be longer than the article.
OWN_TEXT = set("comment comments consent contentinfo cookie cookies discussion disqus footer modal newsletter popup replies".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
#: Blocks that hold text themselves and so are no containers.
TEXT_BLOCKS = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary td th tr".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Pages of a host that settle a path without the pages of other hosts.
ENOUGH_PAGES = 3


def _step(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's generalised name (tag and classes without digits), whether it is marked as outside the main text, and
    whether that holds however much text it has."""
    names, classes = set(), ""
    if attributes:
        for name, *values in _NAMED.findall(attributes):
            value = "".join(values)
            for part in value.split():
                own = set(_WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", part).lower()))
                if own - OUTSIDE_NAMES <= PAGE_PARTS:
                    names |= own & OUTSIDE_NAMES
            if name.lower() == "class":
                classes = "".join(f".{re.sub(r'[0-9]+', '', c)}" for c in sorted(value.lower().split()))
    if tag in ("html", "body", "main"):
        names.clear()
    surely = tag in OUTSIDE or not names.isdisjoint(OWN_TEXT)
    return tag + classes, surely or tag == "form" or bool(names), surely


@dataclass
class _Area:
    """The page (without a parent) or a marked element, with what stands in it but in no marked element inside it."""

    parent: int
    surely: bool = False
    main: bool = False
    articles: int = 0
    letters: int = 0  # outside links


def _outside(areas: list[_Area]) -> list[bool]:
    """Which areas lie outside the main text.  Parents stand before their children.

    An area with the page's ``main`` element or most of its text is a wrapper, not a part beside the text, unless the
    articles are elsewhere.  Comments and the like hold articles too; these count if the page has no other text.
    """
    inner = range(len(areas) - 1, 0, -1)
    for i in inner:
        areas[areas[i].parent].main |= areas[i].main
    for any_article in (False, True):
        letters, articles, surely = [a.letters for a in areas], [a.articles for a in areas], [False] * len(areas)
        for i in inner:
            surely[i] = areas[i].surely and not areas[i].main and not (any_article and articles[i])
            if not surely[i]:
                letters[areas[i].parent] += letters[i]
                articles[areas[i].parent] += articles[i]
        if letters[0]:
            break
    outside = [False]
    for i, area in enumerate(areas[1:], 1):
        wraps = area.main or 2 * letters[i] > letters[0] and (articles[i] or not articles[0])
        outside.append(outside[area.parent] or surely[i] or not wraps)
    return outside


@dataclass
class _Block:
    """Text of a page with the path of its container."""

    path: str
    area: int
    in_article: bool
    pieces: list[str]
    letters: int = 0
    linked: int = 0


def blocks(page: str) -> list[tuple[str, str, int]]:
    """``(path, text, score)`` of the blocks of a page, in page order; path is that of the container.

    The score is the number of letters, negative for a block in a menu, an advert or the
    like, and outside an article for one that is mostly links.
    """
    found: list[_Block] = []
    areas = [_Area(-1)]
    open_: list[tuple[str, str, int, bool, bool]] = [("", "", 0, False, False)]  # tag, path, area, in a link, in an article
    block: _Block | None = None
    at = 0

    def add(piece: str) -> None:
        nonlocal block
        _, path, area, linked, in_article = open_[-1]
        if block is None:
            found.append(block := _Block(path, area, in_article, []))
        block.pieces.append(piece)
        letters = len(piece.strip())
        block.letters += letters
        block.linked += letters * linked
        areas[area].letters += letters * (not linked)

    def close(tag: str) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i][0] == tag:
                del open_[i:]
                return

    while at < len(page):
        token = _TOKEN.search(page, at)
        if piece := page[at:token.start() if token else len(page)]:
            add(piece)
        if not token:
            break
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag not in INLINE:
            block = None
        if closing:
            close(tag)
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag not in INLINE and any(o[0] == "p" for o in open_[-4:]):
                close("p")
            if tag == "li" and open_[-1][0] == "li":
                close("li")
            _, path, area, linked, in_article = open_[-1]
            marked = False
            if tag not in INLINE:
                name, marked, surely = _step(tag, token[3])
                marked &= not (tag == "header" and in_article)
                if marked:
                    areas.append(_Area(area, surely))
                    area = len(areas) - 1
                elif tag in ("article", "main"):
                    areas[area].articles += 1
                    areas[area].main |= tag == "main"
                if marked or tag not in TEXT_BLOCKS:
                    path = f"{path}/{name}"
            open_.append((tag, path, area, linked or tag == "a", in_article or tag in ("article", "main")))
    outside = _outside(areas)
    shown = ((b, " ".join(html.unescape("".join(b.pieces)).split())) for b in found)
    return [(b.path, text, -len(text) if outside[b.area] or not b.in_article and 2 * b.linked > b.letters else len(text))
            for b, text in shown if text]


def path_code(path: str) -> int:
    """A path as a signed 64-bit number."""
    return xxhash.xxh3_64_intdigest(path) - 2**63


def ballots(page: str) -> list[tuple[int, bool, int, int]]:
    """``(path, in an article, score, digest of its text)`` of every container of a page."""
    held: dict[str, tuple[int, xxhash.xxh3_64]] = {}
    for path, text, score in blocks(page):
        total, digest = held.get(path, (0, None))
        digest = digest or xxhash.xxh3_64()
        digest.update(f"{text}\n")
        held[path] = total + score, digest
    return [(path_code(path), "/article" in path or "/main" in path, score, digest.intdigest() - 2**63) for path, (score, digest) in held.items()]


def main_text(page: str, paths: set[int]) -> str:
    """The blocks of a page whose containers are among ``paths``, joined by empty lines."""
    return "\n\n".join(text for path, text, _ in blocks(page) if path_code(path) in paths)


def winning_paths(votes: DataFrame) -> DataFrame:
    """``(host, path)`` of the containers that hold article text, from ``votes`` (host, path, in_article, score, text).

    A path wins if the scores of its pages add up to more than nothing.  Outside articles,
    it loses if most of its pages share their text with others and it does not hold
    most of the host's text.  Pages of all hosts decide about paths that a host has on
    fewer than ``ENOUGH_PAGES`` pages.
    """
    texts = votes.groupBy("host", "path", "in_article", "text").agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    repeated = F.sum(F.when(F.col("pages") >= ENOUGH_PAGES, F.col("pages")).otherwise(0))
    paths = written(texts.groupBy("host", "path", "in_article").agg(
        F.sum("pages").alias("pages"), F.sum("score").alias("score"), repeated.alias("repeated")), "host-paths")
    hosts = sized(written(paths.groupBy("host").agg(F.sum(F.greatest("score", F.lit(0))).alias("host_score")), "host-scores"))
    everywhere = sized(written(paths.groupBy("path").agg(F.sum("score").alias("all_score")), "paths-of-all-hosts"))
    template = ~F.col("in_article") & (2 * F.col("repeated") > F.col("pages")) & (2 * F.col("score") <= F.col("host_score"))
    score = F.when(F.col("pages") >= ENOUGH_PAGES, F.col("score")).otherwise(F.col("all_score"))
    return paths.join(hosts, "host").join(everywhere, "path").where((score > 0) & ~template).select("host", "path")


def page_paths(pages: DataFrame) -> DataFrame:
    """``(page, paths)``: the containers of each of ``pages`` (page, host, html) that hold its article; equal pages vote once."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(page, host, *ballot) for page, host, text in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html")), strict=True)
                    for ballot in ballots(text or "")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.binary(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()))],
                ["page", "host", "path", "in_article", "score", "text"])

    cast = pages.select("page", "host", "html").mapInArrow(
        vote, "page binary, host string, path long, in_article boolean, score long, text long")
    cast = written(cast.dropDuplicates(["page", "path"]), "container-votes")
    won = sized(written(winning_paths(cast), "winning-paths"))
    return cast.join(won, ["host", "path"]).groupBy("page").agg(F.collect_list("path").alias("paths"))


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``url`` and ``text``: blocks with character references decoded
    and white space collapsed, joined by an empty line; empty for a null or empty
    page.  Pages without a url, or with one that names no host, vote as one host.
    Broken and cut off markup is read as far as it goes.  Other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract(
        "url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("host"))
    hosted = hosted.withColumn("page", F.unhex(F.md5(F.concat_ws("\n", "host", "html"))))
    paths = sized(written(page_paths(hosted), "page-paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", set(paths or ())) for page, paths in zip(
                batch.column("html").to_pylist(), batch.column("paths").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(paths, "page", "left").select("page_id", "url", "html", "paths").mapInArrow(
        extract, f"page_id {kind}, url string, text string")
