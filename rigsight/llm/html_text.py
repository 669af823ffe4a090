"""The main text of web pages, without what the site puts around it.

Every element is hashed with all it holds, and Spark counts on how many pages of
a host each such subtree occurs.  Subtrees that recur on many pages of their
host are the site's template and are deleted.  What is marked as a menu, notice,
advert and the like is deleted as well, so that hosts with few pages are cleaned
too.

Inside articles less is deleted, since articles may share sentences: of recurring
subtrees only those that look like the site's, which are containers with a class, id or role
and blocks that hold links alone, and of marked ones only those whose class or role as a
whole names a part of a site.  A subtree there counts once per different article.

Null and empty pages have an empty text.  Broken markup is read as browsers do:
open elements end with their parents, and a tag that never ends is dropped.
Pages without a host in their address have no template to compare with.
Repeated rows are extracted alike.
"""

from __future__ import annotations

import html as entities
import re
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.llm.words import map_texts
from rigsight.operators.series import materialize

#: A subtree is template if at least this many different pages of the host have it, however large the host is.
LEAST_PAGES = 5

_TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|[!?/][^>]*(?:>|\Z)|[a-zA-Z/][^>]*\Z)""", re.S)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MARK_WORDS = re.compile(r"[a-z]+")
_WORD = re.compile(r"\w")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Parts of sentences, lists and tables.  Equal ones occur on unrelated pages, so they only go with what holds them.
PARTS = INLINE | {"li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "option"}
#: Elements that hold an article's parts.  With a class, id or role, a recurring one belongs to the site.
CONTAINERS = {"div", "section", "figure", "details", "header", "center", "fieldset"}
CONTENT = ("article", "main")
#: Elements that are never part of the text.
SITE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Words in an element's class, id or role that mark it as part of the site.
SITE_MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "promotion", "banner", "cookie", "cookies", "consent", "gdpr", "notice",
    "notices", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "sidebar", "complementary", "menu", "nav", "navbar", "navigation",
    "breadcrumb", "breadcrumbs", "footer", "contentinfo", "masthead", "comment", "comments", "respond", "disqus", "share", "sharing", "social", "related", "search",
}
#: Sections of an article may be about these, and their ids are then named so.
TOPICS = {"ad", "ads", "advertisement", "banner", "consent", "cookie", "cookies", "gdpr", "menu", "navigation", "notice", "notices", "promotion", "related", "search", "share", "sharing", "social"}
#: With these, a site mark still names a part of the site, as in ``share-buttons``.
MARK_ENDINGS = {"area", "bar", "block", "box", "button", "buttons", "container", "form", "links", "list", "section", "slot", "widget", "wrapper"}
#: These mark a site's header only outside the article, which may have a header of its own.
HEADER_MARKS = {"header"}
#: Elements that end an open paragraph or list item of the same kind.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node(NamedTuple):
    """An element: its tag, all words in its class, id and role, whether its class or role names a site part, its parent, and the pieces inside it."""

    tag: str
    marks: set[str]
    is_site: bool
    parent: int
    first: int
    end: int


def _marks(attributes: str) -> tuple[set[str], bool]:
    """All words in an element's class, id and role, and whether a whole class or role names a part of a site."""
    marks: set[str] = set()
    is_site = False
    for found in _MARKS.finditer(attributes):
        for name in (found[2] or found[3] or found[4] or "").lower().split():
            words = set(_MARK_WORDS.findall(name))
            marks |= words
            heading = found[1].lower() == "id" and words & TOPICS
            is_site |= bool(words & SITE_MARKS) and words <= SITE_MARKS | MARK_ENDINGS and not heading
    return marks, is_site


def parse(page: str) -> tuple[list[Node], list[str | None], list[int]]:
    """Elements in order of their opening tags, pieces (text, or None where a block begins or ends), and the pieces' hashes."""
    nodes: list[list] = [["", set(), False, -1, 0, 0]]
    pieces: list[str | None] = []
    codes: list[int] = []
    stack = [0]
    at = 0

    def add(piece: str | None, code: str) -> None:
        pieces.append(piece)
        codes.append(xxhash.xxh64_intdigest(code))

    def close(depth: int) -> None:
        while len(stack) > depth:
            nodes[stack.pop()][5] = len(pieces)

    while at < len(page):
        found = _TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            add(entities.unescape(text), " ".join(text.split()))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            add(None, f"<{found[1]}{tag}")
        if found[1]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if nodes[stack[d]][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            ends = _ENDS.get(tag, set()) | {"p"}
            depth = len(stack) - 1
            while depth > 0 and nodes[stack[depth]][0] in INLINE:
                depth -= 1
            if depth and nodes[stack[depth]][0] in ends:
                close(depth)
        marks, is_site = _marks(found[3]) if found[3] else (set(), False)
        nodes.append([tag, marks, is_site, stack[-1], len(pieces), 0])
        stack.append(len(nodes) - 1)
    close(0)
    return [Node(*n) for n in nodes], pieces, codes


def _articles(nodes: list[Node], pieces: list[str | None]) -> tuple[list[int], set[int], dict[int, int]]:
    """The outermost article elements, all elements that hold one, and all elements inside one with the article they are in.

    If more text stands in plain paragraphs elsewhere, the articles are teasers and the page is read as a whole.
    """
    kind = next((k for k in CONTENT if any(n.tag == k and not n.marks & SITE_MARKS for n in nodes)), None)
    articles: list[int] = []
    inside: dict[int, int] = {}
    within: dict[int, int] = {}  # as ``inside``, with the articles themselves
    site: set[int] = set()
    elsewhere = 0
    size = lambda n: sum(len(p) for p in pieces[n.first : n.end] if p)
    for number, node in enumerate(nodes):
        if node.parent in within:
            inside[number] = within[number] = within[node.parent]
        elif node.tag == kind and not node.marks & SITE_MARKS:
            articles.append(number)
            within[number] = number
        elif node.parent in site or node.tag in SITE_TAGS or node.marks & SITE_MARKS:
            site.add(number)
        elif node.tag == "p":
            elsewhere += size(node)
    if articles and elsewhere > sum(size(nodes[i]) for i in articles):
        articles, inside = [], {}
    holders = {i for i, n in enumerate(nodes) if n.tag in ("", "html", "body")}
    for number in articles:
        while number not in holders:
            holders.add(number)
            number = nodes[number].parent
    return articles or [0], holders, inside


def subtree_hashes(nodes: list[Node], codes: list[int]) -> list[int]:
    """A signed 63-bit hash of each element's tag and everything in it."""
    modulus, base = (1 << 61) - 1, 0x1B873593CC9E2D51 % ((1 << 61) - 1)
    total, power = [0], [1]
    for code in codes:
        total.append((total[-1] * base + code) % modulus)
        power.append(power[-1] * base % modulus)
    return [(total[n.end] - total[n.first] * power[n.end - n.first]) % modulus ^ xxhash.xxh32_intdigest(n.tag) for n in nodes]


def _separate(nodes: list[Node], pieces: list[str | None], holders: set[int], inside: dict[int, int]) -> list[int]:
    """Elements that can be template on their own; of parts, only those in lists and rows of links outside articles."""
    linked = bytearray(len(pieces))
    for node in nodes:
        if node.tag == "a":
            linked[node.first : node.end] = b"\1" * (node.end - node.first)
    said, loose = [0], [0]  # pieces so far with text, and with words outside links
    for piece, link in zip(pieces, linked, strict=True):
        said.append(said[-1] + bool(piece and not piece.isspace()))
        loose.append(loose[-1] + bool(piece and not link and _WORD.search(piece)))

    def alone(number: int, node: Node) -> bool:
        if number in inside:
            return node.tag not in PARTS and (loose[node.first] == loose[node.end] or (node.tag in CONTAINERS and bool(node.marks)))
        around = nodes[node.parent]
        return node.tag not in PARTS or loose[around.first] == loose[around.end]

    return [i for i, n in enumerate(nodes) if i not in holders and said[n.first] < said[n.end] and alone(i, n)]


class Outline(NamedTuple):
    """A page without what is marked as the site's.

    ``text`` holds the articles, and ``starts`` where each begins.  ``cuts`` are the places of the
    subtrees in it that go if they turn out to recur: (subtree, start, end, whether it holds blocks).
    ``subtrees`` are all subtrees of the page that may be template, each with a hash of
    the article it is in, or else of the page.
    """

    text: str
    starts: list[int]
    cuts: list[tuple[int, int, int, bool]]
    subtrees: dict[int, int]


def outline(page: str) -> Outline:
    """Read a page once, before it is known what recurs on its host."""
    nodes, pieces, codes = parse(page)
    articles, holders, inside = _articles(nodes, pieces)
    gone = bytearray(len(pieces))
    for i, node in enumerate(nodes):
        if i in holders:
            continue
        if node.tag in SITE_TAGS or node.is_site or (i not in inside and (node.tag == "header" or node.marks & (SITE_MARKS | HEADER_MARKS))):
            gone[node.first : node.end] = b"\1" * (node.end - node.first)
    hashes = subtree_hashes(nodes, codes)
    separate = _separate(nodes, pieces, holders, inside)
    subtrees: dict[int, int] = {}
    for i in separate:
        source = hashes[inside.get(i, 0)]
        subtrees[hashes[i]] = min(source, subtrees.get(hashes[i], source))  # a page counts once, however many articles it has
    texts: list[str] = []
    starts: list[int] = []
    place = [-1] * (len(pieces) + 1)  # of each piece in the text
    size = 0
    for i in articles:
        starts.append(size)
        for k in range(nodes[i].first, nodes[i].end):
            place[k] = size
            if pieces[k] is None or not gone[k]:
                texts.append(" " if pieces[k] is None else pieces[k])
                size += len(texts[-1])
        place[nodes[i].end] = size
    blocks = [0, *accumulate(piece is None for piece in pieces)]
    cuts = [(hashes[i], place[n.first], place[n.end], blocks[n.first] < blocks[n.end]) for i in separate if (n := nodes[i]) and 0 <= place[n.first] < place[n.end]]
    return Outline("".join(texts), starts, cuts, subtrees)


def finish(text: str, starts: list[int], cuts: list[tuple[int, int, int, bool]], template: set[int]) -> str:
    """The text of all articles without recurring subtrees: blocks in page order, one space between them."""
    gone = sorted((start, end, blank) for subtree, start, end, blank in cuts if subtree in template)
    out, number = [], 0
    for start, end in zip(starts, [*starts[1:], len(text)], strict=True):
        kept, at = [], start
        while number < len(gone) and gone[number][0] < end:
            first, last, blank = gone[number]
            if first >= at:
                kept += [text[at:first], " " if blank else ""]
            at = max(at, last)
            number += 1
        kept.append(text[at:end])
        # What is nothing but template keeps its text.
        out.append(" ".join("".join(kept).split()) or " ".join(text[start:end].split()))
    return " ".join(filter(None, out))


def main_text(page: str, template: set[int]) -> str:
    """The text of one page, given the hashes of the subtrees that recur on its host."""
    found = outline(page)
    return finish(found.text, found.starts, found.cuts, template)


def host(url: Column) -> Column:
    """The host of an address in lower case, null if it has none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def site_templates(outlines: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(page, template)``: for pages with cuts, the hashes of the cuts that recur on their host."""
    known = outlines.where("host is not null")
    often = known.select("host", F.inline("subtrees")).distinct().groupBy("host", "subtree").count().where(F.col("count") >= least_pages)
    cuts = known.select("page", "host", F.explode("cuts.subtree").alias("subtree"))
    recurring = cuts.join(materialize(often.select("host", "subtree")), ["host", "subtree"], "left_semi")
    return materialize(recurring.groupBy("page").agg(F.collect_set("subtree").alias("template")))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: the id, the address, and the main ``text``.

    Pages are read once; after that, only texts that may hold template are moved.
    """
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host(F.col(url_col)).alias("host"))
    given = given.withColumn("page", F.xxhash64("host", "html"))
    key = f"id {given.schema['id'].dataType.simpleString()}, url string"
    cut = pa.struct([("subtree", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("blank", pa.bool_())])
    subtree = pa.struct([("subtree", pa.int64()), ("source", pa.int64())])

    def read(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [outline(page or "") for page in part["html"].to_pylist()]
        named = lambda kind, rows: [dict(zip(kind.names, row, strict=True)) for row in rows]
        return pa.record_batch({
            **{c: part[c] for c in ("id", "url", "host", "page")}, "text": pa.array([x.text for x in found], pa.string()), "starts": pa.array([x.starts for x in found], pa.list_(pa.int32())),
            "cuts": pa.array([named(cut, x.cuts) for x in found], pa.list_(cut)), "subtrees": pa.array([named(subtree, x.subtrees.items()) for x in found], pa.list_(subtree)),
        })

    def end(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(part[c].to_pylist() for c in ("text", "starts", "cuts", "template")), strict=True)
        texts = [finish(text, starts, [tuple(c.values()) for c in cuts], set(template or ())) for text, starts, cuts, template in rows]
        return pa.record_batch({"id": part["id"], "url": part["url"], "text": pa.array(texts, pa.string())})

    fields = "starts array<int>, cuts array<struct<subtree long, start int, end int, blank boolean>>, subtrees array<struct<subtree long, source long>>"
    outlines = materialize(map_texts(given, "html", read, f"{key}, host string, page long, text string, {fields}"))
    columns = ["id", "url", "text", "starts", "cuts"]
    open_ = (F.size("cuts") > 0) & F.col("host").isNotNull()
    joined = outlines.where(open_).join(site_templates(outlines), "page", "left").select(*columns, "template")
    settled = outlines.where(~open_).select(*columns, F.lit(None).cast("array<long>").alias("template"))
    return map_texts(joined.unionByName(settled), "text", end, f"{key}, text string").withColumnsRenamed({"id": id_col, "url": url_col})
