"""Main text of made-up pages: site templates, marked parts, broken markup."""

from __future__ import annotations

import pytest

from rigsight.llm.html_text import extract_text, main_text

ARTICLE = "<article><h1>T &amp; t</h1><p>One&nbsp;<b>t</b>wo\n three<br>four<p>five</article>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain  text", "plain text"),
        (f"<html><head><title>no</title></head><body><nav>no</nav>{ARTICLE}<footer>no</footer>", "T & t One two three four five"),
        ('<div class="page with-sidebar"><main><p>yes</p><aside>no</aside><div id="comments"><p>no</p></div></main></div>', "yes"),
        ("<article><header><h1>Title</h1></header>text<footer>by</footer></article><article class='comment'>no, a longer comment</article>", "Title text"),
        ("<article><p>Part one</p></article><nav>no</nav><article>Two<article>nested</article></article><article><p>3</p></article>", "Part one Two nested 3"),
        ('<body><script>var a="</p>";</script><style>p{}</style><!-- <p>no</p> --><p>a<p>b<ul><li>c<li>d</ul><div class="ad">no</div>', "a b c d"),
        ("<p>x &lt;b&gt; &#233;&copy &am", "x <b> é© &am"),
        ("<p>kept<p class='x", "kept"),
        ("<p>kept<script>lost", "kept"),
        ("</p></div>a<b>b</i>c", "abc"),
        ("<article>" + "<div>" * 3000 + "deep", "deep"),
        ('<article><section id="search"><p>How to search</p></section><p class="social-history">It began</p><div class="share-buttons">no</div></article>', "How to search It began"),
        ("<div><p>A long story that is told here</p></div><article>teaser 1</article><article>teaser 2</article>", "A long story that is told here teaser 1 teaser 2"),
    ],
)
def test_one_page(page, text):
    assert main_text(page, set()) == text


def test_recurring_subtrees_go_and_repeated_articles_stay(spark):
    site = "<div><p>Welcome to our site</p></div>{}<div>All rights <i>reserved</i></div>"
    rows = [(i, f"https://www.A.example:80/{i}", site.format(f"<p>text {i}</p>")) for i in range(8)]
    rows += [(10 + i, f"http://b.example/{i}", f"<div>Menu of b</div><article>The same words on all pages</article>{i}") for i in range(8)]
    rows += [(20, "http://c.example/", site.format("<p>alone</p>")), (21, None, "<p>x</p>"), (22, "http://b.example/", None), (None, "no address", ""), (20, "http://c.example/", site.format("<p>alone</p>"))]
    rows += [(30, "http://a.example/only", "<div><p>Welcome to our site</p></div>")]
    got = sorted(((r.page_id or 0, r.text) for r in extract_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")).collect()))
    alone = "Welcome to our site alone All rights reserved"
    expected = [(i, f"text {i}") for i in range(8)] + [(10 + i, "The same words on all pages") for i in range(8)]
    expected += [(20, alone), (20, alone), (21, "x"), (22, ""), (0, ""), (30, "Welcome to our site")]
    assert got == sorted(expected)


def test_notices_go_on_hosts_of_any_size_and_common_words_stay(spark):
    rows = [(i, "http://a.example/", f"<p>Closed on Sundays</p><p>text {i} in <b>bold</b></p><ul><li>salt<li>item {i}</ul>" if i < 6 else f"<p>other {i}</p>") for i in range(300)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"text {i} in bold salt item {i}" if i < 6 else f"other {i}" for i in range(300)}


@pytest.mark.parametrize("tag", ["article", "main"])
def test_site_markup_inside_articles_goes_and_shared_text_stays(spark, tag):
    page = f"<nav>no</nav><{tag}><p><a href=/>All news</a></p><h2>Summary</h2><p>text {{}} <b>in bold</b></p><p>Released under the MIT License.</p><div class=x7><p>Subscribe for more</p></div></{tag}>"
    story = "".join(f"<p>{f'sentence {i} ' * 20}</p>" for i in range(4))
    rows = [(i, "http://a.example/", page.format(i)) for i in range(8)]
    rows += [(10 + i, "http://b.example/", f"{i}<{tag}><p>The same</p><p>words</p></{tag}>") for i in range(8)]
    rows += [(20 + i, "http://c.example/", f"<{tag}>{story}<p>version {i}</p></{tag}>") for i in range(8)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == f"Summary text {i} in bold Released under the MIT License."
        assert got[10 + i] == "The same words"
        assert got[20 + i] == main_text(rows[16 + i][2], set())
        assert got[20 + i].startswith("sentence 0 sentence 0")


def test_whole_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = extract_text(pages).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        assert row.text == main_text(article, set()) != ""
    assert extract_text(pages.limit(0)).count() == 0
