"""Main text of made-up pages, and exact marginals of the tree model by enumeration."""

from __future__ import annotations

import itertools
import math
import time

import pytest

from wattbook.llm.labelled_pages import PAGES
from wattbook.llm.main_text import ContentModel, PageTree, main_text, with_main_text

PAGE = """<html><body><nav><a href=/>Home</a></nav><div class="cookie-bar"><p>We use cookies on all pages of this site.</p></div>
<article><h1>A &amp; B</h1><p><b>First   part<p>Second&nbsp;part<script>var x = "</p>";</script> goes&#33; on for a while.</p></article>
<section id="comments"><p>I liked this text so much that I read it twice.</p></section><footer>&copy; all of us</footer>"""


def test_article_without_the_rest(spark):
    pages = [(1, PAGE, "x"), (2, None, "x"), (3, "", None), (1, PAGE, "x"), (4, "<p", "x")]
    got = with_main_text(spark.createDataFrame(pages, "page_id bigint, html string, text string")).orderBy("page_id").collect()
    want = "A & B\nFirst part\nSecond part goes! on for a while."
    assert [r.text for r in got] == [want, want, "", "", ""] and got[0].n_chars == len(want)


def test_messages_give_exact_marginals():
    model = ContentModel(PAGES)
    nodes = PageTree("<body><article><h1>Title</h1><p>Some text</p></article><nav><a>x</a></nav></body>").nodes
    weight = [0.0] * len(nodes)
    total = 0.0
    for labels in itertools.product((0, 1), repeat=len(nodes) - 1):
        y = (0, *labels)
        p = math.prod(model.step[n.kind][2 * y[n.parent] + y[i]] * (math.prod(model.odds.get(e, 1) for e in n.evidence) if y[i] else 1)
                      for i, n in enumerate(nodes) if i)
        total += p
        weight = [w + p * v for w, v in zip(weight, y)]
    assert all(abs(w / total - m) < 1e-9 for w, m in zip(weight, model.marginals(nodes)))


def test_labelled_pages_are_read_as_labelled():
    model = ContentModel(PAGES)
    for page in PAGES:
        tree = PageTree(page)
        want = "\n".join(text for text, node in tree.texts if tree.nodes[node].label)
        assert main_text(page, model) == want


LONG = "This paragraph is long enough, with its commas and plain words, to be taken for a part of some article."
ARTICLE = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
ARTICLE_TEXT = f"Title\n{LONG}\n{LONG}"
PARTS = ["<footer>{}</footer>", "<header>{}</header>", "<nav>{}</nav>", "<aside>{}</aside>", "<form>{}</form>", '<div class="cookie-notice">{}</div>',
         '<div class="ad">{}</div>', '<div class="comments">{}</div>', '<section id="comments">{}</section>', '<div id="sidebar">{}</div>']


@pytest.mark.parametrize("around", ["<article>{}</article>", '<div class="post-content">{}</div>', "<div>{}</div>", "{}",
                                    '<div class="has-sidebar"><main>{}</main></div>'])
@pytest.mark.parametrize("part", PARTS)
def test_unwanted_parts_stay_out_however_long_they_are(around, part):
    model = ContentModel(PAGES)
    article = around.format(ARTICLE)
    for n in (1, 2, 3, 4, 10, 50):
        for block in (f"<p>{LONG}</p>", f"<div class=entry><p>{LONG}</p></div>", f"<li><a href=/x>{LONG}</a>"):
            other = part.format(n * block)
            assert main_text(f"<body>{other}{article}</body>", model) == ARTICLE_TEXT
            assert main_text(f"<body>{article}{other}</body>", model) == ARTICLE_TEXT


def test_articles_stay_whole():
    model = ContentModel(PAGES)
    links = '<ul><li><a href="/a">one</a><li><a href="/b">two</a></ul>'
    assert main_text(f"<article><h1>T</h1><p>{LONG}</p>{links}</article>", model) == f"T\n{LONG}\none\ntwo"
    assert main_text("<article>" + 200 * "<div>short</div>" + "</article>", model) == "\n".join(200 * ["short"])
    assert main_text(f"<article><header><h1>T</h1></header><p>{LONG}</p></article>", model) == f"T\n{LONG}"


@pytest.mark.parametrize("before", ["<datalist><option>a<option>b</datalist>", "<html><head><title>x</title>", "<div><button>Go</div>",
                                    "<select><option>a</select>"])
def test_open_elements_hide_nothing_after_them(before):
    assert main_text(f"{before}<article>{ARTICLE}</article>", ContentModel(PAGES)) == ARTICLE_TEXT


def test_unclosed_tags_take_proportional_time():
    model, took = ContentModel(PAGES), []
    for n in (10_000, 80_000):
        start = time.process_time()
        main_text("<div>" * n + "</p>" * n, model)
        took.append(time.process_time() - start)
    assert took[1] < 30 * took[0]


def test_empty_table_and_very_long_page(spark):
    schema = "page_id bigint, html string"
    assert with_main_text(spark.createDataFrame([], schema)).count() == 0
    page = f"<article>{20_000 * f'<p>{LONG}</p>'}</article>"
    assert with_main_text(spark.createDataFrame([(1, page)], schema)).first().n_chars == 20_000 * (len(LONG) + 1) - 1
