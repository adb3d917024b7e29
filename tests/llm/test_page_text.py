"""Main-text extraction on pages made up for the test."""

from __future__ import annotations

import random

import pytest

from helixmart.llm.page_text import extract_text, main_text, text_blocks, train_tree

PAGE = """<!DOCTYPE html><html><head><title>Title of it</title><style>p{margin:0}</style>
<script>var t = "</p><p>not text";</script></head><body class="page"><header><h1>The Site</h1></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href='/b'>News</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="top-ad">Buy these shoes now, they are cheap and they are good and you need them.</div>
<article><header><h1>A  headline</h1></header><p><b>Lead &amp; more.<br><p>Short.</p><p title="a > b">A longer
 paragraph with a <a href="x">link</a> &lt;b&gt; and caf&eacute;.</p><form>Your name <input></form>
<aside>See also</aside><p class="notice">We use cookies.</p></article>
<section id="comments"><p>First! This is what a reader wrote below the article, at some length, as they do.</p></section>
<footer>&copy; us</footer>"""


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(spark)


def test_keeps_the_article_only(tree):
    assert main_text(PAGE, tree) == ("A headline\nLead & more.\nShort.\n"
                                     "A longer paragraph with a link <b> and café.")


def test_pages_without_marked_articles(tree):
    long = "word " * 60
    page = (f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><div>A headline here</div><div>{long}</div>"
            f"<div>{long}</div><div><a href=3>Three</a></div><div><a href=4>Four</a></div>")
    assert main_text(page, tree) == f"A headline here\n{long.strip()}\n{long.strip()}"


@pytest.mark.parametrize("wrapper", ["form id=page", 'div class="layout has-sidebar"', "div class=no-sidebar",
                                     "div class=text-widget"])
@pytest.mark.parametrize("inner", ["", "div", "main"])
def test_wrapped_pages_keep_their_article(tree, wrapper, inner):
    long = ("word " * 60).strip()
    linked = long.replace("word", "<a href=4>word</a>", 5)
    body = f"<h1>A headline here</h1><p>{linked}</p><p>Short one.</p><p>{linked}</p><p>{long}</p>"
    body = f"<{inner}>{body}</{inner}>" if inner else body
    page = (f"<body><{wrapper}><nav><a href=1>One</a></nav>{body}<aside><p>{long}</p></aside>"
            f"<div class=ad>{long}</div><footer><p>About us</p></footer></{wrapper.split()[0]}>")
    assert main_text(page, tree) == f"A headline here\n{long}\nShort one.\n{long}\n{long}"


def test_held_out_blocks_are_classified(tree):
    draw = random.Random(9)
    right = total = 0
    for _ in range(300):  # layouts made up from article paragraphs and furniture of random length
        wanted, page = [], []
        for _ in range(draw.randint(1, 12)):
            text = " ".join(draw.choices(["alpha", "beta", "gamma"], k=draw.randint(1, 90)))
            kind = draw.choice(["p", "p", "p", "nav", "footer", "aside", "div class=ad"])
            page.append(f"<{kind}>{text}</{kind.split()[0]}>")
            wanted += [text] if kind == "p" else []
        total += 1
        right += main_text(f"<main>{''.join(page)}</main>", tree) == "\n".join(wanted)
    assert right / total >= 0.98


def test_odd_pages(spark, tree):
    for page in (None, "", "<", "<p", "<script>x", "<!-- x", "</div></div>", "<a title=\"open>text</a>", "&", "<p>&#0;"):
        assert isinstance(main_text(page, tree), str)
    assert len(text_blocks("<p>x" * 50_000)) == 50_000
    rows = [(1, None, None, 1), (2, "u", PAGE, 1), (2, "u", PAGE, 1), (None, "v", "", 1)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text int")
    found, size = extract_text(pages).collect(), len(main_text(PAGE, tree))
    assert sorted((r.page_id or 0, r.n_chars) for r in found) == [(0, 0), (1, 0), (2, size), (2, size)]
    assert extract_text(pages.limit(0)).count() == 0
