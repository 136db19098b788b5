"""Main text of pages: held-out layouts, pages of other styles written for the test, broken markup, and odd rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from orderlake.llm import main_text
from orderlake.llm.boosted_trees import BoostedTrees
from orderlake.llm.page_layouts import MARK, marked_pages
from orderlake.llm.page_nodes import Page

PAGES = "page_id long, url string, html string, text string, n_chars long"

LONG = "The river rose overnight, and by morning the lower fields were under water. Nobody had expected it so early in the year."
NEWS = f"""<!doctype html><html><head><title>Floods</title><style>p{{}}</style></head><body class="home">
<div id="cookie-banner"><p>We use cookies to make this site better. <button>Accept</button></p></div>
<header class="site-header"><a href="/">The Daily</a><nav><ul><li><a href="/a">World</a><li><a href="/b">Sport</a><li><a href="/c">Money</a></ul></nav></header>
<div class="wrapper"><main><h1>Floods &amp; fields</h1><p>{LONG}</p><div class="ad">Buy new boots today. Only here.</div><p>{LONG}
 <a href="/r">Read the report</a>, they said.<p>It rained.</p><aside class="related"><h3>More</h3><ul><li><a href="/1">Rain in May</a></li><li><a href="/2">Dry summers</a></li></ul></aside>
<blockquote>{LONG}</blockquote></main><aside class="sidebar"><h3>Popular</h3><ul><li><a href="/3">One</a></li><li><a href="/4">Two</a></li></ul></aside></div>
<section id="comments"><h3>2 comments</h3><div class="comment"><b>Ann</b><p>I saw it too, from the bridge. It was quite a sight.</p></div></section>
<footer><p>&copy; 2024 The Daily. All rights reserved.</p></footer><script>var a = "<p>no</p>";</script></body></html>"""
BLOG = f"""<body><div class=topbar><a href=/>Home</a> | <a href=/about>About</a></div><div class="post"><h2>A day out</h2><div class="entry-content">
{LONG}<br>{LONG}<ul><li>bread<li>cheese<li>two apples</ul></div></div>
<form class="newsletter"><label>Mail</label><input><button>Send</button></form><div class="copyright">© me</div>"""


@pytest.fixture(scope="module")
def trees():
    return main_text.learnt_trees()


def test_pages_of_other_styles(trees):
    news, blog = main_text.main_texts([NEWS, BLOG], trees)
    assert news.split("\n") == ["Floods & fields", LONG, LONG + " Read the report, they said.", "It rained.", LONG]
    assert blog.split("\n") == ["A day out", f"{LONG} {LONG}", "bread", "cheese", "two apples"]


def test_held_out_layouts(trees):
    pages = [Page(html) for html in marked_pages(200, seed=77)]
    expected = ["\n".join(t.replace(MARK, "") for t in page.texts if t and MARK in t) for page in pages]
    found = main_text.main_texts([html.replace(MARK, "") for html in marked_pages(200, seed=77)], trees)
    assert sum(a == b for a, b in zip(expected, found, strict=True)) >= 160


def test_broken_markup():
    texts = lambda html: [t for t in Page(html).texts if t]
    assert texts("<p>a<p>b <b>c<br>d<div>e</div>f</p>g<li>h<li>i") == ["a", "b c d", "e", "f", "g", "h", "i"]
    assert texts("1 < 2 <!-- no <p> --><!doctype x>&lt;b&gt; &eacute;&nbsp;x</x><a title='a>b'>y</a>") == ["1 < 2 <b> é xy"]
    assert texts("<table><tr><td>a<td>b<tr><td>c</table>d<script>x</p></script><p>e<style>never closed") == ["a", "b", "c", "d", "e"]
    assert texts('a<p title="never closed>b') == ["a", "b"]
    assert texts("a<!-- never closed") == ["a"]
    assert len(Page("<div>" * 20_000 + "x" + "</p>" * 20_000).texts) > 20_000


def test_choice_is_the_likeliest_without_contradictions():
    rng = random.Random(4)
    for _ in range(60):
        parent, leaf = [-1], [False]
        for n in range(1, rng.randint(2, 9)):
            parent.append(rng.choice([p for p in range(n) if not leaf[p]]))
            leaf.append(rng.random() < .5)
        page = Page("")
        page.parent, page.texts = parent, ["x" if x else None for x in leaf]
        odds = [rng.uniform(-2, 2) for _ in parent]
        best = 0.0
        for kept in itertools.product([False, True], repeat=len(parent)):
            fits = all(not kept[n] or kept[parent[n]] for n in range(1, len(parent))) and all(
                leaf[n] or not kept[n] or any(kept[m] and parent[m] == n for m in range(n + 1, len(parent))) for n in range(len(parent)))
            if fits:
                best = max(best, sum(o for o, k in zip(odds[1:], kept[1:], strict=True) if k))
        kept = main_text.chosen_nodes(page, odds)
        assert math.isclose(sum(o for o, k in zip(odds[1:], kept[1:], strict=True) if k), best, abs_tol=1e-9)
        assert all(not kept[n] or kept[parent[n]] for n in range(1, len(parent)))


def test_trees_learn_a_rule():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > .5) ^ (x[:, 1] > .3)).astype(float)
    trees = BoostedTrees(x[:3000], y[:3000], trees=30, depth=3)
    assert ((trees.log_odds(x[3000:]) > 0) == y[3000:]).mean() > .97


def test_odd_rows(spark):
    rows = [(1, "u", NEWS, "x", 1), (1, "u", NEWS, "x", 1), (None, None, BLOG, "x", 1), (2, "u", None, "x", 1), (3, "u", "", "x", 1),
            (4, "u", "<article>" + "<p>Word after word, it goes on.</p>" * 20_000 + "</article>", "x", 1)]
    found = main_text.extracted_pages(spark.createDataFrame(rows, PAGES)).collect()
    assert [r.page_id for r in found] == [1, 1, None, 2, 3, 4]
    assert found[0] == found[1] and found[0].text.startswith("Floods & fields\n")
    assert [r.text for r in found[3:5]] == ["", ""] and found[5].n_chars == 20_000 * 29 - 1
    assert all(r.n_chars == len(r.text) for r in found)
    assert main_text.extracted_pages(spark.createDataFrame([], PAGES)).count() == 0
