"""Main text of made-up pages and of the page table, whose articles are marked up as such."""

from __future__ import annotations

import itertools
import re
from html import unescape

import numpy as np
import pytest

from relaywatch.llm import main_text

MODEL = main_text.train()


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<p", ""),
        ("<p>Only one paragraph.</p>", "Only one paragraph."),
        ("<h1>Head</h1><p>One.</p><p>Two.</p>", "Head\nOne.\nTwo."),
        ("<html><head><title>T</title></head><body><p>Only one.</p></body></html>", "Only one."),
        (
            "<body><div class='topnav menu'><a href=/>Home</a></div><div id=content class='post'><h1>Caf&eacute;&nbsp;life</h1>"
            "<p>One <b>bold</b>\n\n word<br>here<p>Two &lt;3 <a href=/x>linked</a> end.<script>var x='<p>no</p>'</script>"
            "<!-- <p>no</p> --><div class='ad-box'><p>Buy!</p></div><p>Three</div>"
            "<div class='comments'><div class='comment'><p>First!</p></div></div><div class='site-footer'>Contact</div>",
            "Café life\nOne bold word here\nTwo <3 linked end.\nThree",
        ),
        (
            "<html><head><title>T</title><style>p{}</style></head><body><header><p>Daily</p></header><aside><p>Side</p></aside>"
            "<div class=cookie-banner>We use cookies</div><form><p>Sign up</p></form><main><article><h1>Head</h1><p>Body text.</p>"
            "<ul><li>a<li>b</ul></article></main><section class=comments><h2>Comments</h2><p>Nice</p></section><footer>Foot</footer>",
            "Head\nBody text.\na\nb",
        ),
    ],
)
def test_pages(html, text):
    assert main_text.main_texts([html], MODEL) == [text]


LAYOUTS = {
    "<article><h1>Head</h1><p>One.</p><p>Two.</p><p><a href=/x>Linked paragraph</a></p></article>": "Head\nOne.\nTwo.\nLinked paragraph",
    "<article><h1><a href=/x>Head</a></h1><p>One.</p><p>Two.</p></article>": "Head\nOne.\nTwo.",
    "<main><h1>Head</h1><p>One.</p><p><a href=/x>Linked</a></p></main>": "Head\nOne.\nLinked",
    "<article><h1>Head</h1><div>Text</div><div>Text</div></article>": "Head\nText\nText",
    "<div class=content><h2><a href=/x>Head</a></h2><div>One.</div><p><a href=/y>Two</a></p></div>": "Head\nOne.\nTwo",
    "<main><p>One.</p><aside><p>Side</p></aside><p>Two.</p></main>": "One.\nTwo.",
    "<section><h1>Head</h1><p>One.</p><blockquote><p>Quote</p></blockquote></section>": "Head\nOne.\nQuote",
    "<div><p>One.</p><p>Two.</p></div>": "One.\nTwo.",
    "<article>Bare text</article>": "Bare text",
    "<div>Plain</div>": "Plain",
    "<p title=it's>Stray</p><p>It's \"fine\"</p>": "Stray\nIt's \"fine\"",
}
FRAMES = [
    "%s",
    "<html><head><title>Site</title></head><body>%s</body></html>",
    "<body><header><a href=/>Site</a></header><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
    "%s<div class=ad>Buy now</div><footer><p>All rights</p></footer>",
]


@pytest.mark.parametrize("frame", FRAMES)
@pytest.mark.parametrize("html", LAYOUTS)
def test_layouts(html, frame):
    assert main_text.main_texts([frame % html], MODEL) == [LAYOUTS[html]]


@pytest.mark.parametrize("html", ["Just text", "<body>Just text", "<html><body>Just text</body></html>"])
def test_text_outside_elements(html):
    assert main_text.main_texts([html], MODEL) == ["Just text"]


def test_messages_give_exact_marginals():
    """Against the sum over all states of a small tree."""
    tree = main_text.parse("<div class=post><p>a</p><ul><li><a>b</a></li></ul></div><div class=ad>c</div>")
    n = len(tree.parents)
    chance, total = np.zeros(n), 0.0
    for states in itertools.product(range(3), repeat=n - 1):
        states = (main_text.FRAME, *states)
        log = sum(MODEL.within[states[tree.parents[k]], states[k]] for k in range(1, n))
        log += sum(MODEL.shown[sign][states[k]] for k in range(1, n) for sign in tree.signs[k] if sign in MODEL.shown)
        total += np.exp(log)
        chance += np.exp(log) * (np.array(states) == main_text.MAIN)
    assert np.allclose(MODEL.main_chances([tree]), chance / total)


def test_page_table(spark, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    rows = main_text.page_texts(spark, sf_dir).collect()
    assert len(rows) == len(html)
    for row in rows:
        article = re.search("<article>(.*)</article>", html[row.page_id], re.S)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>|<br>", " ", article))
        lines = [" ".join(unescape(block).split()) for block in blocks]
        assert row.text == "\n".join(line for line in lines if line)
        assert row.n_chars == len(row.text)


def test_long_and_deep_pages(spark):
    deep = "<div>" * 3000 + "x" + "</div>" * 10
    long = "<article>" + "<p>word word</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, deep, "x"), (2, long, "x"), (2, long, None)], "page_id long, html string, text string")
    rows = main_text.extract_main_text(pages).collect()
    assert sorted(len(row.text) for row in rows)[1:] == [20_000 * 10 - 1] * 2
    assert main_text.extract_main_text(pages.limit(0)).collect() == []
