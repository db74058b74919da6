"""Articles come out whole and nothing else does."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tableworks.llm import html_text

PAGE = """<!doctype html><html><head><title>T &amp; U</title><style>p{a:">"}</style><script>if (a<b) document.write("<p>no</p>")</script></head>
<body><div class="cookie-notice">We use cookies. <a href=#>Accept</a></div><header><p>The Site</p></header><nav><ul><li><a href=/>Home</a><li><a href=/x>About</a></ul></nav>
<article><h1>A  title</h1><p title="a > b">One&nbsp;<b>bold</b>
 line &lt;here&gt;.<br>Same block.<p>Two &#233;.<div class="ad">Buy this now</div><!-- <p>no</p> --><p>Three.</article>
<section class="comments"><p>First comment!</p><p>Second one.</p></section><form class="newsletter"><p>Subscribe</p><input name=q></form><footer>&copy; site</footer></body></html>"""
WANTED = "A title\nOne bold line <here>. Same block.\nTwo é.\nThree."


def test_page_with_everything_around_the_article(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "x"), (None, "v", "", "x"), (3, "w", "<nav>Home</nav><script>x", "x")]
    rows.append((4, "l", "<html><body><article>" + "<p>Some words here.</p>" * 30_000 + "</article></body></html>", "x"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract_articles(pages).collect()
    texts = {(r.page_id, r.url): r.text for r in got}
    assert len(got) == 6 and all(r.n_chars == len(r.text) for r in got)
    assert texts[1, "u"] == WANTED and texts[2, None] == texts[None, "v"] == texts[3, "w"] == ""
    assert texts[4, "l"] == "\n".join(["Some words here."] * 30_000)
    assert html_text.extract_articles(pages.where("false")).count() == 0


def test_unseen_layouts():
    rng, model = random.Random(5), html_text.trained_labeller()
    pages = [html_text.training_page(rng) for _ in range(150)]
    found = model.label([html_text.vectors(html_text.blocks(p)) for p, _ in pages])
    assert np.mean([a == b for f, (_, w) in zip(found, pages, strict=True) for a, b in zip(f.tolist(), w, strict=True)]) > 0.99


@pytest.mark.parametrize(
    "start", ["<div>", '<div class="c-wrap">', '<div class="rich">', '<div class="blog">', '<div class="field-items">', '<div id="qx7-body" class="u-pad">', "<section>"]
)
def test_articles_in_tags_with_names_never_seen(sf001, start):
    """Articles stay whole and alone when their tag and class say nothing about them."""
    pages = [p for p in pq.read_table(f"{sf001}/pages.parquet", columns=["html"])["html"].to_pylist() if p and "<article" in p]
    inside = lambda b: "article" in b.path and not {"ad", "comments"} & set(b.path)
    wanted = ["\n".join(b.text for b in html_text.blocks(p) if inside(b)) for p in pages]
    changed = [re.sub("<article[^>]*>", start, p).replace("</article>", f"</{re.match('<([a-z]+)', start)[1]}>") for p in pages]
    got = html_text.extract(changed, html_text.trained_labeller())
    assert np.mean([a == b for a, b in zip(got, wanted, strict=True)]) >= 0.97


def test_text_after_a_self_closed_icon_stays():
    page = """<p>One <svg class="i" aria-label="a > b"/>two.<p>Three.<svg viewBox='0 0 1 1'><path d="M0"/><text>no</text></svg><p>Four.<SVG />Five."""
    assert [b.text for b in html_text.blocks(page)] == ["One two.", "Three.", "Four.Five."]


def test_broken_markup_ends():
    for text in ("<" * 50_000, '<a b="' * 20_000, "<!--" * 20_000, "<p " + "x='" * 20_001, "</p>" * 9, "<div>" * 20_000 + "deep"):
        html_text.blocks(text)
