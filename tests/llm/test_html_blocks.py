"""Main text of made-up pages, whose layouts differ from the ones that the tree has learnt from."""

import pytest
from pyspark.sql import functions as F

from cinestar.llm.html_blocks import extract_main_text, grow_tree, is_main, labelled_blocks, main_text

TREE = grow_tree(*labelled_blocks())
NEWS = """<!DOCTYPE html><html class="no-js has-sidebar"><head><title>T</title><style>p > a{}</style><script>if (a<b) x="</p>";</script></head>
<body class="with-ads"><header class="site-header"><p>Site name</p></header><div role="navigation"><a href="/">Home</a></div>
<div class="cookieBanner">We use cookies.</div><div id="page" class="no-sidebar"><article class="post"><header><h1>A &amp; B</h1></header>
<p>First&nbsp;line<br>goes <b>o</b>n &lt;here&gt;.<p>Of.<script>track()</script></p><form><label>Mail</label><input></form>
<div class=advert>Buy.</div><blockquote>Said &#8220;so&#8221;</blockquote><ul><li>one<li>two</ul>
<div style="display: none">unseen</div><!-- <p>gone</p> --><section id="comments"><article class="comment"><p>I agree.</p></article></section>
<footer>Filed under x</footer></article></div><div class="sidebar"><p>Also new</p></div><footer>&copy; me</footer></body></html>"""
LONG = "This sentence is one of several in a long text that stands in no marked element and still has to be found whole."
CASES = {
    "news": (NEWS, "A & B First line goes on <here>. Of. Said “so” one two"),
    "plain": (f"<div><a href=x>Home</a></div><div>{LONG}</div><div>Short.</div><div>{LONG}</div><div><a href=x>Next page</a></div>",
              f"{LONG} Short. {LONG}"),
    "cut off in a tag": ("<article><p>Some text.</p><p>More <a href=\"x", "Some text. More"),
    "open quote": ("<article><p title='it>Some text.</p></article>", "Some text."),
    "open comment": ("<article><p>Some text.</p><!-- and more", "Some text."),
    "loose signs": ("<article>1 < 2 & 3 > 2 &am</article>", "1 < 2 & 3 > 2 &am"),
    "end tags alone": ("</div></p><article>x</div></article></article>", "x"),
    "only a menu": ("<nav><a href=x>Home</a></nav>", ""),
    "null": (None, ""), "empty": ("", ""), "blank": (" \n ", ""),
}


@pytest.mark.parametrize("case", CASES)
def test_main_text(case):
    page, expected = CASES[case]
    assert main_text(page, TREE) == expected


def test_tree_fits_its_sample():
    rows, labels = labelled_blocks()
    assert (is_main(TREE, rows) == labels).all() and 0 < labels.sum() < len(labels)


def test_long_pages_and_repeated_rows(spark):
    long_page = "<article>" + "<p>word</p>" * 50_000 + "<div>" * 2_000 + "end"
    rows = [(1, "u", long_page, "x"), (2, None, None, "x"), (2, None, None, "x"), (None, "v", "<article>a</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages).select("page_id", "url", F.length("text").alias("n")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "u", 50_000 * 5 + 3), (2, None, 0), (2, None, 0), (None, "v", 1)]
    assert extract_main_text(pages.limit(0)).collect() == []
