"""Main text of web pages, from flat text blocks that a decision tree judges by themselves and their neighbours.

A page is cut into blocks at every element that starts a new line.  A block is described by its words, by the
share of them inside links (link density), by the same figures of the blocks before and after it, and by whether
its elements or their names mark it as article text or as something beside it.  The tree is grown from the blocks
of ``SAMPLE``, a few short pages whose blocks are labelled by hand.

Cases: a null or empty page has no text.  Missing end tags, unclosed comments and a page cut off within a tag are
read as far as they make sense.  Repeated rows and rows without ``page_id`` each give a row; other columns are
ignored.  Nothing is cut off, however long the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never page text.
HIDDEN = "script style noscript template title textarea select button iframe object svg math canvas audio video datalist noframes"
# Elements that stay within a line, and elements without content.
INLINE = ("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label map mark meter nobr output picture "
          "progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr area base br col embed input "
          "link meta param track")
# A new one of these ends the one before it, if that is still open.
ENDS_ITSELF = "p li dt dd tr td th option h1 h2 h3 h4 h5 h6"
# Elements beside the article, and words in names (class, id, role) that mark such parts.
BESIDE = "nav footer aside form menu dialog"
BESIDE_NAMES = ("ad ads adv advert adverts advertisement advertising banner promo promotion sponsor sponsored cookie cookies consent "
                "gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login search "
                "menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar sidebar rail related recommended "
                "recommendations share sharing social widget copyright legal disclaimer footer masthead contentinfo complementary")
REPLY_NAMES = "comment comments reply replies respond disqus discussion"
ARTICLE = "article main"
ARTICLE_NAMES = "article content entry main post story"

_HIDDEN, _INLINE, _ENDS_ITSELF, _BESIDE, _ARTICLE = (frozenset(x.split()) for x in (HIDDEN, INLINE, ENDS_ITSELF, BESIDE, ARTICLE))
_BESIDE_NAMES, _REPLY_NAMES, _ARTICLE_NAMES = (frozenset(x.split()) for x in (BESIDE_NAMES, REPLY_NAMES, ARTICLE_NAMES))
_MARKUP = re.compile(r"""<!--(?:>|->|.*?(?:-->|--!>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Names such as no-sidebar and has-cookies say something about a page, not about the element itself.
_ABOUT_PAGE = frozenset(("no", "has", "with", "without"))


@dataclass
class Block:
    start: int
    in_article: bool
    beside: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _marks(tag: str, attributes: str, around: tuple[str, bool, int]) -> tuple[str, bool, int]:
    """An element's name, whether it is in an article, and whether it is beside it (2: for good, 1: until an article begins)."""
    _, in_article, beside = around
    names: set[str] = set()
    for name in " ".join("".join(found) for found in _NAMES.findall(attributes)).split():
        words = {w.lower() for w in _NAME_WORD.findall(name)}
        names |= words if not words & _ABOUT_PAGE else set()
    if tag in _ARTICLE:
        in_article, beside = True, 2 if beside == 2 or names & _REPLY_NAMES else 0
    elif tag in _BESIDE or names & _REPLY_NAMES or _NOT_SHOWN.search(attributes):
        beside = 2
    elif tag not in ("html", "body"):
        if names & _BESIDE_NAMES or ((tag == "header" or "header" in names) and not in_article):
            beside = max(beside, 1)
        in_article = in_article or bool(names & _ARTICLE_NAMES)
    return tag, in_article, beside


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, empty ones left out."""
    open_elements = [("", False, 0)]
    blocks = [Block(0, False, False)]
    at = links = 0

    def add(start: int, end: int) -> None:
        text = html.unescape(page[start:end])
        blocks[-1].parts.append(text)
        if links:
            blocks[-1].linked += len(text.split())

    while found := _MARKUP.search(page, at):
        add(at, found.start())
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        closing = bool(found[1])
        if tag in _HIDDEN:
            if not closing and not (tag in ("svg", "math") and found[3].endswith("/")):
                end = re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE).search(page, at)
                at = end.end()
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                blocks[-1].parts.append(" ")
            continue
        links = 0
        if closing:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == tag), None)
            if depth:
                del open_elements[depth:]
        else:
            if open_elements[-1][0] == "p" or (tag in _ENDS_ITSELF and open_elements[-1][0] == tag):
                open_elements.pop()
            open_elements.append(_marks(tag, found[3], open_elements[-1]))
        _, in_article, beside = open_elements[-1]
        blocks.append(Block(found.start(), in_article, beside > 0))
    add(at, len(page))
    return [b for b in blocks if b.text]


def features(blocks: list[Block]) -> np.ndarray:
    """Per block: words and link density of itself, of its neighbours and of the shorter neighbour, and both marks."""
    words = np.array([len(b.text.split()) for b in blocks], float)
    density = np.array([b.linked for b in blocks]) / np.maximum(words, 1)
    own = np.stack([words, density])
    before, after = (np.pad(own, ((0, 0), pad))[:, cut] for pad, cut in (((1, 0), slice(-1)), ((0, 1), slice(1, None))))
    shorter = np.where(before[0] < after[0], before, after)
    return np.concatenate([own, shorter, before, after, [[b.in_article for b in blocks], [b.beside for b in blocks]]]).T


# Made-up pages whose blocks are labelled by hand: + stands before main text, - before anything else.
SAMPLE = [
    """-<div class="cookie-notice">This site uses cookies to remember you. <a href=x>Read more</a></div>
-<header><div>The Daily Example</div></header>
-<nav><ul><li><a href=x>Home</a></li>
-<li><a href=x>World news</a></li>
-<li><a href=x>Sports</a></li></ul></nav>
+<article><h1>Bridge opens after two years</h1>
+<p>By A. Writer</p>
+<p>The bridge over the river opened on Monday, two years after work began, and the first buses crossed it at noon.</p>
+<p>It rained.</p>
-<div class="ad">Buy new shoes today.</div>
+<p>The mayor said that she hoped for <a href=x>less traffic</a> in the old town, where noise has been a problem.</p>
+<ul><li>Length: 200 metres</li>
+<li>Lanes: two</li></ul>
-<aside>Sign up for our letter and get one long story every week, free of charge, and never any unwanted post.</aside>
-<section class="comments"><p>I have waited for this bridge for years, and I think it was worth it in the end.</p>
-<p>Me too!</p></section></article>
-<footer>Copyright The Daily Example</footer>""",
    """-<div><a href=x>Start</a></div>
-<div><a href=x>About us</a> <a href=x>Contact</a></div>
-<div>Welcome, guest</div>
-<div><a href=x>Older entries</a></div>
+<div>How to keep bees on a small balcony, and why you may want to think twice before you start with it at all.</div>
+<div>Think first.</div>
+<div>Bees need water, flowers within a short flight, and a place that is out of the wind for most of the day and year.</div>
+<div>A hive should face the morning sun, and nobody should have to walk through the path along which they fly off.</div>
-<div><a href=x>More about bees</a></div>
-<div><a href=x>More about balconies and other small places in town</a></div>
-<div>All rights reserved</div>""",
    """-<div id="top"><a href=x>Sign in</a></div>
+<div class="post-content"><h2><a href=x>A walk in the hills</a></h2>
+<p>We left before sunrise and met nobody until we had reached the hut, where the door stood open.</p>
+<p>Then fog came.</p>
+<p>Nobody spoke on the way down, and we were glad to see the lights of the village again.</p></div>
-<div class="related"><p>Ten more walks that you will like if you liked this one, with maps for every one of them.</p></div>
-<form><p>Tell us what you think about this page</p></form>
-<div>Made with care in the hills</div>""",
    """+<main><p>Short note.</p></main>
-<div class="sidebar"><p>Our shop has new books about the sea, the coast and the people who live there.</p></div>
-<div>Imprint</div>
-<div><a href=x>Privacy</a></div>""",
    """-<nav>You are here: the library of short and useful texts about the many things that people keep asking us about.</nav>
+<p>Bread rises because yeast eats sugar and gives off gas, which the dough holds in small bubbles until it is baked.</p>
+<p>Warmth helps.</p>
+<p>A cold dough needs a whole night to rise, but many bakers say that the bread tastes far better for all the waiting.</p>
-<footer>This library is kept by volunteers who answer letters on the first Monday of each month, if there are any.</footer>""",
    """-<div>Notes of a sailor</div>
-<div><a href=x>All notes</a></div>
+<div>The wind had turned in the night, and we had to wait another two days in the harbour with all the other boats.</div>
+<div>We slept.</div>
+<div>On the third day the sea was flat as a plate, and we left so late that the others were already out of sight.</div>
-<div>Written on board</div>
-<div>Page 3 of 9</div>""",
]


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the sample's blocks."""
    rows, labels = [], []
    for page in SAMPLE:
        lines = page.split("\n")
        starts = np.cumsum([0] + [len(line) for line in lines])
        blocks = blocks_of("\n".join(line[1:] for line in lines))
        rows.append(features(blocks))
        labels += [lines[np.searchsorted(starts, b.start, side="right") - 1][0] == "+" for b in blocks]
    return np.concatenate(rows), np.array(labels)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 7):
    """A decision tree by Gini impurity: a share of main text, or (feature, threshold, tree below, tree above)."""
    best = None
    if depth and 0 < labels.sum() < len(labels):
        impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
        cuts = ((f, (a + b) / 2) for f in range(rows.shape[1]) for v in [np.unique(rows[:, f])] for a, b in zip(v, v[1:]))
        best = min(((impurity(labels[rows[:, f] <= t]) + impurity(labels[rows[:, f] > t]), f, t) for f, t in cuts), default=None)
    if best is None:
        return float(labels.mean())
    _, f, t = best
    low = rows[:, f] <= t
    return f, t, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def is_main(tree, rows: np.ndarray) -> np.ndarray:
    """Which blocks the tree takes for main text."""
    if isinstance(tree, float):
        return np.full(len(rows), tree >= 0.5)
    f, t, low, high = tree
    return np.where(rows[:, f] <= t, is_main(low, rows), is_main(high, rows))


def main_text(page: str | None, tree) -> str:
    """The main text of a page: its blocks joined by single spaces."""
    blocks = blocks_of(page or "")
    return " ".join(b.text for b, keep in zip(blocks, is_main(tree, features(blocks))) if keep) if blocks else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    tree = grow_tree(*labelled_blocks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([main_text(page.as_py(), tree) for page in part["html"]], pa.string())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], texts], ["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    return columns.mapInArrow(run, "page_id long, url string, text string")
