"""Main text of web pages, chosen by boosted trees over the page's blocks.

Every block element and run of text gets the odds that it holds main text,
from its subtree's text density, links and punctuation, its depth, its
siblings and the words in its own and its ancestors' attributes.  Decoding
then picks the most likely choice for the whole tree in which no dropped
element has a kept descendant.

The trees are fitted on layouts composed from paragraphs of a bounded sample
of the given pages (``SAMPLE_PAGES``).  A layout sets an article among menus,
notices, adverts, forms, comments and the like, in varied markup, so the right
answer is known for each node.

Defined cases: a null or empty page has no text; a page without tags is one
block; unclosed and misplaced tags are closed where the next block needs it;
repeated rows are extracted alike; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import html as entities
import random
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import boosted_trees, page_tree
from fleetscope.llm.boosted_trees import BoostedTrees
from fleetscope.llm.page_tree import PageTree
from fleetscope.llm.sampling import sample_by_id
from fleetscope.session import ship_by_value
from fleetscope.sources.tables import read_table

SAMPLE_PAGES = 200
LAYOUTS = 600
#: Usual names of page parts, as element or as class and id words.
ARTICLE = ["article", "main", "content", "post", "entry content", "story body", "article body", "page text"]
MENU = ["nav", "nav", "menu", "navbar", "breadcrumb", "site navigation", "tabs", "toc links"]
HEADER = ["header", "header", "masthead", "site header", "top bar", "banner"]
FOOTER = ["footer", "footer", "footer", "site footer", "copyright", "bottom legal"]
SIDEBAR = ["aside", "aside", "sidebar", "related posts", "widget", "recommended", "popular"]
NOTICE = ["cookie notice", "consent banner", "alert", "newsletter popup", "notice", "paywall message"]
ADVERT = ["ad", "ad", "ads", "advert", "sponsored", "promo", "ad slot", "advertisement"]
COMMENTS = ["comments", "comment list", "responses", "discussion", "disqus thread", "user comments"]
FORM = ["form", "form", "search form", "login form", "subscribe form", "signup"]
ELEMENTS = {"article", "main", "nav", "header", "footer", "aside", "form"}
_FALLBACK = ["One short line of text.", "Another line, which is somewhat longer than the first one and has a comma."]


def compose_layout(paragraphs: list[str], rng: random.Random) -> str:
    """A page with known main text: elements inside ``data-main="1"`` hold it, except where ``"0"``."""
    say = lambda: entities.escape(rng.choice(paragraphs))
    short = lambda: " ".join(say().split()[:rng.randint(1, 12)])
    links = lambda: "<ul>" + "".join(f'<li><a href="#">{" ".join(short().split()[:3])}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"

    def part(names, inner, mark=""):
        name = rng.choice(names)
        if name in ELEMENTS:
            return f"<{name}{mark}>{inner}</{name}>"
        key = rng.choice(["class", "class", "id"])
        element = rng.choice(["div", "div", "section"])
        return f'<{element} {key}="{name.replace(" ", rng.choice(["-", " ", "_"]))}"{mark}>{inner}</{element}>'

    def text(tag="p"):
        return f"<{tag}>{say() if rng.random() < 0.8 else short()}</{tag}>"

    off = ' data-main="0"'
    body = [f"<h1>{short()}</h1>"] if rng.random() < 0.8 else []
    body += [text() for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 15]))]
    if rng.random() < 0.2:
        body.append(f"<ul><li>{short()}</li><li>{say()}</li></ul><h2>{short()}</h2><blockquote>{say()}</blockquote>{text()}")
    if rng.random() < 0.25:
        body.insert(rng.randint(0, len(body)), part(rng.choice([ADVERT, SIDEBAR, NOTICE]), rng.choice([short, text, links])(), off))
    if rng.random() < 0.15:
        body = [rng.choice(["<div>", '<div class="text">']), *body, "</div>"]
    article = part(ARTICLE, "".join(body), ' data-main="1"')
    some = lambda chance, names, inner: [part(names, inner())] if rng.random() < chance else []
    before = some(0.4, HEADER, lambda: f"<h2>{short()}</h2>" + (links() if rng.random() < 0.5 else "")) + some(0.7, MENU, links)
    before += some(0.3, NOTICE, text) + some(0.5, ADVERT, lambda: rng.choice([say, short, text])())
    after = some(0.4, SIDEBAR, lambda: rng.choice([links, text])()) + some(0.2, ADVERT, say) + some(0.2, FORM, lambda: f"<p>{short()}</p><button>{short()}</button>")
    after += some(0.3, COMMENTS, lambda: "".join(f'<div class="comment">{text()}</div>' for _ in range(rng.randint(1, 6))))
    after += some(0.8, FOOTER, lambda: "&copy; " + rng.choice([say, short, links])())
    middle = "".join([*before, article, *after])
    return f"<html><body>{middle}</body></html>" if rng.random() < 0.7 else f'<html><body><div id="page">{middle}</div></body></html>'


class MainTextModel:
    """Boosted trees with the thresholds that turn a node's numbers into questions."""

    def __init__(self, paragraphs: list[str]):
        rng = random.Random(len(paragraphs))
        trees = [PageTree(compose_layout(paragraphs or _FALLBACK, rng), "data-main") for _ in range(LAYOUTS)]
        numbers, tokens = map(np.concatenate, zip(*(t.features(t.blocks()) for t in trees)))
        self.thresholds = np.quantile(numbers, np.linspace(0.05, 0.95, 12), axis=0)
        self.trees = BoostedTrees().fit(self.questions(numbers, tokens), np.concatenate([_holds_main(t) for t in trees]))

    def questions(self, numbers: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        above = [numbers > level for level in self.thresholds]
        return np.concatenate([*above, tokens], axis=1)

    def extract(self, pages: list[str]) -> list[str]:
        """Main text of every page, one line per block."""
        trees = [PageTree(page) for page in pages]
        blocks = [tree.blocks() for tree in trees]
        features = [tree.features(b) for tree, b in zip(trees, blocks)]
        margins = self.trees.margin(self.questions(*map(np.concatenate, zip(*features))))
        ends = np.cumsum([len(b) for b in blocks])
        return ["\n".join(b for b, kept in zip(own, decode(tree.parent, margin.tolist())) if kept and b)
                for tree, own, margin in zip(trees, blocks, np.split(margins, ends[:-1]))]


def _holds_main(tree: PageTree) -> np.ndarray:
    """Whether main text lies in a node or below it."""
    holds = [m and t == "#text" for m, t in zip(tree.marked, tree.tag)]
    for i in range(len(holds) - 1, 0, -1):
        holds[tree.parent[i]] |= holds[i]
    return np.array(holds, float)


def decode(parent: list[int], margin: list[float]) -> list[bool]:
    """Most likely choice of kept nodes in which every kept node's parent is kept.

    Compared with dropping all, keeping a node gains its log odds and the
    gains of those children whose subtrees gain by being kept.
    """
    gain = list(margin)
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = [True] * len(gain)  # the page itself; a page without main text loses all its children
    for i in range(1, len(gain)):
        kept[i] = kept[parent[i]] and gain[i] > 0
    return kept


def fit_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> MainTextModel:
    """Fit the trees on layouts made from the paragraphs of at most ``SAMPLE_PAGES`` pages."""
    pages = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).dropna()
    # The ids are chosen first, so that no page travels but those of the sample.
    chosen = sample_by_id(pages.select("id").distinct(), SAMPLE_PAGES)
    sample = pages.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "html").limit(SAMPLE_PAGES)
    blocks = [b for row in sample.collect() for b in PageTree(row.html).blocks() if b]
    return MainTextModel(sorted(set(blocks)))


def extract_main_text(pages: DataFrame, model: MainTextModel, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of every whole page in a column ``main_text``."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        found: list[str] = []
        for start in range(0, len(pages), 200):
            found += model.extract(pages.iloc[start:start + 200].fillna("").tolist())
        return pd.Series(found, dtype=object)

    # Otherwise Spark would extract once more for every further use of the text.
    return pages.withColumn("main_text", extract.asNondeterministic()(F.col(html_col)))


def run_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_main_text(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


for module in (boosted_trees, page_tree, sys.modules[__name__]):
    ship_by_value(module)
