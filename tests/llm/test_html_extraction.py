import random

import numpy as np
import pytest

from fleetscope.llm.boosted_trees import BoostedTrees
from fleetscope.llm.html_extraction import MainTextModel, compose_layout, decode, extract_main_text, fit_main_text
from fleetscope.llm.page_tree import PageTree

SENTENCES = [f"Sentence number {i} of the story, with a clause and{' more words' * (i % 7)}." for i in range(60)]


@pytest.fixture(scope="module")
def model():
    return MainTextModel(SENTENCES)


def test_most_unseen_layouts_are_extracted_exactly(model):
    rng, right = random.Random(12345), 0
    for _ in range(200):
        page = compose_layout(SENTENCES, rng)
        tree = PageTree(page, "data-main")
        right += model.extract([page])[0] == "\n".join(b for b, m in zip(tree.blocks(), tree.marked) if m and b)
    assert right >= 170


def test_page_with_broken_markup(model):
    page = f"""<html><head><title>t</title><script>var p = "</p><p>no</p>";</script></head><body>
      <nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><!-- <p>note</p> -->
      <div class="ad">Buy this now.</div><article><h1>A &amp; B</h1><p><b>{SENTENCES[3]}<br>
      next&nbsp;  line &lt;3<p>{SENTENCES[5]}</p></article><footer>&copy; somebody, 2020.</footer>"""
    assert model.extract([page]) == [f"A & B\n{SENTENCES[3]} next line <3\n{SENTENCES[5]}"]


def test_head_ends_without_its_end_tag():
    head = "<head><meta charset=utf-8><title>T</title><noscript><img src=x><p>no</p></noscript><style>p {}</style>"
    for rest in ("<article><p>Some text.</article>", "Some text.", "</head><p>Some text.", "<body><p>Some text."):
        assert [b for b in PageTree(head + rest).blocks() if b] == ["Some text."]


def test_decoding_finds_the_best_choice_without_contradictions():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 9)
        parent = [-1] + [rng.randrange(i) for i in range(1, n)]
        margin = [rng.uniform(-3, 3) for _ in range(n)]
        choices = ([bool(c >> i & 1) for i in range(n)] for c in range(1, 1 << n, 2))
        allowed = [c for c in choices if all(not c[i] or c[parent[i]] for i in range(1, n))]
        assert decode(parent, margin) == max(allowed, key=lambda c: sum(m for m, k in zip(margin, c) if k))


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(1).random((2000, 6)) > 0.5
    y = (x[:, 1] ^ (x[:, 4] & x[:, 2])).astype(float)
    assert ((BoostedTrees().fit(x, y).margin(x) > 0) == y).mean() > 0.99


def test_odd_pages(spark):
    # Invented pages: null, empty, plain text, deep nesting, a very long page and repeated rows.
    deep = "<div>" * 3000 + "text"
    rows = [(1, None, 1), (2, "", 1), (3, "plain text", 1), (4, deep, 1), (5, "<article>" + "<p>Some text, here.</p>" * 20_000, 1),
            (6, "<p>x &unknown; <", 1), (6, "<p>x &unknown; <", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text int")
    found = extract_main_text(pages, fit_main_text(pages)).collect()
    texts = {r.page_id: r.main_text for r in found}
    assert len(found) == len(rows) and texts[1] == texts[2] == "" and texts[3] == "plain text"
    assert texts[5].count("\n") == 19_999
    assert extract_main_text(pages.limit(0), fit_main_text(pages.limit(0))).count() == 0
