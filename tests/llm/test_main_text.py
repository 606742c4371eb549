"""Main text of small pages made up for these tests."""

from __future__ import annotations

import random

import pytest

from orchard.llm import main_text

PAGE = "<html><body><nav><ul><li><a href='/'>Home and more</a></li></ul></nav>{}<footer>all rights of this page</footer></body></html>"
WORDS = "This paragraph has a good number of plain words in it, as articles do."


@pytest.fixture(scope="module")
def scores(spark):
    """Learned from pages that have hardly any links, lists or tables in their articles."""
    pages = [(i, "u", PAGE.format(f"<div class='ad'>buy more of it</div><article><h1>Head</h1><p>{WORDS}</p><p>{WORDS}</p></article>")) for i in range(30)]
    return main_text.learn_scores(spark.createDataFrame(pages, "page_id long, url string, html string"))


@pytest.mark.parametrize("holder", ["article", "main", "div"])
@pytest.mark.parametrize(
    ("end", "want"),
    [
        ("<p>For the details see <a href='x'>the full report of the year</a></p>", "For the details see the full report of the year"),
        ("<p><a href='x'>the full report of the year</a></p>", "the full report of the year"),
        ("<ul><li>one</li><li>two <b>items</b></li></ul>", "one\ntwo items"),
        ("<table><tr><td>cell</td><td><a href='y'>linked</a></td></tr></table>", "cell\nlinked"),
        ("<p class='notice-period'>Three months.</p><p id=ad-hoc-methods>They work.</p>", "Three months.\nThey work."),
        ("<div class='share buttons'>tell your friends</div><section id='comments'><article>First!</article></section>", ""),
        ("<x-new>Elements of one's own</x-new>", "Elements of one's own"),
    ],
)
def test_nothing_of_the_article_is_lost(scores, holder, end, want):
    if holder == "div" and not want:
        pytest.skip("an element with asides is not taken whole")
    page = PAGE.format(f"<{holder}><h1>Title</h1><p>{WORDS}</p>{end}</{holder}>")
    assert main_text.main_text(page, scores) == "\n".join(x for x in ("Title", WORDS, want) if x)


def test_blocks_are_whole_without_any_element(scores):
    assert main_text.main_text(f"<p>{WORDS} See <a>this</a><p>{WORDS} <i>And</i> <a>that</a>", scores) == f"{WORDS} See this\n{WORDS} And that"


def test_an_article_of_links_only_is_found(scores):
    assert main_text.main_text(PAGE.format("<article><a href=x>one</a> <a href=y>two</a></article>"), scores) == "one two"


def test_best_run_beats_every_other():
    rng = random.Random(5)
    for _ in range(300):
        values = [rng.choice([-3, -1, -0.5, 0, 0.5, 1, 2]) for _ in range(rng.randint(0, 12))]
        begin, end = main_text.best_run(values)
        every = [sum(values[i:j]) for i in range(len(values) + 1) for j in range(i, len(values) + 1)]
        assert sum(values[begin:end]) == max(every)
