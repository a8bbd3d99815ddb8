"""Wrappers of web pages and the texts read with them; all pages are made up for the test."""

from __future__ import annotations

import random

import pytest

from foliokit.llm import page_wrappers


def texts(spark, pages: list[str], host: str = "a.example") -> list[str]:
    rows = [(i, f"https://{host}/{i}", html) for i, html in enumerate(pages)]
    found = page_wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def wrapper(pages: list[str]) -> list[page_wrappers.Place]:
    """Places of all pages, aligned in random order."""
    held = {}
    for html in random.Random(len(pages)).sample(pages, len(pages)):
        for key, place in page_wrappers._places(page_wrappers.blocks(html)).items():
            held[key] = page_wrappers._aligned(held.get(key), place)
    return sorted(held.values())


@pytest.mark.parametrize("n", [1, 12])
def test_articles_without_any_marks_are_found(spark, n):
    rng = random.Random(n)
    words = lambda k: " ".join(rng.choice(["red", "green", "blue", "grey"]) for _ in range(k))
    parts = [[words(3), *(words(rng.randint(1, 40)) for _ in range(rng.randint(0, 6)))] for _ in range(n)]
    pages = [f"<body><ul><li><a href=/a>{words(2)}</a><li><a href=/b>{words(1)}</a></ul><div>Buy {words(6)}</div>"
             f"<div id=post-{i}><h1>{x[0]}</h1>{''.join(f'<p>{y}</p>' for y in x[1:])}</div><footer>{words(9)}</footer>"
             for i, x in enumerate(parts)]
    assert texts(spark, pages) == ["\n\n".join(x) for x in parts]


def test_blocks_that_recur_together_form_one_group():
    entry = "<dt>word<dd>meaning"
    pages = [f"<h1>{i}</h1><dl>{entry * (i + 1)}</dl>{'<pre>end</pre>' * (i % 2)}" for i in range(4)]
    assert page_wrappers.pattern(wrapper(pages)) == "/h1 (/dl/dt /dl/dd)+ /pre?"
    pages.append("<h1>none</h1>")
    assert page_wrappers.pattern(wrapper(pages)) == "/h1 (/dl/dt? /dl/dd?)* /pre?"


def test_groups_of_links_are_no_text_of_an_article(spark):
    pages = [f"<h1>Title {i}</h1><p>Text {i} <a href=/x>here</a></p><table><tr><td><a href=/{i}>Another page {i}</a><td>new</table>"
             for i in range(3)]
    assert texts(spark, pages) == [f"Title {i}\n\nText {i} here" for i in range(3)]


def test_names_inside_an_article(spark):
    page = ("<article><header><h1>Towns</h1></header><section class=social-history><p>Markets</p></section><div class=ad-box>Buy</div>"
            "<ol id=comments><li>Nice</ol><footer>Me</footer></article>")
    assert texts(spark, [page]) == ["Towns\n\nMarkets"]


def test_copies_of_one_page_keep_their_text(spark):
    assert texts(spark, ["<div><h1>Same</h1><p>text</p></div>"] * 8) == ["Same\n\ntext"] * 8


def test_a_wrapper_does_not_grow_with_its_pages():
    page = lambda i: f"<div id=post-{i} class='p{i} post'><h1>{i}</h1>" + "".join(
        f"<{x} class=n{i}-{k}>{i}</{x}>" for k, x in enumerate(random.Random(i).choices(["p", "h2", "pre"], k=20)))
    sizes = [len(wrapper([page(i) for i in range(n)])) for n in (100, 1000)]
    assert sizes[0] == sizes[1] <= 14


def test_pages_nested_thousands_deep():
    found = page_wrappers.blocks("<div>" * 20_000 + "<p>in" + "</div>" * 20_000 + "out")
    assert [x.text for x in found] == ["in", "out"] and len(found[0].path) < 1000
