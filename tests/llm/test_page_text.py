"""Main text of web pages, on pages made up for the tests."""

from __future__ import annotations

import time

from pryframe.llm import page_text

LONG = "Some sentences of an article that runs on for a while. " * 6
SHORT = "A short remark."


def _page(body: str, tag: str = "article") -> str:
    menu = "<nav><ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(9)) + "</ul></nav>"
    return f"<html><head><title>T</title></head><body>{menu}<{tag}>{body}</{tag}><footer>Imprint</footer></body></html>"


def test_named_parts_of_an_article_stay():
    body = (
        f'<h1>Title</h1><p>{LONG}</p><section id="related-work"><h2>Related work</h2><p>{LONG}</p></section>'
        '<p class="share price">The share price rose by five percent.</p>'
        '<div class="share"><a href="/x">Post</a> <a href="/y">Mail</a></div>'
        f'<div class="related"><a href="/z">{LONG}</a></div><div class="comments"><p>{LONG}</p></div>'
    )
    text = LONG.strip()
    assert page_text.main_text(_page(body)) == "\n".join(["Title", text, "Related work", text, "The share price rose by five percent."])


def test_density_alone_finds_the_article():
    body = f"<h1>Title</h1><p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p><p>{SHORT}</p>"
    found = page_text.main_text(_page(body, "div"))
    assert found == page_text.main_text(_page(body)) == "\n".join(["Title", LONG.strip(), SHORT, LONG.strip(), SHORT])


def test_open_tags_cost_no_more_with_their_number():
    pages = ["<i>" * 60_000 + "x", "<div>" + "<i>" * 30_000 + "<h1>a</h1>" * 30_000, "<i>" * 60_000 + "</b>" * 60_000]
    start = time.process_time()
    assert page_text.main_text(pages[0]) == "x"
    page_text.main_text(pages[1])
    page_text.main_text(pages[2])
    assert time.process_time() - start < 20  # minutes if each tag looked through all open ones


def test_tables_of_pages(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, _page(f"<p>{LONG}</p>"), "c"), (3, _page(f"<p>{LONG}</p>"), "c"), (None, "<p>x &amp; y</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string").repartition(2)
    out = page_text.extract_main_text(pages).collect()
    assert sorted((str(r["page_id"]), r["text"]) for r in out) == [("1", ""), ("2", ""), ("3", LONG.strip()), ("3", LONG.strip()), ("None", "x & y")]
    assert page_text.extract_main_text(pages.limit(0)).count() == 0
