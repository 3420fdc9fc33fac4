"""Markdown block, table, inline and image extraction, including the edge cases."""

from __future__ import annotations

from pryframe.operators import documents

REPORT = "\n".join([
    "# Title",
    "## Sub",
    "\t**Bold line**\r",
    "",
    "#### Deep heading",
    "### 3. Section",
    "- item one",
    "* item two",
    "• dot item",
    "12.  numbered",
    "| h1 | h2 |",
    "|:---|---:|",
    "| a | b |",
    "| ragged |",
    "---",
    "***",
    "![Alt text](figures/a.png) trailing",
    "![](missing.png)",
    "# Late title",
    "## Later section",
    "Some **bold** and *it* and `code` and [link](http://x) text.",
    "| last | table |",
])


def test_blocks(spark):
    docs = spark.createDataFrame([(1, REPORT)], "doc_id bigint, text string")
    got = {r["line_no"]: (r["kind"], r["level"], r["content"]) for r in documents.blocks(docs).collect()}
    assert got[1] == ("title", 1, "Title")
    assert got[2] == ("subtitle", 2, "Sub")
    assert got[3] == ("bold", None, "Bold line")
    assert 4 not in got
    assert got[5] == ("heading", 4, "Deep heading")
    assert got[6] == ("h3", 3, "3. Section")
    assert got[7] == ("bullet", None, "item one") and got[8] == ("bullet", None, "item two")
    assert got[9] == ("paragraph", None, "• dot item")
    assert got[10] == ("numbered", None, "numbered")
    assert got[15][0] == "rule" and got[16][0] == "rule"
    assert got[17][0] == "image"
    assert got[19] == ("heading", 1, "Late title")
    assert got[20] == ("h2", 2, "Later section")


def test_tables_close_at_the_end_and_skip_separators(spark):
    docs = spark.createDataFrame([(1, REPORT)], "doc_id bigint, text string")
    cells = sorted(tuple(r) for r in documents.table_cells(docs).collect())
    assert (1, 1, 0, 1, "h1") in cells and (1, 1, 1, 2, "b") in cells
    assert (1, 1, 2, 1, "ragged") in cells
    assert not any(c[1] == 1 and c[2] == 3 for c in cells)
    assert (1, 2, 0, 2, "table") in cells


def test_inline_rewrites(spark):
    docs = spark.createDataFrame([(1, REPORT)], "doc_id bigint, text string")
    html = {r["line_no"]: r["html"] for r in documents.inline_text(docs).collect()}
    assert html[21] == "Some <b>bold</b> and <i>it</i> and <b>code</b> and link text."


def test_images_and_existence(spark):
    docs = spark.createDataFrame([(1, REPORT)], "doc_id bigint, text string")
    assets = spark.createDataFrame([("figures/a.png", 10)], "asset_path string, size_bytes bigint")
    got = sorted(tuple(r) for r in documents.images(docs, assets).collect())
    assert got == [(1, 17, "Alt text", "figures/a.png", True), (1, 18, "", "missing.png", False)]


def test_documents_are_rendered_whole(spark):
    text = """# Team *report*
####### Deep
Plain **bold** and [a link](x)
- first
2. second
| a | b |
|---|---|
| 1 | |
|

| alone |
---
**All bold**
![chart](a.png)
![gone](b.png)
!not an image
|
| late |"""
    docs = spark.createDataFrame([(1, text), (2, " \n\t"), (3, None), (4, "\n".join(f"line {i}" for i in range(3000)))], "doc_id long, text string").repartition(3)
    assets = spark.createDataFrame([("a.png",), ("a.png",)], "asset_path string")
    got = {r["doc_id"]: (r["html"], r["missing_images"]) for r in documents.render_html(docs, assets).collect()}
    assert got.keys() == {1, 4}
    assert got[1] == ("\n".join([
        "<h1>Team *report*</h1>",
        "<h6>Deep</h6>",
        "<p>Plain <b>bold</b> and a link</p>",
        "<p>• first</p>",
        "<p>second</p>",
        "<table><tr><th>a</th><th>b</th></tr><tr><td>1</td><td></td></tr></table>",
        "<table><tr><th>alone</th></tr></table>",
        "<hr>",
        "<p><b>All bold</b></p>",
        '<img src="a.png" alt="chart">',
        "<p>!not an image</p>",
        "<table><tr><td>late</td></tr></table>",
    ]), 1)
    assert got[4][0] == "\n".join(f"<p>line {i}</p>" for i in range(3000))
