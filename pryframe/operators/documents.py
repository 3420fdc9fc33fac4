"""Text extraction from Markdown documents held in a ``(doc_id, text)`` table.

Every document is split into lines with ``posexplode``; each line is classified
and cleaned by built-in string expressions, so long documents never pass through
Python.  Pipe tables are found with a window over each document's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pryframe.functions.text import strip_ws

# Title and subtitle are only recognised on the first lines of a document.
HEAD_LINES = 5


def lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_empty: bool = False) -> DataFrame:
    """``doc_id, line_no (1-based), line`` with each line stripped of surrounding white space."""
    out = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("pos", "raw"))
    out = out.select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), strip_ws(F.col("raw")).alias("line"))
    return out if keep_empty else out.where(F.col("line") != "")


def classify(line: Column, line_no: Column) -> Column:
    """Block kind, first match winning."""
    head = line_no <= HEAD_LINES
    rules = [
        (head & line.startswith("# "), "title"),
        (head & line.startswith("## "), "subtitle"),
        (line.startswith("## "), "h2"),
        (line.startswith("### "), "h3"),
        (line.startswith("- ") | line.startswith("* "), "bullet"),
        (line.rlike(r"^[0-9]+\."), "numbered"),
        (line.startswith("|"), "table_row"),
        (line.startswith("---") | line.startswith("***"), "rule"),
        (line.startswith("**") & line.endswith("**"), "bold"),
        (line.startswith("!["), "image"),
        (line.startswith("#"), "heading"),
    ]
    expr = F.lit("paragraph")
    for cond, kind in reversed(rules):
        expr = F.when(cond, F.lit(kind)).otherwise(expr)
    return expr


HEADING_KINDS = ["title", "subtitle", "h2", "h3", "heading"]


def blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, line_no, kind, level, content`` for every non-empty line."""
    ls = lines(docs, doc_id, text)
    kind = classify(F.col("line"), F.col("line_no"))
    ls = ls.withColumn("kind", kind)
    line = F.col("line")
    is_heading = F.col("kind").isin(*HEADING_KINDS)
    level = F.when(is_heading, F.length(F.regexp_extract(line, r"^#+", 0)))
    content = (
        F.when(is_heading, strip_ws(F.regexp_replace(line, r"^#+", "")))
        .when(F.col("kind") == "bullet", strip_ws(F.expr("substring(line, 3)")))
        .when(F.col("kind") == "numbered", F.regexp_replace(line, r"^[0-9]+\.\s*", ""))
        .when(F.col("kind") == "bold", strip_ws(F.regexp_replace(line, r"\*\*", "")))
        .otherwise(line)
    )
    return ls.select("doc_id", "line_no", "kind", level.cast("int").alias("level"), content.alias("content"))


def inline_html(c: Column) -> Column:
    """Bold, italic, code and link rewrites, applied in that order."""
    out = F.regexp_replace(c, r"\*\*([^*]*)\*\*", "<b>$1</b>")
    out = F.regexp_replace(out, r"\*([^*]*)\*", "<i>$1</i>")
    out = F.regexp_replace(out, r"`([^`]*)`", "<b>$1</b>")
    return F.regexp_replace(out, r"\[([^\]]*)\]\(([^)]*)\)", "$1")


TEXT_KINDS = ["paragraph", "bullet", "numbered"]


def inline_text(docs: DataFrame) -> DataFrame:
    b = blocks(docs).where(F.col("kind").isin(*TEXT_KINDS))
    return b.select("doc_id", "line_no", inline_html(F.col("content")).alias("html"))


def row_cells(line: Column) -> Column:
    """Trimmed cells of a pipe table line: what lies between its first and its last '|'."""
    pieces = F.split(line, r"\|", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0))), lambda c: strip_ws(c))


def is_separator(cells: Column) -> Column:
    """Whether a table row only draws the line below the header, with '-' and ':'."""
    return F.forall(cells, lambda c: F.regexp_replace(c, "[-:]", "") == "")


def table_cells(docs: DataFrame) -> DataFrame:
    """``doc_id, table_no, row_no, cell_no, cell`` for every pipe table.

    A table is a maximal run of consecutive lines starting with '|'; any other line
    (also an empty one) or the end of the text closes it.  The first line is the
    header (row 0); later lines of only '-' and ':' are separators and are skipped.
    """
    ls = lines(docs, keep_empty=True)
    is_t = F.col("line").startswith("|")
    w = Window.partitionBy("doc_id").orderBy("line_no")
    ls = ls.withColumn("_t", is_t).withColumn("_prev", F.lag("_t", 1, False).over(w))
    ls = ls.withColumn("_start", F.when(F.col("_t") & ~F.col("_prev"), 1).otherwise(0))
    ls = ls.withColumn("table_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    t = ls.where("_t")
    t = t.withColumn("cells", row_cells(F.col("line")))
    tw = Window.partitionBy("doc_id", "table_no").orderBy("line_no")
    t = t.withColumn("_first", F.row_number().over(tw) == 1)
    t = t.where(F.col("_first") | ~is_separator(F.col("cells")))
    t = t.withColumn("row_no", (F.row_number().over(tw) - 1).cast("int"))
    out = t.select("doc_id", F.col("table_no").cast("int").alias("table_no"), "row_no", F.posexplode("cells").alias("p", "cell"))
    return out.select("doc_id", "table_no", "row_no", (F.col("p") + 1).cast("int").alias("cell_no"), "cell")


IMAGE = r"^!\[([^\]]*)\]\(([^)]*)\)"


def images(docs: DataFrame, assets: DataFrame, asset_path: str = "asset_path") -> DataFrame:
    """Image references at the start of a line, with alt text, path and whether the file exists."""
    ls = lines(docs).where(F.col("line").rlike(IMAGE))
    refs = ls.select(
        "doc_id", "line_no", F.regexp_extract("line", IMAGE, 1).alias("alt"), F.regexp_extract("line", IMAGE, 2).alias("path")
    )
    known = assets.select(F.col(asset_path).alias("path")).distinct().withColumn("_hit", F.lit(True))
    j = refs.join(known, "path", "left")
    return j.select("doc_id", "line_no", "alt", "path", F.coalesce("_hit", F.lit(False)).alias("exists"))


def _element(kind: Column, level: Column, content: Column) -> Column:
    """HTML of a line that is an element of its own; NULL for table rows and images."""
    heading = F.format_string("<h%d>%s</h%d>", F.least(level, F.lit(6)), content, F.least(level, F.lit(6)))
    paragraph = F.concat(F.lit("<p>"), F.when(kind == "bullet", "• ").otherwise(""), inline_html(content), F.lit("</p>"))
    return (
        F.when(kind.isin(*HEADING_KINDS), heading)
        .when(kind.isin(*TEXT_KINDS), paragraph)
        .when(kind == "bold", F.concat(F.lit("<p><b>"), content, F.lit("</b></p>")))
        .when(kind == "rule", "<hr>")
    )


def _in_order(parts: Column, glue: str) -> Column:
    """The ``html`` of collected structs, joined in the order of their first field."""
    return F.array_join(F.transform(F.array_sort(parts), lambda p: p["html"]), glue)


def render_html(docs: DataFrame, assets: DataFrame) -> DataFrame:
    """``doc_id, html, missing_images`` for every document that has any element.

    Elements stand in the order of their lines, one below the other: headings, paragraphs,
    bullets, rules, whole tables, and the images whose file exists.  ``doc_id`` must be
    unique.  Lines are dealt by document once; the rows of a table are put together first,
    then the elements of the document.
    """
    found = blocks(docs)
    kind, row = F.col("kind"), F.col("kind") == "table_row"
    order = Window.partitionBy("doc_id").orderBy("line_no")
    # A table begins where the line before it, an empty one included, is no table row.
    begins = row & ~F.coalesce((F.lag("kind").over(order) == "table_row") & (F.lag("line_no").over(order) == F.col("line_no") - 1), F.lit(False))
    found = found.withColumn("begins", begins)
    table = F.max(F.when(F.col("begins"), F.col("line_no"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = found.withColumn("at", F.when(row, table).otherwise(F.col("line_no")))

    cells = row_cells(F.col("content"))
    tag = F.when(F.col("begins"), "th>").otherwise("td>")
    joined = F.array_join(F.transform(cells, lambda c: F.concat(F.lit("<"), tag, c, F.lit("</"), tag)), "")
    shown = row & (F.size(cells) > 0) & (F.col("begins") | ~is_separator(cells))
    html = F.when(shown, F.concat(F.lit("<tr>"), joined, F.lit("</tr>"))).otherwise(_element(kind, F.col("level"), F.col("content")))
    parts = found.select("doc_id", "at", "line_no", row.alias("row"), html.alias("html")).where("html IS NOT NULL")
    whole = _in_order(F.collect_list(F.struct("line_no", "html")), "")
    elements = parts.groupBy("doc_id", "at", "row").agg(whole.alias("html")).select(
        "doc_id", "at", F.when(F.col("row"), F.concat(F.lit("<table>"), "html", F.lit("</table>"))).otherwise(F.col("html")).alias("html"), F.lit(0).alias("missing")
    )
    pictures = images(docs, assets).select(
        "doc_id",
        F.col("line_no").alias("at"),
        F.when(F.col("exists"), F.format_string('<img src="%s" alt="%s">', "path", "alt")).alias("html"),
        F.when(F.col("exists"), 0).otherwise(1).alias("missing"),
    )
    element = F.when(F.col("html").isNotNull(), F.struct("at", "html"))
    return elements.unionByName(pictures).groupBy("doc_id").agg(
        _in_order(F.collect_list(element), "\n").alias("html"), F.sum("missing").alias("missing_images")
    )
