"""Markdown analysis reports turned into tables of blocks, table cells, inline text and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.operators import documents
from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import publish, shared_dir


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "report_markdown")


def markdown_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty report line classified into a block kind, with its level and text."""
    return documents.blocks(_reports(spark, data_dir))


def markdown_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every pipe table in the reports, separator rows skipped."""
    return documents.table_cells(_reports(spark, data_dir))


def markdown_inline_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text lines with inline Markdown rewritten to simple bold and italic markup."""
    return documents.inline_text(_reports(spark, data_dir))


def markdown_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image references at line starts with alt text, path and whether the asset exists."""
    return documents.images(_reports(spark, data_dir), load_table(spark, data_dir, "report_assets"))


def report_render_html(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish every report as one HTML text under ``folder``, and return the published table.

    A report without any element has an empty text.  The default folder is
    ``rendered-reports`` in the shared folder.
    """
    reports = _reports(spark, data_dir)
    found = documents.render_html(reports, load_table(spark, data_dir, "report_assets"))
    rendered = reports.select("doc_id", "path").join(found, "doc_id", "left").select(
        "doc_id", "path", F.coalesce("html", F.lit("")).alias("html"), F.coalesce("missing_images", F.lit(0)).cast("bigint").alias("missing_images")
    )
    return publish(rendered, folder or f"{shared_dir(spark)}/rendered-reports")


# Reference SQL (DuckDB dialect) stating what the report jobs return.
_LINES_SQL = r"""
parts AS (SELECT doc_id, string_split(text, chr(10)) AS p FROM report_markdown),
raw AS (SELECT doc_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS line_no, unnest(p) AS raw FROM parts),
all_lines AS (SELECT doc_id, line_no, regexp_replace(raw, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS line FROM raw),
lines AS (SELECT * FROM all_lines WHERE line <> '')
"""

MARKDOWN_BLOCKS_SQL = "WITH " + _LINES_SQL + r""",
k AS (
  SELECT doc_id, line_no, line, CASE
    WHEN line_no <= 5 AND starts_with(line, '# ') THEN 'title'
    WHEN line_no <= 5 AND starts_with(line, '## ') THEN 'subtitle'
    WHEN starts_with(line, '## ') THEN 'h2'
    WHEN starts_with(line, '### ') THEN 'h3'
    WHEN starts_with(line, '- ') OR starts_with(line, '* ') THEN 'bullet'
    WHEN regexp_matches(line, '^[0-9]+\.') THEN 'numbered'
    WHEN starts_with(line, '|') THEN 'table_row'
    WHEN starts_with(line, '---') OR starts_with(line, '***') THEN 'rule'
    WHEN starts_with(line, '**') AND ends_with(line, '**') THEN 'bold'
    WHEN starts_with(line, '![') THEN 'image'
    WHEN starts_with(line, '#') THEN 'heading'
    ELSE 'paragraph' END AS kind
  FROM lines)
SELECT doc_id, line_no, kind,
  CASE WHEN kind IN ('title', 'subtitle', 'h2', 'h3', 'heading')
       THEN CAST(length(regexp_extract(line, '^#+', 0)) AS INTEGER) END AS level,
  CASE
    WHEN kind IN ('title', 'subtitle', 'h2', 'h3', 'heading')
      THEN regexp_replace(regexp_replace(line, '^#+', ''), '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g')
    WHEN kind = 'bullet' THEN regexp_replace(substr(line, 3), '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g')
    WHEN kind = 'numbered' THEN regexp_replace(line, '^[0-9]+\.[ \t\r\n\f]*', '')
    WHEN kind = 'bold' THEN regexp_replace(replace(line, '**', ''), '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g')
    ELSE line END AS content
FROM k
"""

MARKDOWN_INLINE_TEXT_SQL = "WITH b AS (" + MARKDOWN_BLOCKS_SQL + r""")
SELECT doc_id, line_no,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(content,
    '\*\*([^*]*)\*\*', '<b>\1</b>', 'g'), '\*([^*]*)\*', '<i>\1</i>', 'g'), '`([^`]*)`', '<b>\1</b>', 'g'),
    '\[([^\]]*)\]\(([^)]*)\)', '\1', 'g') AS html
FROM b WHERE kind IN ('paragraph', 'bullet', 'numbered')
"""

MARKDOWN_IMAGES_SQL = "WITH " + _LINES_SQL + r""",
r AS (
  SELECT doc_id, line_no, regexp_extract(line, '^!\[([^\]]*)\]\(([^)]*)\)', 1) AS alt,
    regexp_extract(line, '^!\[([^\]]*)\]\(([^)]*)\)', 2) AS path
  FROM lines WHERE regexp_matches(line, '^!\[([^\]]*)\]\(([^)]*)\)'))
SELECT doc_id, line_no, alt, path, path IN (SELECT asset_path FROM report_assets) AS "exists" FROM r
"""

MARKDOWN_TABLES_SQL = "WITH " + _LINES_SQL + r""",
t AS (
  SELECT *, starts_with(line, '|') AS is_t,
    coalesce(lag(starts_with(line, '|')) OVER (PARTITION BY doc_id ORDER BY line_no), false) AS prev_t
  FROM all_lines),
n AS (
  SELECT *, sum(CASE WHEN is_t AND NOT prev_t THEN 1 ELSE 0 END)
    OVER (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS table_no
  FROM t),
c AS (
  SELECT doc_id, table_no, line_no, string_split(line, '|') AS pieces FROM n WHERE is_t),
c2 AS (
  SELECT doc_id, table_no, line_no,
    list_transform(pieces[2:len(pieces) - 1], lambda x: regexp_replace(x, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g')) AS cells,
    row_number() OVER (PARTITION BY doc_id, table_no ORDER BY line_no) AS rn
  FROM c),
kept AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY doc_id, table_no ORDER BY line_no) - 1 AS INTEGER) AS row_no
  FROM c2 WHERE rn = 1 OR NOT list_bool_and(list_transform(cells, lambda x: regexp_replace(x, '[-:]', '', 'g') = '')))
SELECT doc_id, CAST(table_no AS INTEGER) AS table_no, row_no,
  CAST(generate_subscripts(cells, 1) AS INTEGER) AS cell_no, unnest(cells) AS cell
FROM kept
"""

REPORT_RENDER_HTML_SQL = "WITH " + _LINES_SQL + r""",
starts AS (
  SELECT doc_id, line_no, row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS table_no FROM (
    SELECT *, coalesce(lag(starts_with(line, '|')) OVER (PARTITION BY doc_id ORDER BY line_no), false) AS before FROM all_lines)
  WHERE starts_with(line, '|') AND NOT before),
rows AS (
  SELECT doc_id, table_no, row_no, '<tr>' || string_agg(CASE WHEN row_no = 0 THEN '<th>' || cell || '</th>' ELSE '<td>' || cell || '</td>' END, '' ORDER BY cell_no) || '</tr>' AS html
  FROM (""" + MARKDOWN_TABLES_SQL + r""") GROUP BY doc_id, table_no, row_no),
images AS (""" + MARKDOWN_IMAGES_SQL + r"""),
elements AS (
  SELECT doc_id, line_no, CASE
    WHEN kind = 'bold' THEN '<p><b>' || content || '</b></p>' WHEN kind = 'rule' THEN '<hr>'
    ELSE '<h' || least(level, 6) || '>' || content || '</h' || least(level, 6) || '>' END AS html
  FROM (""" + MARKDOWN_BLOCKS_SQL + r""") WHERE kind NOT IN ('paragraph', 'bullet', 'numbered', 'table_row', 'image')
  UNION ALL
  SELECT doc_id, line_no, '<p>' || CASE WHEN kind = 'bullet' THEN '• ' ELSE '' END || html || '</p>'
  FROM (""" + MARKDOWN_INLINE_TEXT_SQL + r""") JOIN (""" + MARKDOWN_BLOCKS_SQL + r""") USING (doc_id, line_no)
  UNION ALL
  SELECT doc_id, any_value(line_no), '<table>' || string_agg(html, '' ORDER BY row_no) || '</table>' FROM rows JOIN starts USING (doc_id, table_no) GROUP BY doc_id, table_no
  UNION ALL
  SELECT doc_id, line_no, '<img src="' || path || '" alt="' || alt || '">' FROM images WHERE "exists"),
whole AS (SELECT doc_id, string_agg(html, chr(10) ORDER BY line_no) AS html FROM elements GROUP BY doc_id)
SELECT r.doc_id, r.path, coalesce(w.html, '') AS html, (SELECT count(*) FROM images i WHERE i.doc_id = r.doc_id AND NOT i."exists") AS missing_images
FROM report_markdown r LEFT JOIN whole w ON w.doc_id = r.doc_id
"""
