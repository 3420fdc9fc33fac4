"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.llm.words import slices
from pryframe.sources.parquet import load_table

#: Elements that never hold the page's own text.
SKIPPED_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe input label link menu meta nav noscript object option script select style svg template textarea title".split()
)
#: Words in an element's class, id or role that mark menus, adverts and comments.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|popup|promo\w*|sidebar|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that mark buttons and notices but also occur in names of article parts; those are told by their text.
UNSURE_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|notice|related|reply|replies|share|sharing|social)(?:$|[\s_-])", re.IGNORECASE)
#: Unlinked characters for each tag from which an element with an unsure name counts as text.
TEXT_PER_TAG = 15
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
PARAGRAPH_TAGS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new paragraph-like element closes when they were left open.
_CLOSED_BY_BLOCK = frozenset(("p",))


class _Page(HTMLParser):
    """The elements of one page in order of appearance, with the text that belongs to each.

    Every element knows its depth, the block around it and whether it lies in an article,
    so a tag costs the same however many elements were left open before it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.skipped = [-1], ["#page"], [False]
        self.named, self.unsure = [False], [False]  # what class, id or role say
        self.block, self.depth, self.article = [0], [0], [False]
        self.text: list[tuple[int, str | None]] = []  # None marks the edge of a block
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.linked: list[bool] = []  # whether most of the text is links

    def _close(self, depth: int) -> None:
        self.open_tags.subtract(self.tags[n] for n in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            around = self.block[self.open[-1]]
            if self.tags[around] in _CLOSED_BY_BLOCK:
                self._close(self.depth[around])
            if tag in ("li", "tr", "dt", "dd") and self.tags[self.open[-1]] == tag:
                self._close(len(self.open) - 1)
        over = self.open[-1]
        number = len(self.tags)
        names = [v for k, v in attrs if k in ("class", "id", "role") and v]
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        skip = tag in SKIPPED_TAGS or (tag == "header" and not self.article[over]) or hidden
        self.parent.append(over)
        self.tags.append(tag)
        self.skipped.append(self.skipped[over] or skip)
        self.named.append(any(map(SKIPPED_NAMES.search, names)))
        self.unsure.append(any(map(UNSURE_NAMES.search, names)))
        self.block.append(number if tag in BLOCK_TAGS else self.block[over])
        self.depth.append(len(self.open))
        self.article.append(self.article[over] or tag in ("article", "main"))
        if tag in BLOCK_TAGS:
            self.text.append((number, None))
        elif tag in ("br", "td", "th", "img"):
            self.text.append((number, " "))
        if tag not in VOID_TAGS:
            self.open.append(number)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag] > 0:
            while self.tags[self.open[-1]] != tag:
                self._close(len(self.open) - 1)
            self._close(len(self.open) - 1)
            if tag in BLOCK_TAGS:
                self.text.append((self.open[-1], None))

    def handle_data(self, data: str) -> None:
        if not self.skipped[self.open[-1]]:
            self.text.append((self.open[-1], data))


def _skip_named(page: _Page) -> None:
    """Skip elements named as menus, adverts or comments, but not a layout wrapper around the page's text.

    A wrapper holds an article or main element that is not itself named so or, on a page
    without any, more than half of the text outside links.  An element with an unsure name
    is skipped only if it is mostly links or holds little text for its tags.
    """
    n = len(page.tags)
    chars, articles, in_link = [0] * n, [0] * n, [False] * n
    linked, tags = [0] * n, [1] * n
    for i in range(1, n):
        in_link[i] = in_link[page.parent[i]] or page.tags[i] == "a"
        articles[i] = int(page.tags[i] in ("article", "main") and not page.named[i] and not page.skipped[i])
    for i, text in page.text:
        if text:
            (linked if in_link[i] else chars)[i] += len(text) - text.count(" ")
    for i in range(n - 1, 0, -1):
        chars[page.parent[i]] += chars[i]
        linked[page.parent[i]] += linked[i]
        tags[page.parent[i]] += tags[i]
        articles[page.parent[i]] += articles[i]
    page.linked = [False] * n
    for i in range(1, n):
        wraps = articles[i] > 0 if articles[0] else 2 * chars[i] > chars[0]
        sparse = linked[i] > chars[i] or chars[i] < TEXT_PER_TAG * tags[i]
        page.linked[i] = linked[i] > chars[i]
        named = (page.named[i] or page.unsure[i] and sparse) and page.tags[i] not in ("html", "body", "article", "main")
        page.skipped[i] = page.skipped[i] or page.skipped[page.parent[i]] or (named and not wraps)


def _densities(page: _Page) -> list[float]:
    """Composite density of each element: its characters per tag, lowered by the share of link text."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[page.parent[i]] or page.tags[i] == "a"
    for i, text in page.text:
        if text and not page.skipped[i]:
            size = len(text) - text.count(" ")
            chars[i] += size
            link_chars[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        if not page.skipped[i]:
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + (page.tags[i] == "a")
    overall = link_chars[0] / chars[0] if chars[0] else 0.0
    out = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
        if not c:
            out.append(0.0)
            continue
        t, other = max(t, 1), max(c - lc, 1)
        base = math.log(c / other * lc + overall * c + math.e)
        out.append(c / t * math.log(max(c / max(lc, 1) * t / max(lt, 1), 1.0) + 1e-9) / base if c > lc else 0.0)
    return out


def main_text(html: str) -> str:
    """The article of a page, one line per block, with single spaces inside a line.

    The element whose children's densities add up to most is the centre of the text.  The
    sparsest element on the path from there to the body sets the threshold: every subtree
    under the body that reaches it is kept, with the paragraphs beside it.  An article or main element around the centre
    is kept whole, as its short sections belong to it.
    """
    page = _Page()
    page.feed(html)
    page.close()
    _skip_named(page)
    density = _densities(page)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        if not page.skipped[i]:
            sums[page.parent[i]] += density[i]
    centre = max(range(len(sums)), key=lambda i: (sums[i], -i))
    path = [centre]
    while page.parent[path[-1]] >= 0 and page.tags[path[-1]] != "body":
        path.append(page.parent[path[-1]])
    threshold = min(density[i] for i in path)
    whole = next((k for k, i in enumerate(path) if page.tags[i] in ("article", "main")), 0)
    above = set(path[whole + 1 :])
    # Short paragraphs and headings stay with the dense ones that lie beside them.
    dense = (i for i in range(1, len(density)) if density[i] >= max(threshold, 1e-9) and page.tags[i] in PARAGRAPH_TAGS)
    beside_text = {page.parent[i] for i in dense}
    kept = [False] * len(density)
    for i in range(len(density)):
        up = page.parent[i]
        # Words between the blocks of an element on the path, such as an emphasis, are its own text.
        inline = up in above and page.tags[i] not in BLOCK_TAGS and page.tags[i] != "a" and i not in above
        beside = up in beside_text and page.tags[i] in PARAGRAPH_TAGS and not page.linked[i]
        kept[i] = beside or i in above or i == path[whole] or (up >= 0 and kept[up] and up not in above) or inline or density[i] >= max(threshold, 1e-9)
    blocks, line = [], []
    for i, text in page.text:
        if text is None:
            blocks.append("".join(line))
            line = []
        elif kept[i] and not page.skipped[i]:
            line.append(text)
    blocks.append("".join(line))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, pages in slices(batches, "html", 4 << 20):
        text = pa.array([main_text(p.decode()) for p in pages], pa.string())
        yield pa.RecordBatch.from_pydict({k: rows.column(k) for k in rows.schema.names if k != "html"} | {"text": text})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The pages with the ``text`` of their article in place of ``html``.

    A null or empty page, and one without text, gives an empty text.  An input column
    named ``text`` is replaced.
    """
    pages = pages.drop("text")
    kept = [f for f in pages.schema if f.name != "html"]
    return pages.mapInArrow(_extracted, T.StructType([*kept, T.StructField("text", T.StringType())]))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = load_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
