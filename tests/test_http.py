"""Retries, backoff and pagination of the fetch jobs, on transports made up for the test."""

import json

from pyspark.sql import functions as F

from pryframe.sources.http import fetch_documents, get_with_retries, listing_items, read_paginated


def _script(*answers):
    """A transport that gives the scripted answers in order; an exception is raised."""
    def get(url, attempt, row):
        a = answers[min(attempt, len(answers) - 1)]
        if isinstance(a, Exception):
            raise a
        return a
    return get


def test_linear_backoff_and_retry_rules():
    waits = []
    r = get_with_retries("u", _script((503, None), (429, None), (200, "{}")), sleep=waits.append)
    assert (r["status"], r["attempts"], r["error"], r["body"]) == (200, 3, None, "{}")
    assert waits == [0.8, 1.6] and r["waited_s"] == 0.8 + 1.6

    waits = []
    r = get_with_retries("u", _script((500, None)), sleep=waits.append)
    assert (r["status"], r["attempts"], r["error"]) == (500, 4, "HTTP 500")
    assert waits == [0.8 * 1, 0.8 * 2, 0.8 * 3]

    r = get_with_retries("u", _script((404, '{"detail": "Not found."}')), sleep=waits.append)
    assert (r["status"], r["attempts"], r["error"], r["body"]) == (404, 1, "HTTP 404", None)

    r = get_with_retries("u", _script(TimeoutError("read timed out"), (200, "[]")), sleep=lambda s: None)
    assert (r["status"], r["attempts"]) == (200, 2)
    r = get_with_retries("u", _script(TimeoutError("read timed out")), retries=1, sleep=lambda s: None)
    assert r["status"] is None and r["attempts"] == 2 and r["error"].startswith("TimeoutError")


def test_fetch_documents_keeps_row_columns_and_hides_context(spark):
    df = spark.createDataFrame(
        [("a", 1, 200), ("b", 2, 503), ("c", 3, 404), (None, 4, 200)], "url string, k int, answer int"
    )

    def by_row(url, attempt, row):
        return row["answer"], json.dumps({"url": url})

    out = fetch_documents(df, "url", by_row, retries=2, partitions=3, sleep=lambda s: None, context=["answer"])
    assert out.columns == ["url", "status", "body", "attempts", "error", "waited_s", "fetched_at", "k"]
    got = {r["k"]: (r["status"], r["attempts"], r["error"]) for r in out.collect()}
    assert got == {1: (200, 1, None), 2: (503, 3, "HTTP 503"), 3: (404, 1, "HTTP 404"), 4: (None, 0, "no url")}


def _listing_server(total, page_fail=None):
    """A made-up listing endpoint with ``total`` items; page ``page_fail`` fails once."""
    def get(url, attempt, row):
        q = dict(p.split("=") for p in url.split("?")[1].split("&"))
        limit, offset = int(q["limit"]), int(q["offset"])
        if offset == page_fail and attempt == 0:
            return 503, "<html>busy</html>"
        items = [{"name": f"n{i}", "url": f"https://x.test/v2/creature/{i + 1}/"} for i in range(offset, min(total, offset + limit))]
        return 200, json.dumps({"count": total, "results": items})
    return get


def test_read_paginated_stops_at_max_rows_and_at_short_sources(spark):
    pages = read_paginated(spark, "https://x.test/v2/creature", 120, 50, _listing_server(1000, page_fail=50),
                           page_delay=0, partitions=2, sleep=lambda s: None)
    items = listing_items(pages, 120)
    assert items.count() == 120
    assert items.agg(F.min("entity_id"), F.max("entity_id"), F.sum("entity_id")).first() == (1, 120, 7260)
    assert pages.where("page_offset = 50").first()["attempts"] == 2

    short = listing_items(read_paginated(spark, "https://x.test/v2/creature", 200, 50, _listing_server(70),
                                         page_delay=0, sleep=lambda s: None), 200)
    assert short.count() == 70
