"""JSON over HTTP, fetched by Spark tasks: a column of URLs in, a landed table out.

``fetch_documents`` spreads the URLs over partitions and each task issues plain
GET requests one after the other, retrying throttled (429), failing (500, 502, 503,
504) and broken requests with a linear backoff: ``backoff * attempt`` seconds
before attempt ``attempt + 1``.  Any other status ends the request at once.  An
overall request rate is shared evenly among the partitions.  Because a lost task
is rerun, only idempotent GETs are issued; land the result (``land``) before using
it twice, or every action would repeat the requests.

``read_paginated`` pages through a listing endpoint with ``limit``/``offset``: the
page list is finite (``max_rows`` / ``page_size`` pages), each page is one row of
the fetch job, and their ``results`` lists become one row per item.

The transport is a parameter: ``transport(url, attempt, row) -> (status, body)``,
raising ``OSError`` (timeouts included) for a broken request.  ``row`` holds the
request row's other columns, so a transport can be served from data as well as
from the network.  ``urllib_transport`` is the network one.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.functions.nested import url_trailing_id

# Statuses that are retried; any other non-200 status fails at once.
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

FETCH_SCHEMA = (
    "url string, status int, body string, attempts int, error string, waited_s double, fetched_at timestamp"
)

LISTING_SCHEMA = "count bigint, next string, previous string, results array<struct<name: string, url: string>>"

Transport = Callable[[str, int, dict], tuple[int, str | None]]


def urllib_transport(timeout: float = 30.0, user_agent: str = "pryframe") -> Transport:
    """GET over the network; an HTTP error status is returned, not raised."""

    def get(url: str, attempt: int, row: dict) -> tuple[int, str | None]:
        req = urllib.request.Request(url, headers={"User-Agent": user_agent, "Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace") if err.fp else None

    return get


def get_with_retries(
    url: str,
    transport: Transport,
    row: dict | None = None,
    retries: int = 3,
    backoff: float = 0.8,
    sleep: Callable[[float], None] = time.sleep,
) -> dict:
    """One request with up to ``retries`` retries; returns status, body, attempts, error and the wait."""
    waited = 0.0
    status, body, error = None, None, None
    attempts = 0
    for attempt in range(retries + 1):
        attempts = attempt + 1
        try:
            status, body = transport(url, attempt, row or {})
            error = None
        except OSError as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if status == 200:
            break
        retryable = error is not None or status in RETRY_STATUSES
        if status is not None:
            error = f"HTTP {status}"
        if not retryable or attempt == retries:
            break
        wait = backoff * (attempt + 1)
        waited += wait
        sleep(wait)
    return {
        "status": status, "body": body if status == 200 else None, "attempts": attempts,
        "error": error if status != 200 else None, "waited_s": waited,
    }


def fetch_documents(
    df: DataFrame,
    url_col: str = "url",
    transport: Transport | None = None,
    retries: int = 3,
    backoff: float = 0.8,
    partitions: int | None = None,
    max_requests_per_sec: float | None = None,
    sleep: Callable[[float], None] = time.sleep,
    context: Sequence[str] = (),
) -> DataFrame:
    """Fetch every URL of ``url_col``.

    Returns ``url, status, body, attempts, error, waited_s, fetched_at`` followed by
    the other columns of ``df``, except the ``context`` columns, which only the
    transport sees.  ``partitions`` sets how many requests run at once.
    """
    get = transport or urllib_transport()
    context = list(context)
    passed = [c for c in df.columns if c != url_col and c not in context]
    if partitions:
        df = df.repartition(partitions)
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    interval = n_parts / max_requests_per_sec if max_requests_per_sec else 0.0
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out_schema = FETCH_SCHEMA + "".join(f", `{c}` {types[c]}" for c in passed)
    out_cols = ["url", "status", "body", "attempts", "error", "waited_s", "fetched_at", *passed]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for b in batches:
            rows = []
            for rec in b.to_dict("records"):
                if interval:
                    gap = interval - (time.monotonic() - last)
                    if gap > 0:
                        sleep(gap)
                    last = time.monotonic()
                url = rec[url_col]
                if url:
                    res = get_with_retries(url, get, {c: rec[c] for c in context}, retries, backoff, sleep)
                else:
                    res = {"status": None, "body": None, "attempts": 0, "error": "no url", "waited_s": 0.0}
                rows.append({"url": url, **res, "fetched_at": dt.datetime.now(dt.timezone.utc),
                             **{c: rec[c] for c in passed}})
            yield pd.DataFrame(rows, columns=out_cols)

    return df.select(F.col(url_col), *passed, *context).mapInPandas(run, out_schema)


def land(df: DataFrame, path: str) -> DataFrame:
    """Write fetched rows once and read them back, so later actions do not refetch."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def page_requests(spark: SparkSession, base_url: str, max_rows: int, page_size: int = 50) -> DataFrame:
    """One row per listing page: ``page_offset``, ``page_limit`` and its ``url``."""
    sep = "&" if "?" in base_url else "?"
    return spark.range(0, max_rows, page_size).select(
        F.col("id").alias("page_offset"),
        F.lit(page_size).alias("page_limit"),
        F.concat(F.lit(f"{base_url}{sep}limit={page_size}&offset="), F.col("id").cast("string")).alias("url"),
    )


def listing_items(pages: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The ``results`` of fetched listing pages as one row per item; an absent list gives no rows."""
    parsed = pages.where(F.col("status") == 200).select(
        "page_offset", F.posexplode(F.from_json("body", LISTING_SCHEMA)["results"]).alias("pos", "item")
    )
    items = parsed.select(
        "page_offset",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).alias("listed_rank"),
        F.col("item.name").alias("entity_name"),
        F.col("item.url").alias("url"),
        url_trailing_id(F.col("item.url")).alias("entity_id"),
    )
    return items.where(F.col("listed_rank") < max_rows) if max_rows is not None else items


def read_paginated(
    spark: SparkSession,
    base_url: str,
    max_rows: int,
    page_size: int = 50,
    transport: Transport | None = None,
    page_delay: float = 0.2,
    partitions: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    **fetch_options,
) -> DataFrame:
    """Fetch the pages that hold the first ``max_rows`` listing rows; returns one row per page.

    ``page_delay`` is the pause between two pages of the same task.
    """
    pages = page_requests(spark, base_url, max_rows, page_size)
    rate = 1.0 / page_delay if page_delay else None
    n = partitions or 1
    return fetch_documents(pages, "url", transport, partitions=n,
                           max_requests_per_sec=rate * n if rate else None, sleep=sleep, **fetch_options)
