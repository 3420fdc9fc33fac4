"""Checks of the landed API log: what was listed but never built, what changed, what is still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.functions.nested import url_trailing_id
from pryframe.plans.entities import (
    API_LISTING_INGEST_SQL,
    ENTITY_REJECTS_SQL,
    ENTITY_TABLE_BUILD_SQL,
    entity_states,
    good_body,
    good_listing_page,
    listing_entries,
)
from pryframe.sources.parquet import load_table


def reconcile_listing(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every name of the listing or the fetch log, with what became of it.

    Names are compared in lower case.  ``state`` is ``built`` if any entity fetched under
    the name is in the entity table, else ``rejected`` if any was refused (``reason`` says
    why), else ``not_fetched``.  ``entity_id`` is the smallest id in that state and
    ``listed`` counts the name's rows in the listing.
    """
    named = listing.where("entity_name IS NOT NULL").groupBy(F.lower("entity_name").alias("entity_name")).agg(F.count("*").alias("listed"))
    fetched = fetches.where("entity_name IS NOT NULL").select(F.lower("entity_name").alias("entity_name"), url_trailing_id(F.col("url")).alias("id")).distinct()
    states = entity_states(fetches).select("id", "reason", F.lit(True).alias("known"))
    # NULL reasons, that is built entities, come first in the order of structs.
    best = F.min(F.when(F.col("known"), F.struct(F.col("reason").isNotNull().alias("refused"), "id", "reason"))).alias("best")
    found = fetched.join(states, "id", "left").groupBy("entity_name").agg(best)
    state = F.when(F.col("best").isNull(), "not_fetched").when(F.col("best.refused"), "rejected").otherwise("built")
    return named.join(found, "entity_name", "full_outer").select(
        "entity_name",
        F.coalesce("listed", F.lit(0).cast("long")).alias("listed"),
        state.alias("state"),
        F.col("best.id").alias("entity_id"),
        F.col("best.reason").alias("reason"),
    )


def listing_entity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which listed names were built, rejected or never fetched, and which were fetched without being listed."""
    listing = listing_entries(load_table(spark, data_dir, "api_list_pages"))
    return reconcile_listing(listing, load_table(spark, data_dir, "api_fetches"))


def value_drift(fetches: DataFrame, field: str = "base_experience") -> DataFrame:
    """Entities for which a whole-number detail field did not stay the same from run to run.

    A run's value is the one in its latest good detail document, null counting as 0; runs
    come in the order of those documents.  Entities that changed and changed back are
    included.  Two aggregates do it: the first leaves one small row per entity and run, so
    an entity polled all the time is spread over its runs.
    """
    details = fetches.where((F.col("resource") == "detail") & good_body()).select(
        url_trailing_id(F.col("url")).alias("entity_id"),
        "run_id",
        F.struct("fetched_at", "fetch_id", F.coalesce(F.from_json("body", f"{field} bigint")[field], F.lit(0)).alias("value")).alias("seen"),
    )
    runs = details.where("entity_id IS NOT NULL").groupBy("entity_id", "run_id").agg(F.max("seen").alias("seen"))
    entities = runs.groupBy("entity_id").agg(
        F.count("*").alias("runs"),
        F.min("seen").alias("first"),
        F.max("seen").alias("latest"),
        (F.min("seen.value") < F.max("seen.value")).alias("changed"),
    )
    return entities.where("changed").select(
        "entity_id",
        "runs",
        F.col("first.value").alias("first_value"),
        F.col("latest.value").alias("latest_value"),
        F.col("first.fetched_at").alias("first_at"),
        F.col("latest.fetched_at").alias("latest_at"),
    )


def entity_base_experience_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities whose base experience changed between ingestion runs, with the first and the latest value."""
    return value_drift(load_table(spark, data_dir, "api_fetches"))


def refetch_offsets(pages: DataFrame) -> DataFrame:
    """Listing offsets without any good page copy, and the last request made for each."""
    tried = pages.select(
        "page_offset",
        F.coalesce(good_listing_page(pages), F.lit(False)).alias("good"),
        F.struct("fetched_at", "page_fetch_id", "request_url", "page_limit", "status").alias("request"),
    )
    offsets = tried.groupBy("page_offset").agg(F.bool_or("good").alias("good"), F.count("*").alias("requests"), F.max("request").alias("last"))
    return offsets.where("NOT good").select(
        "page_offset",
        F.col("last.request_url").alias("request_url"),
        F.col("last.page_limit").alias("page_limit"),
        "requests",
        F.col("last.status").alias("last_status"),
        F.col("last.fetched_at").alias("last_at"),
    )


def listing_refetch_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing offsets that a rerun has to fetch again."""
    return refetch_offsets(load_table(spark, data_dir, "api_list_pages"))


# Reference SQL (DuckDB dialect) stating what the checks return.
_ID_SQL = "TRY_CAST(regexp_extract(regexp_replace(url, '/+$', ''), '/([0-9]+)$', 1) AS BIGINT)"

LISTING_ENTITY_RECONCILIATION_SQL = f"""
WITH l AS (SELECT lower(entity_name) AS name, count(*) AS listed FROM ({API_LISTING_INGEST_SQL}) WHERE entity_name IS NOT NULL GROUP BY 1),
built AS (SELECT id FROM ({ENTITY_TABLE_BUILD_SQL})),
refused AS (SELECT entity_id AS id, reason FROM ({ENTITY_REJECTS_SQL})),
f AS (SELECT DISTINCT lower(entity_name) AS name, {_ID_SQL} AS id FROM api_fetches WHERE entity_name IS NOT NULL),
b AS (SELECT name, min(id) AS id FROM f WHERE id IN (SELECT id FROM built) GROUP BY name),
r AS (SELECT name, min(id) AS id FROM f WHERE id IN (SELECT id FROM refused) GROUP BY name),
n AS (SELECT name FROM l UNION SELECT name FROM f)
SELECT n.name AS entity_name, coalesce(l.listed, 0) AS listed,
  CASE WHEN b.id IS NOT NULL THEN 'built' WHEN r.id IS NOT NULL THEN 'rejected' ELSE 'not_fetched' END AS state,
  coalesce(b.id, r.id) AS entity_id,
  CASE WHEN b.id IS NULL THEN (SELECT reason FROM refused WHERE refused.id = r.id) END AS reason
FROM n LEFT JOIN l ON l.name = n.name LEFT JOIN b ON b.name = n.name LEFT JOIN r ON r.name = n.name
"""

ENTITY_BASE_EXPERIENCE_DRIFT_SQL = f"""
WITH g AS (
  SELECT {_ID_SQL} AS entity_id, run_id, fetched_at, fetch_id, coalesce(CAST(json_extract(body, '$.base_experience') AS BIGINT), 0) AS value
  FROM api_fetches WHERE resource = 'detail' AND status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
r AS (
  SELECT * FROM g WHERE entity_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id, run_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT entity_id, count(*) AS runs,
  arg_min(value, (fetched_at, fetch_id)) AS first_value, arg_max(value, (fetched_at, fetch_id)) AS latest_value,
  min(fetched_at) AS first_at, max(fetched_at) AS latest_at
FROM r GROUP BY entity_id HAVING count(DISTINCT value) > 1
"""

LISTING_REFETCH_OFFSETS_SQL = """
WITH p AS (
  SELECT *, coalesce(status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' ELSE false END, false) AS good
  FROM api_list_pages)
SELECT page_offset, arg_max(request_url, (fetched_at, page_fetch_id)) AS request_url, arg_max(page_limit, (fetched_at, page_fetch_id)) AS page_limit,
  count(*) AS requests, arg_max(status, (fetched_at, page_fetch_id)) AS last_status, max(fetched_at) AS last_at
FROM p GROUP BY page_offset HAVING NOT bool_or(good)
"""
