"""Ingestion of a paginated creature API into one flat entity table.

The raw material is the landed request log: ``api_list_pages`` (one row per listing
page request) and ``api_fetches`` (one row per HTTP attempt for an entity's detail or
species document).  For each entity the latest good detail and species bodies are
flattened into one 20-column row; entities that cannot be flattened are quarantined
with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.functions.nested import (
    entry_value,
    has_key,
    is_json_object,
    pick_by_position,
    pick_by_slot,
    url_trailing_id,
)
from pryframe.operators import clean, distribution, groups, regression
from pryframe.plans.roster import distribution_sql
from pryframe.sources.parquet import load_table, table_glob
from pryframe.sources.workspace import materialize, publish, shared_dir, work_path
from pryframe.streaming import upsert

LISTING_SCHEMA = "count bigint, next string, previous string, results array<struct<name: string, url: string>>"

DETAIL_SCHEMA = (
    "id bigint, name string, base_experience bigint, height bigint, weight bigint, "
    "types array<struct<slot: int, type: struct<name: string>>>, "
    "abilities array<struct<is_hidden: boolean, slot: int, ability: struct<name: string>>>, "
    "stats array<struct<base_stat: bigint, effort: bigint, stat: struct<name: string>>>"
)
SPECIES_SCHEMA = "id bigint, name string, capture_rate bigint, is_legendary boolean, habitat struct<name: string, url: string>"

# Required top-level fields, checked in this order.
DETAIL_REQUIRED = ["id", "height", "weight", "types", "abilities", "stats"]
SPECIES_REQUIRED = ["capture_rate", "is_legendary", "habitat"]
# Fields whose null value also rejects the entity.
NOT_NULL = ["height", "types", "abilities", "stats"]

# The six base stats as named by the API; hyphens become underscores in columns.
STAT_NAMES = ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]
STAT_COLUMNS = [s.replace("-", "_") for s in STAT_NAMES]

ENTITY_COLUMNS = [
    "id", "name", "base_experience", "height_dm", "weight_hg", "bmi_like", "primary_type", "secondary_type",
    "ability_1", "ability_2", *STAT_COLUMNS, "capture_rate", "is_legendary", "habitat", "total_base_stats",
]

RETRYABLE = [429, 500, 502, 503, 504]
MAX_ATTEMPTS = 4


# Reference SQL (DuckDB dialect) stating what the ingestion jobs return.
_ID_SQL = "TRY_CAST(regexp_extract(regexp_replace({u}, '/+$', ''), '/([0-9]+)$', 1) AS BIGINT)"

API_LISTING_INGEST_SQL = """
WITH g AS (
  SELECT * FROM api_list_pages
  WHERE status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' ELSE false END),
l AS (
  SELECT page_offset, body FROM (
    SELECT *, row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at DESC, page_fetch_id DESC) AS rn FROM g)
  WHERE rn = 1),
i AS (SELECT page_offset, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos, body FROM l),
e AS (
  SELECT page_offset, pos,
    json_extract_string(body, '$.results[' || pos || '].name') AS entity_name,
    json_extract_string(body, '$.results[' || pos || '].url') AS url
  FROM i)
SELECT page_offset, CAST(pos AS INTEGER) AS pos, page_offset + pos AS listed_rank, entity_name, url,
  """ + _ID_SQL.format(u="url") + """ AS entity_id
FROM e
"""

LISTING_ID_SUMMARY_SQL = (
    "WITH e AS (" + API_LISTING_INGEST_SQL + ") SELECT count(*) AS listed, count(entity_id) AS with_id, "
    "count(DISTINCT entity_id) AS distinct_ids, min(entity_id) AS min_id, max(entity_id) AS max_id, "
    "CAST(sum(entity_id) AS DECIMAL(38,0)) AS sum_id FROM e"
)

API_FETCH_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_fetches),
a AS (
  SELECT run_id, resource, url, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at
  FROM d GROUP BY run_id, resource, url),
f AS (
  SELECT run_id, resource, url, status, error, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, resource, url ORDER BY attempt DESC, fetch_id DESC) AS rn FROM d)
  WHERE rn = 1)
SELECT a.run_id, a.resource, a.url, a.attempts, f.status AS final_status, f.error,
  f.status = 200 AND CASE WHEN json_valid(f.body) THEN json_type(f.body) = 'OBJECT' ELSE false END AS succeeded,
  f.status IN (429, 500, 502, 503, 504) AND a.attempts >= 4 AS exhausted,
  a.first_at, a.last_at
FROM a JOIN f USING (run_id, resource, url)
"""

FETCH_HEALTH_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_fetches)
SELECT date_trunc('hour', fetched_at) AS hour, resource, count(*) AS attempts,
  count_if(status = 200) AS ok,
  count_if(status BETWEEN 400 AND 499 AND status <> 429) AS client_errors,
  count_if(status = 429) AS throttled,
  count_if(status BETWEEN 500 AND 599) AS server_errors,
  count_if(coalesce(starts_with(error, 'ReadTimeout'), false)) AS timeouts,
  count(DISTINCT """ + _ID_SQL.format(u="url") + """) AS distinct_entities
FROM d GROUP BY 1, 2
"""


_STAT_SQL = (
    "coalesce(list_filter(from_json(json_extract(d, '$.stats'), "
    "'[{{\"base_stat\": \"BIGINT\", \"stat\": {{\"name\": \"VARCHAR\"}}}}]'), "
    "lambda e: e.stat.name = '{name}')[-1].base_stat, 0)"
)

_LATEST_BODIES_SQL = """
good AS (
  SELECT """ + _ID_SQL.format(u="url") + """ AS entity_id, resource, body, fetched_at, fetch_id
  FROM api_fetches
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
latest AS (
  SELECT entity_id, resource, body FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, resource ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM good WHERE entity_id IS NOT NULL)
  WHERE rn = 1),
seen AS (SELECT DISTINCT """ + _ID_SQL.format(u="url") + """ AS entity_id FROM api_fetches),
b AS (
  SELECT seen.entity_id, dl.body AS d, sp.body AS s
  FROM seen
  LEFT JOIN latest dl ON dl.entity_id = seen.entity_id AND dl.resource = 'detail'
  LEFT JOIN latest sp ON sp.entity_id = seen.entity_id AND sp.resource = 'species'
  WHERE seen.entity_id IS NOT NULL),
r AS (
  SELECT *, CASE
    WHEN d IS NULL THEN 'no_detail'
    WHEN s IS NULL THEN 'no_species'
    """ + "\n    ".join(
        f"WHEN NOT list_contains(json_keys(d), '{f}') THEN 'missing:{f}'" for f in DETAIL_REQUIRED
    ) + """
    """ + "\n    ".join(
        f"WHEN NOT list_contains(json_keys(s), '{f}') THEN 'missing:{f}'" for f in SPECIES_REQUIRED
    ) + """
    """ + "\n    ".join(
        f"WHEN json_type(d, '$.{f}') = 'NULL' THEN 'null:{f}'" for f in NOT_NULL
    ) + """
  END AS reason
  FROM b)
"""

ENTITY_REJECTS_SQL = "WITH " + _LATEST_BODIES_SQL + "SELECT entity_id, reason FROM r WHERE reason IS NOT NULL"

ENTITY_TABLE_BUILD_SQL = "WITH " + _LATEST_BODIES_SQL + """,
f AS (
  SELECT entity_id AS id,
    json_extract_string(d, '$.name') AS name,
    coalesce(CAST(json_extract(d, '$.base_experience') AS BIGINT), 0) AS base_experience,
    CAST(json_extract(d, '$.height') AS BIGINT) AS height_dm,
    CAST(json_extract(d, '$.weight') AS BIGINT) AS weight_hg,
    list_filter(from_json(json_extract(d, '$.types'), '[{"slot": "INTEGER", "type": {"name": "VARCHAR"}}]'),
                lambda e: e.slot = 1)[-1].type.name AS primary_type,
    list_filter(from_json(json_extract(d, '$.types'), '[{"slot": "INTEGER", "type": {"name": "VARCHAR"}}]'),
                lambda e: e.slot = 2)[-1].type.name AS secondary_type,
    from_json(json_extract(d, '$.abilities'), '[{"ability": {"name": "VARCHAR"}}]')[1].ability.name AS ability_1,
    from_json(json_extract(d, '$.abilities'), '[{"ability": {"name": "VARCHAR"}}]')[2].ability.name AS ability_2,
    """ + ",\n    ".join(_STAT_SQL.format(name=n) + f" AS {c}" for n, c in zip(STAT_NAMES, STAT_COLUMNS)) + """,
    CAST(json_extract(s, '$.capture_rate') AS BIGINT) AS capture_rate,
    CAST(json_extract(s, '$.is_legendary') AS BOOLEAN) AS is_legendary,
    json_extract_string(s, '$.habitat.name') AS habitat
  FROM r WHERE reason IS NULL)
SELECT id, name, base_experience, height_dm, weight_hg,
  CASE WHEN height_dm > 0 THEN weight_hg / (CAST(height_dm AS DOUBLE) * height_dm) ELSE 0.0 END AS bmi_like,
  primary_type, secondary_type, ability_1, ability_2, """ + ", ".join(STAT_COLUMNS) + """,
  capture_rate, is_legendary, habitat, """ + " + ".join(STAT_COLUMNS) + """ AS total_base_stats
FROM f
"""


_ENTITIES_SQL = "WITH e AS (" + ENTITY_TABLE_BUILD_SQL + ") "

TOP_ENTITIES_BY_TOTAL_SQL = _ENTITIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_base_stats DESC NULLS LAST, id) AS INTEGER) AS rank,
  id, name, primary_type, total_base_stats
FROM e ORDER BY total_base_stats DESC NULLS LAST, id LIMIT 10
"""

TYPE_LEADERBOARD_SQL = _ENTITIES_SQL + """, g AS (
  SELECT primary_type, count(*) AS n, avg(total_base_stats) AS mean_total FROM e
  WHERE primary_type IS NOT NULL GROUP BY primary_type)
SELECT CAST(row_number() OVER (ORDER BY mean_total DESC NULLS LAST, primary_type) AS INTEGER) AS rank,
  primary_type, n, mean_total
FROM g ORDER BY mean_total DESC NULLS LAST, primary_type LIMIT 10
"""

ENTITY_OVERVIEW_SQL = _ENTITIES_SQL + """
SELECT count(*) AS entities, count_if(coalesce(is_legendary, false)) AS legendary,
  count_if(habitat IS NULL) AS no_habitat, avg(total_base_stats) AS mean_total, avg(bmi_like) AS mean_bmi
FROM e
"""

HABITAT_TYPE_CROSSTAB_SQL = _ENTITIES_SQL + """, k AS (
  SELECT habitat, primary_type FROM e WHERE habitat IS NOT NULL AND primary_type IS NOT NULL)
SELECT h.habitat, t.primary_type, count(k.habitat) AS n
FROM (SELECT DISTINCT habitat FROM k) h CROSS JOIN (SELECT DISTINCT primary_type FROM k) t
LEFT JOIN k ON k.habitat = h.habitat AND k.primary_type = t.primary_type
GROUP BY h.habitat, t.primary_type
"""

_FITTED_SQL = "(SELECT * FROM (" + ENTITY_TABLE_BUILD_SQL + ") WHERE speed IS NOT NULL AND weight_hg IS NOT NULL)"

SPEED_WEIGHT_MARGINALS_SQL = "SELECT column_name AS variable, * EXCLUDE (column_name) FROM (" + " UNION ALL ".join(
    distribution_sql(c, _FITTED_SQL) for c in ("speed", "weight_hg")
) + ")"

LISTING_PAGE_REJECTS_SQL = """
SELECT page_fetch_id, page_offset, status, fetched_at FROM api_list_pages
WHERE NOT coalesce(status = 200
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' ELSE false END, false)
"""

FETCH_RETRY_COST_SQL = "WITH o AS (" + API_FETCH_OUTCOMES_SQL + """)
SELECT run_id, resource, count(*) AS requests, count_if(attempts > 1) AS retried, count_if(exhausted) AS exhausted,
  count_if(succeeded) AS succeeded, sum(0.8 * (attempts - 1) * attempts / 2.0) AS backoff_seconds
FROM o GROUP BY run_id, resource
"""


# ---------------------------------------------------------------- listing pages


def good_listing_page(pages: DataFrame) -> Column:
    """A listing page copy with status 200 whose body is a JSON object holding a results list."""
    keys = F.json_object_keys("body")
    parsed = F.from_json("body", LISTING_SCHEMA)
    return (F.col("status") == 200) & is_json_object(F.col("body")) & has_key(keys, "results") & parsed["results"].isNotNull()


def listing_rejects(pages: DataFrame) -> DataFrame:
    """Listing page rows that are not good copies, with their status."""
    return pages.where(~good_listing_page(pages)).select("page_fetch_id", "page_offset", "status", "fetched_at")


def listing_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing page requests that are not good copies, with their status."""
    return listing_rejects(load_table(spark, data_dir, "api_list_pages"))


def listing_entries(pages: DataFrame) -> DataFrame:
    """One row per listed entity from the latest good copy of each page."""
    good = pages.where(good_listing_page(pages))
    latest = good.groupBy("page_offset").agg(
        F.max_by("body", F.struct("fetched_at", "page_fetch_id")).alias("body")
    )
    items = latest.select(
        "page_offset", F.posexplode(F.from_json("body", LISTING_SCHEMA)["results"]).alias("pos", "item")
    )
    return items.select(
        "page_offset",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).alias("listed_rank"),
        F.col("item.name").alias("entity_name"),
        F.col("item.url").alias("url"),
        url_trailing_id(F.col("item.url")).alias("entity_id"),
    )


def api_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one row per listed entity, from the latest good copy of each listing page, and return the table."""
    return materialize(listing_entries(load_table(spark, data_dir, "api_list_pages")), "listing")


def listing_id_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum of the listing ids: counts, distinct ids, extremes and sum."""
    e = listing_entries(load_table(spark, data_dir, "api_list_pages"))
    return e.agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("entity_id").alias("with_id"),
        F.count_distinct("entity_id").alias("distinct_ids"),
        F.min("entity_id").alias("min_id"),
        F.max("entity_id").alias("max_id"),
        F.sum(F.col("entity_id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("sum_id"),
    )


# ---------------------------------------------------------------- fetch log


def unique_attempts(fetches: DataFrame) -> DataFrame:
    """Drop re-delivered attempts: rows sharing a fetch_id are copies."""
    return fetches.dropDuplicates(["fetch_id"])


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Outcome of each request (run_id, resource, url): attempts, final status, success, exhaustion.

    Whether a body parses is decided row by row before any shuffle, so response
    bodies never travel; only small columns reach the aggregate.  Every aggregate
    here ignores exact repeats (distinct attempts, the row at the largest attempt,
    earliest and latest time), so re-delivered rows need no separate dedup shuffle.
    """
    slim = fetches.select(
        "fetch_id", "run_id", "resource", "url", "attempt", "status", "error", "fetched_at",
        is_json_object(F.col("body")).alias("parsed"),
    )
    g = slim.groupBy("run_id", "resource", "url").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max_by(F.struct("status", "error", "parsed"), F.struct("attempt", "fetch_id")).alias("final"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    final_status = F.col("final.status")
    return g.select(
        "run_id", "resource", "url", "attempts",
        final_status.alias("final_status"),
        F.col("final.error").alias("error"),
        ((final_status == 200) & F.col("final.parsed")).alias("succeeded"),
        (final_status.isin(*RETRYABLE) & (F.col("attempts") >= MAX_ATTEMPTS)).alias("exhausted"),
        "first_at", "last_at",
    )


def api_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every recorded request's retry sequence."""
    return fetch_outcomes(load_table(spark, data_dir, "api_fetches"))


def retry_cost(outcomes: DataFrame, backoff: float = 0.8) -> DataFrame:
    """Per run and resource: requests, how many needed retries or ran out of them, and
    the backoff wait the linear policy spent (``backoff * (1 + ... + (attempts - 1))``)."""
    k = F.col("attempts").cast("double")
    return outcomes.groupBy("run_id", "resource").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(F.col("exhausted")).alias("exhausted"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.sum(F.lit(backoff) * (k - 1) * k / 2).alias("backoff_seconds"),
    )


def fetch_retry_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and resource: requests, retries, exhaustion and the backoff wait spent."""
    return retry_cost(fetch_outcomes(load_table(spark, data_dir, "api_fetches")))


HOUR_MICROS = 3_600_000_000


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Per UTC hour and resource: attempts and how they ended."""
    a = unique_attempts(fetches)
    hour = F.timestamp_micros(F.floor(F.unix_micros("fetched_at") / HOUR_MICROS) * HOUR_MICROS)
    s = F.col("status")
    return a.groupBy(hour.alias("hour"), "resource").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(s == 200).alias("ok"),
        F.count_if(s.between(400, 499) & (s != 429)).alias("client_errors"),
        F.count_if(s == 429).alias("throttled"),
        F.count_if(s.between(500, 599)).alias("server_errors"),
        F.count_if(F.coalesce(F.col("error").startswith("ReadTimeout"), F.lit(False))).alias("timeouts"),
        F.count_distinct(url_trailing_id(F.col("url"))).alias("distinct_entities"),
    )


def fetch_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and resource: fetch attempts and how they ended."""
    return fetch_health(load_table(spark, data_dir, "api_fetches"))


# ---------------------------------------------------------------- entity table


def latest_body_aggs(good: Column) -> list[Column]:
    """``detail`` and ``species``: the latest body of each resource among rows where
    ``good`` holds, by fetched_at then fetch_id (NULL when there is none)."""

    def latest(res: str) -> Column:
        pick = good & (F.col("resource") == res)
        return F.max_by(F.when(pick, F.col("body")), F.when(pick, F.struct("fetched_at", "fetch_id"))).alias(res)

    return [latest("detail"), latest("species")]


def good_body() -> Column:
    """Status 200 with a body that parses as a JSON object."""
    return (F.col("status") == 200) & is_json_object(F.col("body"))


def _first_fault(checks: list[tuple[Column, str]]) -> Column:
    """Label of the first condition that holds, or NULL."""
    return F.coalesce(*[F.when(cond, F.lit(label)) for cond, label in checks])


def document_fields(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the parts of the texts ``detail`` and ``species`` that the entity table needs.

    Each document becomes a small struct: its published fields, ``missing`` (the first
    required key it lacks) and, for a detail, ``void`` (the first field that may not be
    null but is).  A NULL text gives a NULL struct.
    """
    staged = rows.select(
        *keep,
        F.from_json("detail", DETAIL_SCHEMA).alias("d"), F.json_object_keys("detail").alias("dkeys"),
        F.from_json("species", SPECIES_SCHEMA).alias("s"), F.json_object_keys("species").alias("skeys"),
    )
    d, s = F.col("d"), F.col("s")
    stats = {c: entry_value(d["stats"], ["stat", "name"], "base_stat", n, 0) for n, c in zip(STAT_NAMES, STAT_COLUMNS)}
    detail = F.struct(
        d["name"].alias("name"),
        F.coalesce(d["base_experience"], F.lit(0)).alias("base_experience"),
        d["height"].alias("height_dm"),
        d["weight"].alias("weight_hg"),
        pick_by_slot(d["types"], 1, ["type", "name"]).alias("primary_type"),
        pick_by_slot(d["types"], 2, ["type", "name"]).alias("secondary_type"),
        pick_by_position(d["abilities"], 0, ["ability", "name"]).alias("ability_1"),
        pick_by_position(d["abilities"], 1, ["ability", "name"]).alias("ability_2"),
        *[v.cast("bigint").alias(c) for c, v in stats.items()],
        _first_fault([(~has_key(F.col("dkeys"), f), f"missing:{f}") for f in DETAIL_REQUIRED]).alias("missing"),
        _first_fault([(d[f].isNull(), f"null:{f}") for f in NOT_NULL]).alias("void"),
    )
    species = F.struct(
        s["capture_rate"].alias("capture_rate"),
        s["is_legendary"].alias("is_legendary"),
        s["habitat"]["name"].alias("habitat"),
        _first_fault([(~has_key(F.col("skeys"), f), f"missing:{f}") for f in SPECIES_REQUIRED]).alias("missing"),
    )
    return staged.select(
        *keep,
        F.when(F.col("dkeys").isNotNull(), detail).alias("detail"),
        F.when(F.col("skeys").isNotNull(), species).alias("species"),
    )


def flat_rows(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the entity row that the two documents' fields give, with ``reason`` (NULL for a valid entity)."""
    detail, species = F.col("detail"), F.col("species")
    reason = F.coalesce(
        F.when(detail.isNull(), "no_detail"), F.when(species.isNull(), "no_species"), detail["missing"], species["missing"], detail["void"]
    )
    out = documents.select(
        *keep, F.col("entity_id").alias("id"), "detail.*", species["capture_rate"].alias("capture_rate"),
        species["is_legendary"].alias("is_legendary"), species["habitat"].alias("habitat"), reason.alias("reason"),
    )
    out = out.withColumn("bmi_like", clean.guarded_ratio(F.col("weight_hg"), F.col("height_dm"), 2))
    return out.withColumn("total_base_stats", clean.row_total(STAT_COLUMNS)).select(*keep, *ENTITY_COLUMNS, "reason")


def flatten_entities(bodies: DataFrame) -> DataFrame:
    """Parse the two documents of each entity and add ``reason`` (NULL for a valid entity)."""
    return flat_rows(document_fields(bodies, "entity_id"))


def fetched_documents(fetches: DataFrame) -> DataFrame:
    """``entity_id, at, detail, species``: the fields of the document that each attempt brought.

    Attempts without a good document stay, with both NULL.  ``at`` orders the attempts.
    Bodies are parsed where they are read, so no later step moves them.
    """
    good = good_body()
    rows = fetches.select(
        url_trailing_id(F.col("url")).alias("entity_id"),
        F.struct("fetched_at", "fetch_id").alias("at"),
        *[F.when(good & (F.col("resource") == r), F.col("body")).alias(r) for r in ("detail", "species")],
    ).where(F.col("entity_id").isNotNull())
    return document_fields(rows, "entity_id", "at")


def latest_documents() -> list[Column]:
    """Aggregates over ``fetched_documents`` that keep the latest document of each kind."""
    return [F.max_by(r, F.when(F.col(r).isNotNull(), F.col("at"))).alias(r) for r in ("detail", "species")]


def entity_states(fetches: DataFrame) -> DataFrame:
    """One row per entity id seen in the log: its fields, and the ``reason`` why it is no entity, if any.

    What is shuffled and sorted are the few fields of each good document, and the map side
    keeps only the latest of them, so an entity polled continuously reaches the shuffle as
    one row per partition.
    """
    return flat_rows(fetched_documents(fetches).groupBy("entity_id").agg(*latest_documents()))


def entity_table(fetches: DataFrame) -> DataFrame:
    """The flat entity table: one row per valid entity, in the 20 published columns."""
    return entity_states(fetches).where(F.col("reason").isNull()).select(*ENTITY_COLUMNS)


def entity_rejects_of(fetches: DataFrame) -> DataFrame:
    """Every entity id seen in the fetch log without a flattened row, with its first reason."""
    return _rejects(entity_states(fetches))


def _rejects(states: DataFrame) -> DataFrame:
    return states.where(F.col("reason").isNotNull()).select(F.col("id").alias("entity_id"), "reason")


def _entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_table(load_table(spark, data_dir, "api_fetches"))


def entity_table_build(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the entity table and its quarantine, and return the entity table.

    Both lie under ``folder`` (default: ``entities`` in the shared folder).  A rerun
    publishes a new version of each whole table, so readers never see an id twice.
    """
    folder = folder or f"{shared_dir(spark)}/entities"
    states = materialize(entity_states(load_table(spark, data_dir, "api_fetches")), "entity-states")
    publish(_rejects(states), f"{folder}/quarantine")
    return publish(states.where(F.col("reason").isNull()).select(*ENTITY_COLUMNS), f"{folder}/table")


def entity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities seen in the fetch log without a flattened row, with the first reason."""
    return entity_rejects_of(load_table(spark, data_dir, "api_fetches"))


def start_entity_stream(fetches: DataFrame, log_path: str, checkpoint_path: str, available_now: bool = True):
    """Keep each entity's latest good detail and species bodies current as attempts stream in.

    Every attempt with a readable id updates its entity, so entities that never get
    a good body are known too and end up in the quarantine.
    """
    keyed = fetches.select(
        url_trailing_id(F.col("url")).alias("entity_id"), "resource", "body", "fetched_at", "fetch_id",
        good_body().alias("good"),
    ).where(F.col("entity_id").isNotNull())
    return upsert.start_keyed_upsert(
        keyed, ["entity_id"], latest_body_aggs(F.col("good")), log_path, checkpoint_path, available_now
    )


def entity_tables_from_log(spark: SparkSession, log_path: str) -> tuple[DataFrame, DataFrame]:
    """The entity table and its quarantine ``(entity_id, reason)`` as maintained by the stream."""
    flat = flatten_entities(upsert.current_rows(spark, log_path, ["entity_id"]))
    return flat.where(F.col("reason").isNull()).select(*ENTITY_COLUMNS), _rejects(flat)


def entity_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole fetch log through the entity upsert and return the maintained table."""
    schema = load_table(spark, data_dir, "api_fetches").schema
    base = work_path(spark, "entity_upsert_stream")
    stream = upsert.file_stream(spark, table_glob(data_dir, "api_fetches"), schema)
    start_entity_stream(stream, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return entity_tables_from_log(spark, f"{base}/log")[0]


# Path of each resource under the API root, as in '<root>/creature/<id>/'.
RESOURCE_PATHS = {"detail": "creature", "species": "creature-species"}


def document_requests(listing: DataFrame) -> DataFrame:
    """The detail and species URL of every listed entity with a readable id.

    The API root is taken from the listed URL itself, so the listing decides where
    documents are fetched from.  Returns ``entity_id, entity_name, resource, url``.
    """
    root = F.regexp_extract("url", r"^(.*?)/" + RESOURCE_PATHS["detail"] + r"/", 1)
    keyed = listing.where(F.col("entity_id").isNotNull() & (root != "")).select(
        "entity_id", "entity_name", root.alias("root")
    ).dropDuplicates(["entity_id"])
    per_resource = F.explode(F.array(*[
        F.struct(F.lit(res).alias("resource"), F.concat(F.col("root"), F.lit(f"/{path}/"),
                                                       F.col("entity_id").cast("string"), F.lit("/")).alias("url"))
        for res, path in RESOURCE_PATHS.items()
    ]))
    return keyed.select("entity_id", "entity_name", per_resource.alias("r")).select(
        "entity_id", "entity_name", "r.resource", "r.url"
    )


def entity_stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole fetch log through the entity upsert and return its quarantine."""
    schema = load_table(spark, data_dir, "api_fetches").schema
    base = work_path(spark, "entity_stream_quarantine")
    stream = upsert.file_stream(spark, table_glob(data_dir, "api_fetches"), schema)
    start_entity_stream(stream, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return entity_tables_from_log(spark, f"{base}/log")[1]


def top_entities_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten entities with the highest total base stats, ties by id."""
    e = _entities(spark, data_dir)
    top = groups.top_k(e, [F.col("total_base_stats").desc_nulls_last(), F.col("id").asc()], 10)
    return top.select("rank", "id", "name", "primary_type", "total_base_stats")


def type_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten primary types with the highest mean total base stats."""
    e = _entities(spark, data_dir)
    top = groups.group_leaderboard(e, "primary_type", "total_base_stats", 10, "n", "mean_total")
    return top.select("rank", "primary_type", "n", "mean_total")


def entity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity count, legendary count, missing habitats and mean totals and ratios."""
    e = _entities(spark, data_dir)
    return e.agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.coalesce(F.col("is_legendary"), F.lit(False))).alias("legendary"),
        F.count_if(F.col("habitat").isNull()).alias("no_habitat"),
        F.avg("total_base_stats").alias("mean_total"),
        F.avg("bmi_like").alias("mean_bmi"),
    )


def habitat_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity counts for every seen habitat and primary type pair, zeros included."""
    return groups.crosstab(_entities(spark, data_dir), "habitat", "primary_type")


# ---------------------------------------------------------------- speed vs weight


def speed_weight_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of weight on speed with r, p, slope standard error and equation."""
    return regression.linregress(_entities(spark, data_dir), "speed", "weight_hg")


def speed_weight_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and density of speed and of weight, over the entities that the line is fitted to."""
    fitted = _entities(spark, data_dir).where("speed IS NOT NULL AND weight_hg IS NOT NULL")
    return distribution.distributions(fitted, ["speed", "weight_hg"]).withColumnRenamed("column_name", "variable")


def speed_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted weight-on-speed line with its analytic 95% confidence band on 100 speeds."""
    return regression.regression_band(_entities(spark, data_dir), "speed", "weight_hg")


def speed_weight_band_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same band from bootstrap resamples of the entities (repeatable weights)."""
    return regression.bootstrap_band(_entities(spark, data_dir), "id", "speed", "weight_hg")


def entity_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the entity table as CSV, read it back and compare counts and the stat total."""
    from pryframe.sources.csv import roundtrip_check
    from pryframe.sources.workspace import materialize, work_path

    e = _entities(spark, data_dir)
    return roundtrip_check(e, path or work_path(spark, "entities_csv"), "total_base_stats")
