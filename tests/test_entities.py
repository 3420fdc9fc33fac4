"""Entity flattening, rejects and fetch outcomes on a small made-up fetch log."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from pryframe.plans import entities, fetch_audit
from pryframe.sources import workspace

BASE = "https://api.example.invalid/v2"
T0 = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def detail(i, **over):
    d = {
        "id": i, "name": f"n{i}", "base_experience": 10, "height": 4, "weight": 32,
        "types": [{"slot": 1, "type": {"name": "leaf"}}, {"slot": 2, "type": {"name": "rock"}}],
        "abilities": [{"is_hidden": False, "slot": 1, "ability": {"name": "a1"}},
                      {"is_hidden": True, "slot": 3, "ability": {"name": "a2"}}],
        "stats": [{"base_stat": v, "effort": 0, "stat": {"name": n}}
                  for n, v in zip(entities.STAT_NAMES, [1, 2, 3, 4, 5, 6])],
    }
    d.update(over)
    return {k: v for k, v in d.items() if v != "ABSENT"}


def species(i, **over):
    s = {"id": i, "name": f"n{i}", "capture_rate": 45, "is_legendary": False, "habitat": {"name": "cave", "url": "u"}}
    s.update(over)
    return {k: v for k, v in s.items() if v != "ABSENT"}


def row(fid, i, res, status=200, body=None, minutes=0, attempt=1, run=1, url=None):
    path = "creature" if res == "detail" else "creature-species"
    return (fid, run, res, f"n{i}", url or f"{BASE}/{path}/{i}/", attempt, status, None if status == 200 else f"HTTP {status}",
            T0 + dt.timedelta(minutes=minutes), body)


SCHEMA = ("fetch_id bigint, run_id bigint, resource string, entity_name string, url string, attempt int, status int, "
          "error string, fetched_at timestamp, body string")


@pytest.fixture()
def log(spark):
    rows = [
        row(1, 1, "detail", body=json.dumps(detail(1, base_experience=None))),
        row(2, 1, "species", body=json.dumps(species(1))),
        # Entity 2: a newer detail replaces the old one; the newest copy is truncated and ignored.
        row(3, 2, "detail", body=json.dumps(detail(2, weight=10))),
        row(4, 2, "detail", body=json.dumps(detail(2, weight=20)), minutes=5),
        row(5, 2, "detail", body=json.dumps(detail(2, weight=30))[:40], minutes=9),
        row(6, 2, "species", body=json.dumps(species(2, habitat=None))),
        row(6, 2, "species", body=json.dumps(species(2, habitat=None))),  # re-delivered copy
        # Entity 3: only failures for the detail.
        row(7, 3, "detail", status=503, body="<html>busy</html>"),
        row(8, 3, "species", body=json.dumps(species(3))),
        # Entity 4: species lacks habitat.
        row(9, 4, "detail", body=json.dumps(detail(4))),
        row(10, 4, "species", body=json.dumps(species(4, habitat="ABSENT"))),
        # Entity 5: null height, two slot-1 types, a repeated stat and a missing stat.
        row(11, 5, "detail", body=json.dumps(detail(5, height=None))),
        row(12, 5, "species", body=json.dumps(species(5))),
        row(13, 6, "detail", body=json.dumps(detail(
            6, height=0,
            types=[{"slot": 1, "type": {"name": "first"}}, {"slot": 1, "type": {"name": "second"}}],
            stats=[{"base_stat": 9, "effort": 0, "stat": {"name": "hp"}}, {"base_stat": 11, "effort": 0, "stat": {"name": "hp"}}],
            abilities=[{"is_hidden": False, "slot": 1, "ability": {"name": "only"}}],
        ))),
        row(14, 6, "species", body=json.dumps(species(6))),
        # Entity 7: no species fetch at all.
        row(15, 7, "detail", body=json.dumps(detail(7))),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_entity_rows(log):
    got = {r["id"]: r for r in entities.entity_table(log).collect()}
    assert sorted(got) == [1, 2, 6]
    assert got[1]["base_experience"] == 0
    assert got[1]["bmi_like"] == pytest.approx(32 / 16)
    assert got[1]["total_base_stats"] == 21
    assert (got[1]["primary_type"], got[1]["secondary_type"]) == ("leaf", "rock")
    assert got[2]["weight_hg"] == 20 and got[2]["habitat"] is None
    assert got[6]["primary_type"] == "second" and got[6]["secondary_type"] is None
    assert got[6]["hp"] == 11 and got[6]["attack"] == 0 and got[6]["bmi_like"] == 0.0
    assert (got[6]["ability_1"], got[6]["ability_2"]) == ("only", None)


def test_rejects_cover_every_other_id(log):
    rej = {r["entity_id"]: r["reason"] for r in entities.entity_rejects_of(log).collect()}
    assert rej == {3: "no_detail", 4: "missing:habitat", 5: "null:height", 7: "no_species"}
    ok = {r["id"] for r in entities.entity_table(log).collect()}
    seen = {int(r["url"].split("/")[-2]) for r in log.select("url").collect()}
    assert ok.isdisjoint(rej) and ok | set(rej) == seen


def test_no_plan_sorts_bodies(log):
    plan = entities.entity_states(log)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange" in line or "Sort" in line]
    assert shuffled and not any("body" in line for line in shuffled)


def test_rebuilt_table_replaces_the_old_one(spark, log, scratch):
    def build(rows, name):
        rows.write.parquet(f"{scratch}/{name}/api_fetches.parquet")
        return entities.entity_table_build(spark, f"{scratch}/{name}", folder=f"{scratch}/out")

    first = build(log.where("fetch_id < 13"), "early")
    assert {r["id"] for r in workspace.published(spark, f"{scratch}/out/table").collect()} == {1, 2}
    # A run that stops between its two tables publishes only a quarantine.
    workspace.publish(spark.createDataFrame([(1, "stopped")], "entity_id long, reason string"), f"{scratch}/out/quarantine")
    assert sorted(r["id"] for r in build(log, "late").collect()) == [1, 2, 6]
    assert sorted(r["id"] for r in workspace.published(spark, f"{scratch}/out/table").collect()) == [1, 2, 6]
    assert {r["entity_id"] for r in workspace.published(spark, f"{scratch}/out/quarantine").collect()} == {3, 4, 5, 7}
    assert {r["id"] for r in first.collect()} == {1, 2}


def test_reconciliation_covers_every_name(spark, log):
    listing = spark.createDataFrame([("N1",), ("n1",), ("n3",), ("ghost",), (None,)], "entity_name string")
    extra = spark.createDataFrame([row(90, 2, "detail", url=f"{BASE}/creature/x/")], SCHEMA).withColumn("entity_name", F.lit("Lost"))
    got = {r["entity_name"]: tuple(r)[1:] for r in fetch_audit.reconcile_listing(listing, log.union(extra)).collect()}
    assert got == {
        "n1": (2, "built", 1, None), "n2": (0, "built", 2, None), "n3": (1, "rejected", 3, "no_detail"),
        "n4": (0, "rejected", 4, "missing:habitat"), "n5": (0, "rejected", 5, "null:height"), "n6": (0, "built", 6, None),
        "n7": (0, "rejected", 7, "no_species"), "ghost": (1, "not_fetched", None, None), "lost": (0, "not_fetched", None, None),
    }


def test_drift_finds_values_that_changed_back(spark):
    def seen(fid, i, run, value, minutes):
        return row(fid, i, "detail", body=json.dumps(detail(i, base_experience=value)), minutes=minutes)[:1] + (run,) + row(
            fid, i, "detail", body=json.dumps(detail(i, base_experience=value)), minutes=minutes)[2:]

    rows = [
        seen(1, 1, 9, 5, 0), seen(2, 1, 3, 7, 10), seen(3, 1, 4, 5, 20),  # changed and back; runs in order of time, not id
        seen(4, 2, 1, 5, 0), seen(5, 2, 1, 6, 5), seen(6, 2, 2, 6, 9),  # changed within a run only
        seen(7, 3, 1, None, 0), seen(8, 3, 2, "ABSENT", 5),  # null and absent are both 0
        seen(9, 4, 1, None, 0), seen(10, 4, 2, 3, 5),
    ]
    log = spark.createDataFrame(rows + rows[:4], SCHEMA)  # with repeated deliveries
    got = {r["entity_id"]: (r["runs"], r["first_value"], r["latest_value"]) for r in fetch_audit.value_drift(log).collect()}
    assert got == {1: (3, 5, 5), 4: (2, 0, 3)}


def test_fetch_outcomes(spark):
    rows = [
        row(1, 1, "detail", status=429, attempt=1, body=None),
        row(2, 1, "detail", status=503, attempt=2, minutes=1, body=None),
        row(3, 1, "detail", status=200, attempt=3, minutes=2, body="{\"id\": 1}"),
        row(4, 2, "detail", status=500, attempt=1, body=None),
        row(5, 2, "detail", status=500, attempt=2, body=None),
        row(6, 2, "detail", status=500, attempt=3, body=None),
        row(7, 2, "detail", status=500, attempt=4, body=None),
        row(8, 3, "detail", status=200, attempt=1, body="{\"id\": 3"),
    ]
    got = {r["url"].split("/")[-2]: r for r in entities.fetch_outcomes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got["1"]["attempts"], got["1"]["final_status"], got["1"]["succeeded"], got["1"]["exhausted"]) == (3, 200, True, False)
    assert (got["2"]["attempts"], got["2"]["exhausted"], got["2"]["succeeded"]) == (4, True, False)
    assert got["3"]["succeeded"] is False


def test_listing_keeps_latest_good_copy(spark):
    def page(names):
        return json.dumps({"count": 3, "next": None, "previous": None,
                           "results": [{"name": n, "url": u} for n, u in names]})

    rows = [
        (1, 1, "u", 0, 50, 503, T0, None),
        (2, 1, "u", 0, 50, 200, T0 + dt.timedelta(minutes=1), page([("a", f"{BASE}/creature/1/"), ("b", f"{BASE}/creature/2//")])),
        (3, 1, "u", 0, 50, 200, T0 + dt.timedelta(minutes=2), page([("A", f"{BASE}/creature/1/"), ("é", f"{BASE}/creature/2/?lang=fr")])),
        (4, 1, "u", 50, 50, 200, T0, json.dumps({"count": 3})),
    ]
    df = spark.createDataFrame(rows, "page_fetch_id bigint, run_id bigint, request_url string, page_offset bigint, "
                                     "page_limit int, status int, fetched_at timestamp, body string")
    got = [tuple(r) for r in entities.listing_entries(df).orderBy("pos").collect()]
    assert got == [(0, 0, 0, "A", f"{BASE}/creature/1/", 1), (0, 1, 1, "é", f"{BASE}/creature/2/?lang=fr", None)]
    assert {r["page_fetch_id"] for r in entities.listing_rejects(df).collect()} == {1, 4}


def test_retry_cost_counts_and_linear_wait(spark):
    from pryframe.plans.entities import retry_cost

    # Made-up request outcomes: one clean, one retried twice, one exhausted after four attempts.
    outcomes = spark.createDataFrame(
        [(1, "detail", "u1", 1, True, False), (1, "detail", "u2", 3, True, False), (1, "detail", "u3", 4, False, True),
         (2, "species", "u4", 1, False, False)],
        "run_id bigint, resource string, url string, attempts int, succeeded boolean, exhausted boolean",
    )
    got = {(r["run_id"], r["resource"]): tuple(r)[2:] for r in retry_cost(outcomes).collect()}
    assert got[(1, "detail")][:4] == (3, 2, 1, 2)
    assert abs(got[(1, "detail")][4] - 0.8 * (0 + 3 + 6)) < 1e-9
    assert got[(2, "species")] == (1, 0, 0, 0, 0.0)


def test_listing_rejects_and_entries_on_odd_pages(spark):
    import datetime as dt

    from pryframe.plans.entities import listing_entries, listing_rejects

    t = dt.datetime(2024, 1, 1)
    good = '{"count": 2, "results": [{"name": "a", "url": "https://x.test/v2/creature/7/"}, {"name": "b", "url": "https://x.test/v2/creature/8/?lang=xx"}]}'
    # Made-up page log: a throttled try, an HTML error page, a body without results,
    # a NULL body, a JSON array and finally the good copy of offset 0.
    pages = spark.createDataFrame(
        [
            (1, 0, 429, None, t), (2, 0, 503, "<html>busy</html>", t), (3, 0, 200, '{"count": 2}', t),
            (4, 50, 200, None, t), (5, 50, 200, "[1, 2]", t), (6, 0, 200, good, t + dt.timedelta(seconds=1)),
        ],
        "page_fetch_id bigint, page_offset bigint, status int, body string, fetched_at timestamp",
    )
    rejected = {r["page_fetch_id"]: r["status"] for r in listing_rejects(pages).collect()}
    assert rejected == {1: 429, 2: 503, 3: 200, 4: 200, 5: 200}
    got = sorted((r["page_offset"], r["pos"], r["entity_name"], r["entity_id"]) for r in listing_entries(pages).collect())
    assert got == [(0, 0, "a", 7), (0, 1, "b", None)]
