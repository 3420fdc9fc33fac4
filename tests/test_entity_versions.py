"""Entity versions against the entity table of every moment, on a fetch log made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from pryframe.plans import entities, entity_versions

T0 = dt.datetime(2025, 1, 1, 12, 0)


def _log(spark):
    """Random attempts for three entities: good, broken and incomplete documents, some at one moment, some delivered twice."""
    rng = random.Random(5)
    rows = []
    for fetch in range(90):
        entity, kind = rng.randrange(3), rng.choice(["detail", "species"])
        if kind == "detail":
            body = {"id": entity, "name": f"n{entity}", "base_experience": 1, "height": rng.choice([4, 4, 5, 5, 5, None]), "weight": rng.choice([10, 20]), "types": [], "abilities": [], "stats": []}
        else:
            body = {"capture_rate": 3, "is_legendary": False, "habitat": rng.choice([None, {"name": "cave"}])}
        text = json.dumps(body)
        status = rng.choice([200, 200, 200, 503])
        rows.append((fetch, kind, f"https://api.example.invalid/x/{entity}/", status, T0 + dt.timedelta(minutes=rng.randrange(16)), rng.choice([text] * 8 + [text[:-3], "{}"])))
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "fetch_id long, resource string, url string, status int, fetched_at timestamp, body string").cache()


@pytest.mark.parametrize("span_seconds", [300, entity_versions.SPAN_SECONDS])
def test_versions_equal_the_table_of_every_moment(spark, span_seconds):
    log = _log(spark)
    found = [tuple(r) for r in entity_versions.versions(log, span_seconds).collect()]
    states = entities.fetched_documents(log)
    moments = sorted({r["fetched_at"] for r in log.select("fetched_at").collect()})
    expected, open_rows = [], {}
    for moment in moments:
        until = states.where(states["at.fetched_at"] <= moment).groupBy("entity_id").agg(*entities.latest_documents())
        now = {r["id"]: tuple(r)[:-1] for r in entities.flat_rows(until).where("reason IS NULL").collect()}
        for key in set(now) | set(open_rows):
            before = open_rows.get(key)
            if before and before[0] != now.get(key):
                expected.append((*before[0], before[1], moment))
                del open_rows[key]
            if key in now and key not in open_rows:
                open_rows[key] = (now[key], moment)
    expected += [(*row, since, None) for row, since in open_rows.values()]
    assert len(expected) > 10
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {r[:-2] for r in found if r[-1] is None} == {tuple(r) for r in entities.entity_table(log).collect()}
