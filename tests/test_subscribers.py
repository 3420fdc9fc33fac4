"""Subscriber cleaning rules and the blocked smoothing scan."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pryframe.functions.text import parse_datetime, whole_days_between
from pryframe.operators import smoothing
from pryframe.plans import subscribers


def test_parse_datetime_forms(spark):
    texts = ["2024-01-05", " 2024-01-05 10:11:12\t", "2024-01-05T10:11:12", "01/02/2023", "2025-13-45",
             "0000-00-00", "unknown", "", None, "2024-02-30", "2024-1-5"]
    got = [r["t"] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(parse_datetime(F.col("s")).alias("t")).collect()]
    assert got[:4] == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5, 10, 11, 12),
                       dt.datetime(2023, 1, 2)]
    assert got[4:] == [None] * 7


def test_whole_days_floor(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(whole_days_between(F.col("a"), F.col("b")).alias("f"), whole_days_between(F.col("b"), F.col("a")).alias("r")).first()
    assert (r["f"], r["r"]) == (0, -1)


def snapshot(uid, day, **kw):
    base = dict(age=30.0, country="FR", signup_date="2024-01-01", last_active="2024-02-01", gender="Female",
                cancelled="Yes", rejoined="No", avg_watch_minutes=10.0, plan="basic")
    base.update(kw)
    return (uid, dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), base["age"], base["country"], base["signup_date"],
            base["last_active"], base["gender"], base["cancelled"], base["rejoined"], base["avg_watch_minutes"], base["plan"])


SCHEMA = ("user_id bigint, snapshot_at timestamp, age double, country string, signup_date string, last_active string, "
          "gender string, cancelled string, rejoined string, avg_watch_minutes double, plan string")


def test_clean_and_flags(spark):
    rows = [
        snapshot(1, 1, age=20.0), snapshot(1, 2, age=0.0),  # latest snapshot has the sentinel age
        snapshot(2, 1, age=40.0, country=" fr"),
        snapshot(3, 1, age=float("nan"), country="de", gender=" male ", cancelled="Y"),
        snapshot(4, 1, age=50.0, country="DE"), snapshot(4, 1, age=51.0, country="DE"),  # tied: dropped
        snapshot(5, 1, age=None, country="", rejoined="no"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    c = {r["user_id"]: r for r in subscribers.clean_subscribers(df).collect()}
    assert sorted(c) == [1, 2, 3, 5]
    assert c[1]["age"] is None and c[1]["age_filled"] == 40 and c[2]["country"] == "FR"
    assert c[3]["country"] == "DE" and c[3]["age_filled"] == 40  # DE has no usable age: overall median of 40
    assert c[5]["country"] is None and c[5]["tenure_days"] == 31
    f = {r["user_id"]: r for r in subscribers.subscriber_flag_table(df).collect()}
    assert (f[3]["gender_code"], f[3]["cancelled_flag"], f[3]["churn_risk"]) == (1, None, 0)
    assert (f[1]["gender_code"], f[1]["churn_risk"]) == (0, 1)


def test_cleaned_rows_are_not_shuffled_again_for_their_ages(spark):
    """Finding the latest snapshots is the only shuffle that whole rows go through."""
    rows = [snapshot(1, 1, age=20.0), snapshot(1, 2, age=None), snapshot(2, 1, age=40.0), snapshot(3, 1, age=0.0, country=None), snapshot(3, 1, age=0.0, country=None)]
    cleaned = subscribers.clean_subscribers(spark.createDataFrame(rows, SCHEMA))
    assert {r["user_id"]: (r["country"], r["age_filled"]) for r in cleaned.collect()} == {1: ("FR", 40), 2: ("FR", 40), 3: (None, 40)}
    assert "Exchange hashpartitioning" not in cleaned._jdf.queryExecution().executedPlan().toString()
    assert subscribers.clean_subscribers(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_smoothing(xs, alpha):
    s, out = None, []
    for x in xs:
        if x is not None and not np.isnan(x):
            s = x if s is None else alpha * x + (1 - alpha) * s
        out.append(s)
    return out


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_blocked_smoothing_equals_the_loop(spark, block_rows):
    rng = np.random.default_rng(1)
    n = 300
    ts = rng.integers(0, 40, size=n)
    xs = [None, None] + [None if rng.random() < 0.2 else float(v) for v in rng.normal(30, 5, size=n - 2)]
    rows = [(int(i), int(t), x) for i, (t, x) in enumerate(zip(ts, xs))]
    df = spark.createDataFrame(rows, "id bigint, t bigint, x double").repartition(4)
    got = smoothing.exponential_smoothing(df, "x", ["t", "id"], ["id"], 0.3, block_rows=block_rows).collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    want = dict(zip([r[0] for r in order], plain_smoothing([r[2] for r in order], 0.3)))
    seqs = {r["id"]: r["seq"] for r in got}
    assert sorted(seqs.values()) == list(range(1, n + 1))
    for r in got:
        assert (r["smoothed"] is None) == (want[r["id"]] is None)
        if r["smoothed"] is not None:
            assert r["smoothed"] == pytest.approx(want[r["id"]])
    final = smoothing.final_smoothed(df, "x", ["t", "id"], 0.3, block_rows=block_rows).first()
    assert final["n"] == n and final["final_value"] == pytest.approx(want[order[-1][0]])


def test_smoothing_example(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "t bigint, x double")
    got = [r["smoothed"] for r in smoothing.exponential_smoothing(df, "x", ["t"], ["t"], 0.3).orderBy("seq").collect()]
    assert got == pytest.approx([10.0, 13.0, 18.1])


def test_sequence_rows_splits_a_hot_value_and_puts_nulls_last(spark):
    from pryframe.operators.smoothing import sequence_rows

    # A third of the rows share one timestamp; a few have none.
    rows = [(1 if i % 3 == 0 else (None if i % 17 == 0 else i), i) for i in range(600)]
    df = spark.createDataFrame(rows, "t long, k long")
    got = [(r["t"], r["k"], r["seq"]) for r in sequence_rows(df, ["t", "k"], ranges=7).orderBy("seq").collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert [(t, k) for t, k, _ in got] == want
    assert [s for _, _, s in got] == list(range(1, 601))


@pytest.mark.parametrize("alpha", [0.001, 0.3, 1.0])
def test_closed_form_equals_the_loop(alpha):
    rng = np.random.default_rng(4)
    for size in (1, 63, 64, 65, 9000):
        values = np.where(rng.random(size) < 0.2, np.nan, rng.normal(100, 30, size))
        want = [np.nan if v is None else v for v in plain_smoothing([None if np.isnan(v) else v for v in values], alpha)]
        assert np.allclose(smoothing._smoothed(values, None, alpha), want, rtol=1e-9, equal_nan=True)
        carried = smoothing._smoothed(values[size // 2 :], want[size // 2 - 1] if size > 1 else None, alpha)
        assert np.allclose(carried, want[size // 2 :], rtol=1e-9, equal_nan=True)
