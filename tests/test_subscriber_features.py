"""The finished subscriber table and its report, on subscribers made up for the tests."""

from __future__ import annotations

import datetime as dt

from pryframe.plans import subscribers
from pryframe.sources import workspace

T0 = dt.datetime(2025, 1, 1)
SCHEMA = (
    "user_id long, snapshot_at timestamp, age double, country string, signup_date string, last_active string, "
    "gender string, cancelled string, rejoined string, avg_watch_minutes double, plan string"
)
ROWS = [
    (1, T0, 30.0, "SE", "2024-01-01", "2024-01-11", "Female", "Yes", "No", 10.0, "basic"),
    (2, T0, 0.0, " se", "2024-01-02", "2024-01-12", "Male", "no", None, 20.0, None),
    (3, T0, float("nan"), "SE", "soon", "2024-01-13", None, "maybe", "No", 30.0, "family"),
    (4, T0, 50.0, "XX", "2024-01-03", "", "F", "Yes", "Yes", float("nan"), "basic"),
]


def test_feature_table_and_report(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{scratch}/subscribers.parquet")
    table = subscribers.subscriber_features(spark, scratch, folder=f"{scratch}/out")
    got = {r["user_id"]: tuple(r)[1:] for r in table.collect()}
    assert got == {
        1: ("SE", 30, 10, 2, 0, 1, 0, 1, "basic", 10.0, 10.0),
        2: ("SE", 30, 10, 1, 1, 0, None, 0, None, 20.0, 13.0),
        3: ("SE", 30, None, 0, -1, None, 0, 0, "family", 30.0, None),
        4: ("XX", 50, None, None, -1, 1, 1, 0, "basic", None, 13.0),
    }
    assert tuple(workspace.published(spark, f"{scratch}/out/report").first()) == (10.0, 0.25, 13.0)


def test_unread_values(spark):
    countries = spark.createDataFrame([("SE",)], "country_code string")
    found = subscribers.unread_values(spark.createDataFrame(ROWS, SCHEMA), countries).collect()
    assert {tuple(r) for r in found} == {
        ("signup_date", "soon", 1), ("last_active", "", 1), ("gender", "F", 1), ("cancelled", "maybe", 1), ("country", "XX", 1)
    }


def test_retention_falls_only_on_days_with_losses(spark):
    def user(i, days, left, plan="basic"):
        end = (dt.date(2024, 1, 1) + dt.timedelta(days=days)).isoformat() if days is not None else "soon"
        return (i, T0, 30.0, "SE", "2024-01-01", end, None, "Yes" if left else "No", "No", 1.0, plan)

    rows = [user(1, 0, True), user(2, 3, False), user(3, 3, True), user(4, 5, True), user(5, 9, False), user(6, None, True), user(7, -1, True)]
    rows += [user(8, 4, False, "family"), user(9, 2, True, None)]
    found = subscribers.retention_curve(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {(r["plan"], r["tenure_days"]): (r["at_risk"], r["lost"], round(r["retained"], 9)) for r in found}
    assert got == {("basic", 0): (5, 1, 0.8), ("basic", 3): (4, 1, 0.6), ("basic", 5): (2, 1, 0.3), (None, 2): (1, 1, 0.0)}
