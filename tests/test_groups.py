"""Group, reshape and ordering operators on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from pryframe.operators import clean, groups


def test_row_percent_and_empty_rows(spark):
    cells = spark.createDataFrame(
        [("a", "x", 3), ("a", "y", 1), ("b", "x", 0), ("b", "y", 0)], "r string, c string, n bigint"
    )
    got = {(r["r"], r["c"]): r["percent"] for r in groups.row_percent(cells, "r").collect()}
    assert got == {("a", "x"): 75.0, ("a", "y"): 25.0, ("b", "x"): None, ("b", "y"): None}


def test_relative_lift_against_baseline(spark):
    long = spark.createDataFrame(
        [("low", "v", 8.8), ("high", "v", 9.5), ("low", "w", 0.0), ("high", "w", 1.0), ("mid", "v", None)],
        "band string, variable string, mean double",
    )
    got = {(r["band"], r["variable"]): r["lift_percent"] for r in groups.relative_lift(long, "band", "low").collect()}
    assert abs(got[("high", "v")] - 7.954545) < 1e-6
    assert got[("low", "v")] == 0.0
    assert got[("high", "w")] is None and got[("mid", "v")] is None


def test_transpose_summary(spark):
    bands = spark.createDataFrame([("L", 1.0, 2.0), ("H", 3.0, None)], "band string, a double, b double")
    got = [tuple(r) for r in groups.transpose_summary(bands, "band", ["a", "b"], ["L", "M", "H"], ["low", "mid", "high"])
           .orderBy("position").collect()]
    assert got == [(1, "a", 1.0, None, 3.0), (2, "b", 2.0, None, None)]


def test_sort_rows_puts_missing_last_both_ways_and_append_keeps_duplicates(spark):
    df = spark.createDataFrame([(2,), (None,), (1,), (2,)], "v int")
    assert [r[0] for r in groups.sort_rows(df, ["v"]).collect()] == [1, 2, 2, None]
    assert [r[0] for r in groups.sort_rows(df, ["v"], False).collect()] == [2, 2, 1, None]
    both = groups.append_batches(df, df.withColumn("w", F.lit(1)))
    assert both.count() == 8 and both.columns == ["v", "w"]


def test_group_means_and_stats_drop_null_keys(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), ("b", None)], "k string, x double")
    means = {r["k"]: r["x"] for r in groups.group_means(df, "k", ["x"]).collect()}
    assert means == {"a": 2.0, "b": None}
    stats = {r["k"]: (r["x_mean"], r["x_std"], r["x_count"]) for r in groups.group_stats(df, "k", ["x"]).collect()}
    assert stats["a"] == (2.0, 2 ** 0.5, 2) and stats["b"] == (None, None, 0)


def test_conform_schema_prep_pipeline_and_recency(spark):
    df = spark.createDataFrame([(1, "x")], "id int, extra string")
    out = clean.conform_schema(df, spark.createDataFrame([], "id bigint, name string").schema)
    assert out.dtypes == [("id", "bigint"), ("name", "string")] and out.first() == (1, None)

    piped = clean.prep_pipeline(df, lambda d: d.withColumn("y", F.lit(2)), lambda d: d.drop("extra"))
    assert piped.columns == ["id", "y"]

    t = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 3, 1, 0)), (2, dt.datetime(2024, 1, 1, 23, 0)), (3, None)],
        "k int, ts timestamp_ntz",
    )
    got = {r["k"]: r["recency_days"] for r in clean.recency_days(t, "ts").collect()}
    assert got == {1: 0, 2: 1, 3: None}
