"""Column profiling, cleaning and distribution operators on small hand-built tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pryframe.operators import clean, distribution, profile


@pytest.fixture()
def mixed(spark):
    rows = [
        (1, "a", 1.5, True, "x"),
        (2, "b", float("nan"), False, "x"),
        (3, "b", None, None, " x"),
        (4, None, 3.0, True, "X"),
        (5, "c", 3.0, True, None),
    ]
    return spark.createDataFrame(rows, "id bigint, code string, val double, flag boolean, txt string")


def test_missing_counts_treat_nan_as_missing(mixed):
    got = {r["column_name"]: (r["missing"], r["present"]) for r in profile.missing_counts(mixed).collect()}
    assert got == {"id": (0, 5), "code": (1, 4), "val": (2, 3), "flag": (1, 4), "txt": (1, 4)}


def test_distinct_counts_compare_text_exactly(mixed):
    got = {r["column_name"]: r["distinct"] for r in profile.distinct_counts(mixed).collect()}
    assert got == {"id": 5, "code": 3, "val": 2, "flag": 2, "txt": 3}


def test_modes_and_domains(mixed):
    modes = {r["column_name"]: (r["mode"], r["mode_count"]) for r in profile.column_modes(mixed).collect()}
    assert modes["code"] == ("b", 2)
    assert modes["val"] == ("3.0", 2)
    assert modes["flag"] == ("true", 3)
    assert modes["id"] == ("1", 1)
    dom = sorted((r["column_name"], r["ordinal"], r["value"]) for r in profile.value_domains(mixed).collect())
    assert ("flag", 1, "false") in dom and ("flag", 2, "true") in dom
    assert [v for c, _, v in dom if c == "txt"] == [" x", "X", "x"]


def test_column_decisions(spark):
    rows = [(1, "k1", "same", None, 1.0), (2, "k2", "same", None, 2.0), (3, None, "same", None, 2.0)]
    df = spark.createDataFrame(rows, "n bigint, key string, c string, e string, v double")
    got = {r["column_name"]: (r["dropped"], r["reason"]) for r in clean.column_decisions(df).collect()}
    assert got["n"] == (False, None)
    assert got["key"] == (False, None)
    assert got["c"] == (True, "constant")
    assert got["e"] == (True, "constant")
    assert got["v"] == (False, None)


def test_bin_rare_categories_keeps_exact_threshold(spark):
    rows = [("a",)] * 19 + [("b",)] + [(None,)] * 3
    df = spark.createDataFrame(rows, "c string")
    out = [r["c"] for r in clean.bin_rare_categories(df, ["c"], 0.05).collect()]
    assert out.count("a") == 19 and out.count("b") == 1 and out.count(None) == 3
    rows = [("a",)] * 20 + [("b",)]
    out = [r["c"] for r in clean.bin_rare_categories(spark.createDataFrame(rows, "c string"), ["c"], 0.05).collect()]
    assert out.count("Other") == 1


def test_cut_is_right_closed(spark):
    df = spark.createDataFrame([(5.0,), (8.0,), (8.5,), (9.0,), (10.0,), (11.5,), (None,)], "x double")
    got = [r["b"] for r in df.select(clean.cut(F.col("x"), [5, 8, 9, 11], ["L", "M", "H"]).alias("b")).collect()]
    assert got == [None, "L", "M", "M", "H", None, None]


def test_histogram_matches_numpy_auto_bins(spark):
    rng = np.random.default_rng(11)
    vals = np.round(rng.lognormal(13, 0.8, size=500), 0)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "s double")
    got = sorted((r["bin"], r["lo"], r["hi"], r["n"]) for r in distribution.histogram(df, "s").collect())
    edges = np.histogram_bin_edges(vals, bins="auto")
    counts, _ = np.histogram(vals, bins=edges)
    assert len(got) == len(counts)
    assert [g[3] for g in got] == list(counts)
    assert sum(g[3] for g in got) == 500


def test_distributions_of_many_columns_equal_numpy(spark):
    rng = np.random.default_rng(11)
    columns = {
        "normal": rng.normal(50, 9, 900), "skewed": rng.lognormal(0, 1.5, 900), "count": rng.integers(0, 12, 900).astype(float),
        "flag": rng.integers(0, 2, 900).astype(float), "same": np.full(900, 7.0), "none": np.full(900, np.nan),
    }
    columns["skewed"][::9] = np.nan
    rows = [tuple(float(c[i]) for c in columns.values()) for i in range(900)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    out = distribution.distributions(df, list(columns), skip_binary=True).toPandas().sort_values("point")
    assert set(out.column_name) == {"normal", "skewed", "count", "same"}
    for name, part in out.groupby("column_name"):
        values = columns[name][~np.isnan(columns[name])]
        bins, density = part[part.kind == "histogram"], part[part.kind == "density"]
        if name != "count":  # NumPy widens the bins of whole numbers to 1
            edges = np.histogram_bin_edges(values, "auto")
            assert np.array_equal(bins.value, np.histogram(values, edges)[0]) and (name == "same" or np.allclose(bins.x, edges[:-1]))
        assert bins.value.sum() == len(values) and bins.x_end.notna().all() and density.x_end.isna().all()
        if name == "same":
            assert density.empty
            continue
        h = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        want = np.exp(-0.5 * ((grid[:, None] - values) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
        assert np.allclose(density.x, grid) and np.allclose(density.value, want)


def test_constant_histogram_has_one_bin(spark):
    df = spark.createDataFrame([(2.0,)] * 4, "s double")
    got = distribution.histogram(df, "s").collect()
    assert len(got) == 1 and got[0]["n"] == 4


def test_kde_matches_formula(spark):
    vals = np.array([1.0, 2.0, 2.0, 3.5, 7.0])
    df = spark.createDataFrame([(float(v),) for v in vals], "s double")
    got = sorted((r["point"], r["x"], r["density"]) for r in distribution.kde(df, "s", 200).collect())
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    for point, x, d in got[::37]:
        want = np.exp(-0.5 * ((x - vals) / h) ** 2).sum() / (len(vals) * h * math.sqrt(2 * math.pi))
        assert d == pytest.approx(want)
    assert got[0][1] == 1.0 and got[-1][1] == 7.0 and len(got) == 200


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = profile.box_stats(df, ["x"]).first()
    q1, q3 = np.percentile(vals, [25, 75])
    assert r["q1"] == q1 and r["q3"] == q3
    assert r["upper_whisker"] == 5.0 and r["lower_whisker"] == 1.0 and r["outliers"] == 1


def test_latest_unique_delivery(spark):
    rows = [
        (1, 10, "a"), (1, 10, "a"),  # exact repeat counts once
        (2, 5, "old"), (2, 9, "new"),  # latest wins
        (3, 7, "x"), (3, 7, "y"),  # tied different rows: dropped
    ]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v string")
    got = sorted(tuple(r) for r in clean.latest_unique_delivery(df, "k", "t").collect())
    assert got == [(1, 10, "a"), (2, 9, "new")]


def test_rows_that_swap_a_value_and_a_null_are_different_deliveries(spark):
    df = spark.createDataFrame([(1, 3, None, "x"), (1, 3, "x", None), (2, 3, None, "x"), (2, 3, None, "x")], "k bigint, t bigint, v string, w string")
    assert [tuple(r) for r in clean.latest_unique_delivery(df, "k", "t").collect()] == [(2, 3, None, "x")]


def test_approx_distinct_within_bound_and_exact_when_small(spark, mid_dir):
    from pryframe.plans.catalog import approx_distinct_counts
    from pryframe.sources.parquet import load_table

    got = {(r["table_name"], r["column_name"]): (r["approx_distinct"], r["exact_rows"])
           for r in approx_distinct_counts(spark, mid_dir).collect()}
    within, total = 0, 0
    for table in ("roster", "survey_responses"):
        df = load_table(spark, mid_dir, table)
        rows = df.count()
        exact = df.agg(*[F.count_distinct(F.nanvl(F.col(c), F.lit(None)) if dict(df.dtypes)[c] == "double" else F.col(c)).alias(c)
                         for c in df.columns]).first()
        for c in df.columns:
            est, n = got[(table, c)]
            assert n == rows
            if exact[c] < 100:
                assert est == exact[c], (table, c)
            total += 1
            within += abs(est - exact[c]) <= 0.05 * exact[c]
    assert within >= 0.95 * total
