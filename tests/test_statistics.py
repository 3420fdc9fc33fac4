"""Quantiles, moments, correlation tests and regressions against NumPy and closed forms."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pryframe.functions.stats import betainc, t_quantile
from pryframe.operators import correlation, profile, regression
from pryframe.operators.quantiles import exact_quantiles, value_ranks
from pryframe.operators.smoothing import sequence_rows


@pytest.mark.parametrize("blocks", [None, 1, 50])
def test_exact_quantiles_match_numpy_with_hot_group(spark, blocks):
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.normal(size=3000).round(2)]
    rows += [("cold", float(v)) for v in rng.integers(0, 5, size=40)]
    rows += [("one", 3.5), ("nan", float("nan")), ("hot", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    q = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["k"], blocks=blocks)
    got = {r["k"]: r for r in q.collect()}
    assert "nan" not in got
    for k in ["hot", "cold", "one"]:
        vals = np.array([v for kk, v in rows if kk == k and v is not None and not math.isnan(v)])
        want = np.percentile(vals, [0, 25, 50, 90, 100])
        assert got[k]["n"] == len(vals)
        assert [got[k][f"_q{i}"] for i in range(5)] == pytest.approx(list(want))


def test_value_ranks_are_contiguous_across_blocks(spark):
    df = spark.createDataFrame([(float(i % 97),) for i in range(2000)], "v double")
    ranks = sorted((r["_lo"], r["_hi"], r["_w"]) for r in value_ranks(df, "v", blocks=8).collect())
    expected_lo = 0
    for lo, hi, w in ranks:
        assert lo == expected_lo and hi - lo + 1 == w
        expected_lo = hi + 1
    assert expected_lo == 2000


def test_moments_on_the_documented_example(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 3, 3, 10]], "x bigint")
    m = profile.moments(df).first()
    assert m["std"] == pytest.approx(3.271085, abs=1e-6)
    assert m["skew"] == pytest.approx(2.159962, abs=1e-6)
    assert m["kurt"] == pytest.approx(4.965499, abs=1e-6)
    d = profile.describe(df).first()
    assert (d["p25"], d["p50"], d["p75"]) == (2.0, 2.5, 3.0)
    assert profile.column_modes(df).first()["mode"] == "2"


def test_constant_and_short_columns(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, None), (5.0, None), (5.0, None)], "c double, s double")
    rows = {r["column_name"]: r for r in profile.moments(df).collect()}
    assert rows["c"]["skew"] == 0.0 and rows["c"]["kurt"] == 0.0
    assert rows["s"]["std"] is None and rows["s"]["skew"] is None


def test_p_values_match_closed_forms(spark):
    df = spark.createDataFrame([(0.5, 4), (0.8, 5), (None, 10), (0.3, 2)], "r double, n bigint")
    from pryframe.functions.stats import t_pvalue_from

    got = [r["p"] for r in df.select(t_pvalue_from(F.col("r"), F.col("n")).alias("p")).collect()]
    assert got[0] == pytest.approx(0.5)
    assert got[1] == pytest.approx(0.104088, abs=1e-6)
    assert got[2] is None and got[3] is None


def test_python_beta_and_t_quantile():
    assert betainc(1.0, 0.5, 0.75) == pytest.approx(0.5)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138851986, abs=1e-9)
    assert t_quantile(0.975, 1) == pytest.approx(12.7062047361747, abs=1e-8)


def test_pearson_pairwise_and_constant(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, None, 7.0), (4.0, 8.3, 7.0), (None, 1.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    res = {(r["x"], r["y"]): r for r in correlation.pearson_tests(df, [("a", "b"), ("a", "c")]).collect()}
    a = np.array([1.0, 2.0, 4.0])
    b = np.array([2.0, 4.1, 8.3])
    assert res[("a", "b")]["n"] == 3
    assert res[("a", "b")]["r"] == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert res[("a", "c")]["r"] is None


def test_ols_standardized_matches_numpy_and_min_norm(spark):
    rng = np.random.default_rng(3)
    x1 = rng.normal(size=200)
    x2 = rng.normal(size=200)
    x3 = 2 * x1
    y = 1.5 * x1 - 0.5 * x2 + rng.normal(scale=0.1, size=200) + 4
    df = spark.createDataFrame([tuple(map(float, t)) for t in zip(x1, x2, x3, y)], "x1 double, x2 double, x3 double, y double")
    fit = regression.ols_standardized(df, ["x1", "x2", "x3"], ["y"]).first()
    z = np.column_stack([(v - v.mean()) / v.std() for v in (x1, x2, x3)])
    want = np.linalg.lstsq(np.column_stack([z, np.ones(200)]), y, rcond=None)[0]
    assert fit["coefs"] == pytest.approx(list(want[:3]), abs=1e-8)
    assert fit["intercept"] == pytest.approx(y.mean())
    resid = y - np.column_stack([z, np.ones(200)]) @ want
    assert fit["r_squared"] == pytest.approx(1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_mediation_direct_effect_equals_two_predictor_fit(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    m = 0.6 * x + rng.normal(size=300)
    y = 0.3 * x + 0.4 * m + rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, t)) for t in zip(x, m, y)], "x double, m double, y double")
    res = regression.mediation(df, "x", "m", "y").first()
    z = np.column_stack([(x - x.mean()) / x.std(), (m - m.mean()) / m.std(), np.ones(300)])
    coef = np.linalg.lstsq(z, y, rcond=None)[0]
    assert res["direct"] == pytest.approx(coef[0])
    assert res["total"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert res["indirect"] == pytest.approx(res["total"] - res["direct"])


def test_approx_score_quartiles_meet_the_rank_bound(spark, mid_dir):
    import math

    from pryframe.plans import survey

    scores = survey.survey_scores(spark, mid_dir).toPandas()
    got = {r["variable"]: r for r in survey.approx_score_quartiles(spark, mid_dir).collect()}
    for v in survey.VARIABLES:
        col = scores[v].dropna().sort_values().to_numpy()
        n = len(col)
        assert got[v]["n"] == n
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            q = got[v][name]
            assert q in set(col)
            lo, hi = int((col < q).sum()) + 1, int((col <= q).sum())
            target = math.ceil(p * n)
            # Some rank the value occupies is within 1% of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quantiles_keep_null_groups_at_every_block_size(spark):
    rows = [(k, float(v)) for k in (None, "a", "b") for v in range(9)]
    df = spark.createDataFrame(rows, "k string, v double")
    for blocks in (1, 20):
        out = exact_quantiles(df, "v", [0.5], ["k"], ["median"], blocks=blocks).collect()
        assert sorted((r["k"] or "", r["n"], r["median"]) for r in out) == [("", 9, 4.0), ("a", 9, 4.0), ("b", 9, 4.0)]


def test_positions_of_a_large_table_follow_its_order(spark, scratch):
    n = 200_000
    spark.range(n).select(((F.col("id") * 7919) % n).alias("t")).coalesce(1).write.parquet(f"{scratch}/series")
    out = sequence_rows(spark.read.parquet(f"{scratch}/series"), ["t"], ranges=16)
    assert out.where(F.col("seq") != F.col("t") + 1).count() == 0 and out.count() == n


def test_bootstrap_band_repeats_and_covers_the_line(spark):
    rng = np.random.default_rng(12)
    x = rng.uniform(1e6, 1e6 + 50, 400)  # far from 0: squared sums must not lose the spread
    rows = [(i, float(a), float(3 * (a - 1e6) + rng.normal(0, 10))) for i, a in enumerate(x)]
    df = spark.createDataFrame([*rows, (None, None, 1.0)], "id long, x double, y double")
    first, again = (regression.bootstrap_band(df.repartition(n), "id", "x", "y", points=5, replicates=400).toPandas().sort_values("point") for n in (1, 6))
    assert np.allclose(first, again)
    exact = regression.regression_band(df, "x", "y", points=5).toPandas().sort_values("point")
    assert np.allclose(first.median_fit, exact.fit, atol=0.3) and (first.replicates == 400).all()
    assert np.allclose(first.upper - first.lower, exact.upper - exact.lower, rtol=0.25)
