"""Correlation, trend-line and cohort-comparison operators.

Every operator computes all of its pairs in one aggregate over the rows; only the
small per-pair results are reshaped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pryframe.functions.stats import comoments, pearson_from, t_pvalue_from, t_stat_from


def _pair_table(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (x, y) pair with its pairwise-complete co-moments.

    Every input row is unpivoted into one ``(pair, x, y)`` row per pair and a single
    keyed aggregate computes the co-moments, so the aggregation buffer stays small
    however many pairs there are (one wide aggregate with a buffer per pair defeats
    code generation) and partial aggregates combine map-side to one row per pair
    and partition.  Returns ``_pair, x, y, n, mx, my, sxx, syy, sxy``; a pair with
    no complete rows has n = 0.
    """
    spark = df.sparkSession
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pair"), F.col(f"`{x}`").cast("double").alias("_x"),
                 F.col(f"`{y}`").cast("double").alias("_y"))
        for i, (x, y) in enumerate(pairs)
    ])))
    g = long.groupBy("_pair").agg(*comoments("_x", "_y", "m"))
    names = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)], "_pair int, x string, y string")
    j = names.join(g, "_pair", "left")
    return j.select(
        "_pair", "x", "y", F.coalesce(F.col("m_n"), F.lit(0)).cast("bigint").alias("n"),
        *[F.col(f"m_{k}").alias(k) for k in ("mx", "my", "sxx", "syy", "sxy")],
    )


def pearson_tests(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per pair: n, r, t statistic and two-sided p-value over pairwise-complete rows."""
    t = _pair_table(df, pairs)
    r = pearson_from(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    out = t.select("_pair", "x", "y", "n", r.alias("r"))
    return out.select(
        "_pair", "x", "y", "n", "r",
        t_stat_from(F.col("r"), F.col("n")).alias("t_stat"),
        t_pvalue_from(F.col("r"), F.col("n")).alias("p_value"),
    ).drop("_pair")


def trend_lines(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per pair: least-squares line ``y = slope * x + intercept``; NULL for n < 2 or constant x."""
    t = _pair_table(df, pairs)
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return t.select(
        "_pair", "x", "y", "n", slope.alias("slope"), F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
    ).drop("_pair")


def grouped_trend_lines(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """The same least-squares line fitted separately in each group (NULL group dropped)."""
    m = df.where(F.col(f"`{by}`").isNotNull()).groupBy(F.col(f"`{by}`")).agg(*comoments(x, y, "g"))
    ok = (F.col("g_n") >= 2) & (F.col("g_sxx") > 0)
    slope = F.when(ok, F.col("g_sxy") / F.col("g_sxx"))
    return m.select(
        F.col(f"`{by}`"),
        F.col("g_n").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("g_my") - slope * F.col("g_mx")).alias("intercept"),
    )


def rank_correlates(df: DataFrame, factors: Sequence[str], target: str) -> DataFrame:
    """r, t and p of each factor against the target, ranked by signed r descending (NULL last)."""
    res = pearson_tests(df, [(f, target) for f in factors])
    # The result has one row per factor: a tiny table, ordered by one window.
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("x"))
    return res.select(
        F.row_number().over(w).alias("rank"),
        F.col("x").alias("factor"),
        F.col("y").alias("target"),
        "n",
        "r",
        "t_stat",
        "p_value",
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson matrix in long form ``(row_var, col_var, n, r)``; the upper triangle is
    aggregated once and mirrored."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    t = _pair_table(df, pairs)
    diag = F.col("x") == F.col("y")
    r = F.when(diag, F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.lit(1.0))).otherwise(
        pearson_from(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    )
    cell = t.select("x", "y", "n", r.alias("r"))
    mirrored = F.when(diag, F.array(F.struct(F.col("x").alias("row_var"), F.col("y").alias("col_var")))).otherwise(
        F.array(F.struct(F.col("x").alias("row_var"), F.col("y").alias("col_var")),
                F.struct(F.col("y").alias("row_var"), F.col("x").alias("col_var")))
    )
    return cell.select(F.explode(mirrored).alias("k"), "n", "r").select("k.row_var", "k.col_var", "n", "r")


def compare_cohorts(
    df: DataFrame, high: Column, low: Column, cols: Sequence[str]
) -> DataFrame:
    """Size and per-variable mean of two cohorts and their difference, in one aggregate."""
    hi = F.coalesce(high, F.lit(False))
    lo = F.coalesce(low, F.lit(False))
    aggs = [F.count_if(hi).alias("_hn"), F.count_if(lo).alias("_ln")]
    for i, c in enumerate(cols):
        aggs.append(F.avg(F.when(hi, F.col(f"`{c}`"))).alias(f"_h{i}"))
        aggs.append(F.avg(F.when(lo, F.col(f"`{c}`"))).alias(f"_l{i}"))
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("variable"),
            F.col("_hn").alias("high_n"),
            F.col("_ln").alias("low_n"),
            F.col(f"_h{i}").alias("high_mean"),
            F.col(f"_l{i}").alias("low_mean"),
            (F.col(f"_h{i}") - F.col(f"_l{i}")).alias("difference"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))
