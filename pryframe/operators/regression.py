"""Least-squares models fitted from one moment aggregate.

The rows are scanned once to get counts, means and population co-moments; the
k-by-k normal equations are then solved on that single small row inside an
executor (``mapInPandas``), so nothing row-level reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.functions.stats import pearson_from, t_pvalue_from, t_quantile


def _c(name: str):
    return F.col(f"`{name}`")


def co_moments(columns: Sequence[str]) -> list[Column]:
    """Aggregates over complete rows: ``n``, means ``m<i>`` and population covariances ``c<i>_<j>`` (i <= j)."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    return [
        F.count(F.lit(1)).alias("n"),
        *[F.avg(_c(c)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.covar_pop(_c(columns[i]), _c(columns[j])).alias(f"c{i}_{j}") for i, j in pairs],
    ]


def standardized_slopes(cov: np.ndarray, predictors: int, target: int) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares slopes of column ``target`` on the first ``predictors`` z-scored columns, and their scales.

    A constant predictor has an infinite scale, which makes its z-score 0.
    """
    sd = np.sqrt(np.clip(np.diag(cov)[:predictors], 0.0, None))
    scale = np.where(sd > 0, sd, np.inf)
    slopes = np.linalg.lstsq(cov[:predictors, :predictors] / np.outer(scale, scale), cov[:predictors, target] / scale, rcond=None)[0]
    return slopes, scale


def ols_standardized(df: DataFrame, predictors: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """OLS with intercept of each raw target on z-scored predictors over complete rows.

    Predictors are scaled by their population deviation (a constant predictor
    becomes 0) and collinear predictors get the minimum-norm solution.  Returns one
    row per target: ``target, n, intercept, r_squared, coefs`` with ``coefs`` in
    predictor order, in target units per predictor deviation.
    """
    predictors, targets = list(predictors), list(targets)
    cols = predictors + targets
    complete = df.where(reduce(and_, [_c(c).isNotNull() for c in cols]))
    moments = df.sparkSession.range(1).select().crossJoin(complete.agg(*co_moments(cols)))
    p, k = len(predictors), len(cols)

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                n = int(rec["n"] or 0)
                cov = np.zeros((k, k))
                if n > 0:
                    for i in range(k):
                        for j in range(i, k):
                            cov[i, j] = cov[j, i] = float(rec[f"c{i}_{j}"])
                for t_i, t in enumerate(targets):
                    ti = p + t_i
                    if n == 0:
                        rows.append((t, 0, None, None, [None] * p))
                        continue
                    beta, scale = standardized_slopes(cov, p, ti)
                    vy = cov[ti, ti]
                    r2 = float(beta @ (cov[:p, ti] / scale) / vy) if vy > 0 else None
                    rows.append((t, n, float(rec[f"m{ti}"]), r2, [float(b) for b in beta]))
            yield pd.DataFrame(rows, columns=["target", "n", "intercept", "r_squared", "coefs"])

    schema = T.StructType(
        [
            T.StructField("target", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("r_squared", T.DoubleType()),
            T.StructField("coefs", T.ArrayType(T.DoubleType())),
        ]
    )
    return moments.mapInPandas(solve, schema)


def coefficient_table(df: DataFrame, predictors: Sequence[str], targets: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per predictor (``position, predictor``) with one coefficient column per target."""
    fits = ols_standardized(df, predictors, targets)
    wide = fits.groupBy().pivot("target", list(targets)).agg(F.first("coefs"))
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(pred).alias("predictor"),
            *[F.get(F.col(f"`{t}`"), i).alias(nm) for t, nm in zip(targets, names)],
        )
        for i, pred in enumerate(predictors)
    ]
    return wide.select(F.inline(F.array(*structs)))


def mediation(df: DataFrame, x: str, m: str, y: str) -> DataFrame:
    """Total, path and direct effects of x on y through m over rows complete on all three.

    total = r(x, y), a = r(x, m), b = r(m, y); direct is the coefficient of z(x) in the
    least-squares fit of raw y on z(x) and z(m), which equals
    ``sd_pop(y) * (total - a * b) / (1 - a^2)``; indirect = total - direct and percent =
    100 * |indirect| / |total|.  ``direct_std`` and ``indirect_std`` give the same
    decomposition in correlation units.
    """
    complete = df.where(_c(x).isNotNull() & _c(m).isNotNull() & _c(y).isNotNull())
    row = complete.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(_c(y), _c(x)).alias("sxx"),
        F.regr_sxx(_c(y), _c(m)).alias("smm"),
        F.regr_syy(_c(y), _c(x)).alias("syy"),
        F.regr_sxy(_c(y), _c(x)).alias("sxy"),
        F.regr_sxy(_c(m), _c(x)).alias("sxm"),
        F.regr_sxy(_c(y), _c(m)).alias("smy"),
        F.stddev_pop(_c(y)).alias("sdy"),
    )
    n = F.col("n")
    total = pearson_from(F.col("sxy"), F.col("sxx"), F.col("syy"), n)
    a = pearson_from(F.col("sxm"), F.col("sxx"), F.col("smm"), n)
    b = pearson_from(F.col("smy"), F.col("smm"), F.col("syy"), n)
    staged = row.select(n, total.alias("total"), a.alias("a"), b.alias("b"), "sdy")
    ok = F.abs(F.col("a")) < 1.0
    direct_std = F.when(ok, (F.col("total") - F.col("a") * F.col("b")) / (1.0 - F.col("a") * F.col("a")))
    staged = staged.withColumns({"direct_std": direct_std, "direct": F.col("sdy") * direct_std})
    indirect = F.col("total") - F.col("direct")
    return staged.select(
        "n",
        "total",
        "a",
        "b",
        "direct",
        indirect.alias("indirect"),
        F.when(F.col("total") != 0, 100.0 * F.abs(indirect) / F.abs(F.col("total"))).alias("percent"),
        "direct_std",
        (F.col("total") - F.col("direct_std")).alias("indirect_std"),
    )


def line_moments(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """One row: complete-pair count, means, co-moments and the x range of complete pairs."""
    x, y = _c(x_col).cast("double"), _c(y_col).cast("double")
    return df.agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.min(F.when(y.isNotNull(), x)).alias("xmin"), F.max(F.when(y.isNotNull(), x)).alias("xmax"),
    )


def _num2(c: Column) -> Column:
    return F.format_string("%.2f", F.bround(c, 2))


def linregress(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: n, slope, intercept, r, two-sided p, the
    slope's standard error and the equation as text (2 decimals, half-even)."""
    m = line_moments(df, x_col, y_col)
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    intercept = F.col("my") - slope * F.col("mx")
    r = F.when(ok, pearson_from(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n")))
    staged = m.select("n", "sxx", "syy", slope.alias("slope"), F.when(ok, intercept).alias("intercept"), r.alias("r"))
    stderr = F.when(
        F.col("slope").isNotNull(),
        F.sqrt(F.greatest(F.lit(0.0), (1 - F.coalesce(F.col("r"), F.lit(0.0)) ** 2)) * F.col("syy") / F.col("sxx") / (F.col("n") - 2)),
    )
    eq = F.when(
        F.col("slope").isNotNull(),
        F.concat(F.lit(f"{y_col} = "), _num2(F.col("slope")), F.lit(f" * {x_col} + "), _num2(F.col("intercept"))),
    )
    return staged.select(
        "n", "slope", "intercept", "r",
        t_pvalue_from(F.col("r"), F.col("n")).alias("p_value"),
        stderr.alias("stderr"),
        eq.alias("equation"),
    )


def _t_quantile_udf(p: float):
    @F.pandas_udf(T.DoubleType())
    def t_at(dof: pd.Series) -> pd.Series:
        return dof.map(lambda v: t_quantile(p, float(v)) if v and v > 0 else None)

    return t_at


def regression_band(df: DataFrame, x_col: str, y_col: str, points: int = 100, level: float = 0.95) -> DataFrame:
    """Fitted line and analytic confidence band on ``points`` even steps from min to max x.

    The half-width at x0 is ``t * s * sqrt(1/n + (x0 - mean x)^2 / Sxx)`` with the
    two-sided t quantile on n - 2 degrees of freedom, computed once on the single
    moment row.
    """
    m = line_moments(df, x_col, y_col).where((F.col("n") >= 3) & (F.col("sxx") > 0))
    slope = F.col("sxy") / F.col("sxx")
    fit = m.select(
        "n", "mx", "sxx", "xmin", "xmax", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.sqrt(F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2)).alias("s"),
        _t_quantile_udf(1 - (1 - level) / 2)((F.col("n") - 2).cast("double")).alias("t"),
    )
    grid = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x0 = F.col("xmin") + (F.col("point") - 1) * (F.col("xmax") - F.col("xmin")) / (points - 1)
    g = grid.withColumn("x", x0)
    yhat = F.col("intercept") + F.col("slope") * F.col("x")
    half = F.col("t") * F.col("s") * F.sqrt(1.0 / F.col("n") + (F.col("x") - F.col("mx")) ** 2 / F.col("sxx"))
    return g.select("point", "x", yhat.alias("fit"), (yhat - half).alias("lower"), (yhat + half).alias("upper"))


BOOTSTRAP_REPLICATES = 1000
BOOTSTRAP_SEED = 42
# Cumulative Poisson(1) probabilities, until they reach 1 in double precision; they turn even draws into resampling weights.
POISSON1_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])

#: Rows weighted at once.
_TOGETHER = 512


def _resampled_sums(replicates: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: the weighted sums of every replicate, as one row each."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((5, replicates))
        salts = np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            keys = batch.column("_key").to_numpy().astype(np.uint64)
            x, y = batch.column("x").to_numpy(), batch.column("y").to_numpy()
            terms = np.stack([np.ones(len(x)), x, y, x * x, x * y])
            for at in range(0, len(x), _TOGETHER):
                bits = keys[at : at + _TOGETHER, None] ^ salts
                for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # spreads every bit over all others
                    bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
                drawn = ((bits ^ (bits >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)
                total += terms[:, at : at + _TOGETHER] @ np.searchsorted(POISSON1_CDF, drawn, "right")
        yield pa.RecordBatch.from_pydict({"b": np.arange(1, replicates + 1), **dict(zip(("sw", "sx", "sy", "sxx", "sxy"), total))})

    return sums


def bootstrap_band(df: DataFrame, key: str, x_col: str, y_col: str, points: int = 100,
                   replicates: int = BOOTSTRAP_REPLICATES, level: float = 0.95) -> DataFrame:
    """Percentile confidence band of the line from bootstrap resamples.

    Each row gets an independent Poisson(1) weight per replicate, drawn from a hash of
    its key, the replicate and the seed, so the same seed gives the same band and no row
    is shuffled or repeated: every task adds its rows to one array of weighted sums for
    all replicates.  The small table of replicate lines is then evaluated on the grid, and
    the band is the percentile of the fitted values at each grid point.  x and y are taken
    from their means, which keeps the squared sums exact.
    """
    rows = df.select(F.xxhash64(_c(key), F.lit(BOOTSTRAP_SEED)).alias("_key"), _c(x_col).cast("double").alias("x"), _c(y_col).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    rng = rows.agg(F.min("x").alias("xmin"), F.max("x").alias("xmax"), F.count(F.lit(1)).alias("n"), F.avg("x").alias("x0"), F.avg("y").alias("y0"))
    # One row of means.
    centred = rows.crossJoin(F.broadcast(rng.select("x0", "y0"))).select("_key", (F.col("x") - F.col("x0")).alias("x"), (F.col("y") - F.col("y0")).alias("y"))
    parts = centred.mapInArrow(_resampled_sums(replicates), "b long, sw double, sx double, sy double, sxx double, sxy double")
    mom = parts.groupBy("b").agg(*[F.sum(c).alias(c) for c in ("sw", "sx", "sy", "sxx", "sxy")]).where("sw > 0")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw")
    slope = F.when(vx > 0, (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw")) / vx)
    lines = mom.select("b", slope.alias("slope"), (F.col("sy") / F.col("sw")).alias("my"), (F.col("sx") / F.col("sw")).alias("mx"))
    lines = lines.where(F.col("slope").isNotNull())
    grid = rng.where((F.col("n") >= 3) & (F.col("xmax") > F.col("xmin"))).select(
        "xmin", "xmax", "x0", "y0", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    ).withColumn("x", F.col("xmin") + (F.col("point") - 1) * (F.col("xmax") - F.col("xmin")) / (points - 1))
    # Both sides are small: replicates x grid points.
    ev = lines.crossJoin(F.broadcast(grid)).select(
        "point", "x", (F.col("y0") + F.col("my") + F.col("slope") * (F.col("x") - F.col("x0") - F.col("mx"))).alias("yhat")
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    band = ev.groupBy("point", "x").agg(
        F.percentile("yhat", F.array(F.lit(lo), F.lit(0.5), F.lit(hi))).alias("q"), F.count(F.lit(1)).alias("replicates")
    )
    return band.select("point", "x", F.get("q", 1).alias("median_fit"), F.get("q", 0).alias("lower"), F.get("q", 2).alias("upper"), "replicates")
