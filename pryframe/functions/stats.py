"""Column builders for correlation, regression lines and their tests.

Everything here is a JVM-side aggregate or scalar expression.  Pearson's r is
computed from ``regr_*`` co-moments, which use pairwise-complete rows as pandas
does and never raise on a constant column (``corr`` raises under ANSI mode).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def comoments(x: str, y: str, prefix: str) -> list[Column]:
    """Aggregates n, mean x, mean y, Sxx, Syy and Sxy over rows where both are non-null."""
    cx, cy = F.col(f"`{x}`"), F.col(f"`{y}`")
    return [
        F.regr_count(cy, cx).alias(f"{prefix}_n"),
        F.regr_avgx(cy, cx).alias(f"{prefix}_mx"),
        F.regr_avgy(cy, cx).alias(f"{prefix}_my"),
        F.regr_sxx(cy, cx).alias(f"{prefix}_sxx"),
        F.regr_syy(cy, cx).alias(f"{prefix}_syy"),
        F.regr_sxy(cy, cx).alias(f"{prefix}_sxy"),
    ]


def pearson_from(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """r = Sxy / sqrt(Sxx * Syy), clamped to [-1, 1]; NULL below 2 rows or for a constant side.

    ``least``/``greatest`` skip NULL and would turn an undefined r into a bound,
    so the clamp is written with ``when``.
    """
    raw = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return F.when(raw > 1.0, F.lit(1.0)).when(raw < -1.0, F.lit(-1.0)).otherwise(raw)


def t_stat_from(r: Column, n: Column) -> Column:
    """t = r * sqrt((n - 2) / (1 - r^2)); NULL for NULL r, |r| = 1 or n < 3."""
    return F.when(
        r.isNotNull() & (n >= 3) & (F.abs(r) < 1.0),
        r * F.sqrt((n - 2).cast("double") / (1.0 - r * r)),
    )


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b) computed in the JVM by commons-math3 (bundled with Spark)."""
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def t_pvalue_from(r: Column, n: Column) -> Column:
    """Two-sided p of Pearson's r with n - 2 degrees of freedom; NULL below 3 rows or for NULL r.

    p = I(1 - r^2; (n - 2) / 2, 1/2), the regularized incomplete beta function.
    """
    df = (n - 2).cast("double")
    return F.when(
        r.isNotNull() & (n >= 3),
        regularized_beta(1.0 - r * r, df / 2.0, F.lit(0.5)),
    )


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b) in plain Python."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t with ``df`` degrees of freedom, by bisection on the CDF."""
    if not 0.0 < p < 1.0 or df <= 0:
        return float("nan")
    if p < 0.5:
        return -t_quantile(1.0 - p, df)

    def upper_tail(t: float) -> float:
        return 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))

    target = 1.0 - p
    lo, hi = 0.0, 1.0
    while upper_tail(hi) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if upper_tail(mid) > target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)
