"""How well regressions predict rows that came after those they were fitted on."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pryframe.operators.regression import co_moments, standardized_slopes


def _merged(a: tuple, b: tuple) -> tuple:
    """Count, means and covariances of two sets of rows together."""
    (n, mean, cov), (more, other, spread) = a, b
    total, apart = n + more, other - mean
    return total, mean + apart * more / total, (n * cov + more * spread + np.outer(apart, apart) * n * more / total) / total


def _scores(order: str, predictors: int, targets: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    size = predictors + len(targets)

    def score(steps: pd.DataFrame) -> pd.DataFrame:
        found, before = [], None
        for step in steps.sort_values(order).to_dict("records"):
            cov = np.array([[step[f"c{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)], float)
            now = int(step["n"]), np.array([step[f"m{i}"] for i in range(size)], float), cov
            for t, target in enumerate(targets, predictors) if before else ():
                slopes, scale = standardized_slopes(before[2], predictors, t)
                # Weights that turn a row into its error: the target less the slopes' part.
                error = np.zeros(size)
                error[:predictors], error[t] = -slopes / scale, 1.0
                squared = max(error @ cov @ error, 0.0) + (error @ (now[1] - before[1])) ** 2
                found.append((step[order], target, before[0], now[0], math.sqrt(squared), 1 - squared / cov[t, t] if cov[t, t] > 0 else None))
            before = _merged(before, now) if before else now
        return pd.DataFrame(found, columns=[order, "target", "n_train", "n_test", "rmse", "r2"])

    return score


def forward_validation(df: DataFrame, order: str, predictors: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Fit each target on all earlier steps of ``order`` and predict each step's rows.

    The models are those of ``ols_standardized`` over complete rows; the earlier rows' means
    and deviations scale both sides.  Returns ``<order>, target, n_train, n_test, rmse, r2``
    for every step but the first; ``r2`` is NULL where the target is constant in the step.

    Rows are read once, into counts, means and covariances of each step.  Those of earlier
    steps add up to what a model needs, and those of a step give its squared error, so only
    one small row per step meets in one task.
    """
    columns = [*predictors, *targets]
    complete = df.where(reduce(and_, [F.col(f"`{c}`").isNotNull() for c in [order, *columns]]))
    steps = complete.groupBy(order).agg(*co_moments(columns))
    layout = f"`{order}` {df.schema[order].dataType.simpleString()}, target string, n_train long, n_test long, rmse double, r2 double"
    return steps.groupBy().applyInPandas(_scores(order, len(predictors), targets), layout)
