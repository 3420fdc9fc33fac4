"""Models checked on later steps, against a plain fit and prediction row by row."""

from __future__ import annotations

import numpy as np
import pytest

from pryframe.operators.validation import forward_validation


def test_each_step_is_predicted_from_the_steps_before(spark):
    rng = np.random.default_rng(3)
    rows = []
    for wave in (1, 2, 4, 5):
        for _ in range(12):
            a = float(rng.normal())
            # In the first step b is constant, and c always repeats a.
            b = 2.0 if wave == 1 else float(rng.normal())
            rows.append((wave, a, b, a, 3 * a + b + float(rng.normal()), 7.0 if wave == 4 else a * a))
    df = spark.createDataFrame([*rows, (3, None, 1.0, 1.0, 1.0, 1.0)], "wave int, a double, b double, c double, y double, z double")
    got = {(r["wave"], r["target"]): r for r in forward_validation(df, "wave", ["a", "b", "c"], ["y", "z"]).collect()}
    data = np.array(rows)
    assert set(got) == {(w, t) for w in (2, 4, 5) for t in "yz"}
    for (wave, target), r in got.items():
        train, test = data[data[:, 0] < wave], data[data[:, 0] == wave]
        x, y = slice(1, 4), 4 if target == "y" else 5
        mean, scale = train[:, x].mean(axis=0), train[:, x].std(axis=0)
        scale[scale == 0] = np.inf
        weights = np.linalg.lstsq((train[:, x] - mean) / scale, train[:, y] - train[:, y].mean(), rcond=None)[0]
        off = test[:, y] - train[:, y].mean() - (test[:, x] - mean) / scale @ weights
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        assert r["rmse"] == pytest.approx(np.sqrt(np.mean(off**2)))
        spread = np.var(test[:, y])
        assert r["r2"] == (pytest.approx(1 - np.mean(off**2) / spread) if spread else None)
