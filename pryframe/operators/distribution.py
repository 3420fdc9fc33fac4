"""Histogram and kernel density numbers behind distribution plots, for many columns at once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pryframe.operators.quantiles import frequency_table, quantiles_from_frequencies

GRID = 200

#: Values compared with the whole grid at once.
_TOGETHER = 4096


@dataclass(frozen=True)
class Shape:
    """What the bins and the grid of one column depend on."""

    n: int
    lo: float
    hi: float
    iqr: float
    deviation: float

    @property
    def bins(self) -> int:
        """Automatic bin count: range / width, rounded up.

        width = min(max(FD, sqrt rule / 2), Sturges), where FD = 2 IQR / n^(1/3) (ignored
        when 0), the square-root rule is range / sqrt(n) and Sturges is range / (log2(n) + 1).
        """
        spread = self.hi - self.lo
        if spread <= 0:
            return 1
        freedman = 2 * self.iqr / self.n ** (1 / 3)
        half_root = spread / math.sqrt(self.n) / 2
        width = min(max(freedman, half_root), spread / (math.log2(self.n) + 1))
        return max(1, math.ceil(spread / width))

    @property
    def edges(self) -> np.ndarray:
        return self.lo + np.arange(self.bins + 1) * (self.hi - self.lo) / self.bins

    @property
    def bandwidth(self) -> float:
        """Scott's rule; 0 for a constant column or a single value, which have no density."""
        return self.deviation * self.n**-0.2 if self.n > 1 and self.hi > self.lo else 0.0

    def grid(self, points: int) -> np.ndarray:
        return self.lo + np.arange(points) * (self.hi - self.lo) / (points - 1)


def _shapes(freq: DataFrame, skip_binary: bool) -> dict[str, Shape]:
    """One small row per column from its value frequencies."""
    quartiles = quantiles_from_frequencies(freq, [0.0, 0.25, 0.75, 1.0], ["column_name"], ["lo", "q1", "q3", "hi"])
    means = freq.groupBy("column_name").agg((F.sum(F.col("_v") * F.col("_w")) / F.sum("_w")).alias("mean"))
    apart = F.col("_v") - F.col("mean")
    # One row per column on the broadcast side.
    spread = freq.join(F.broadcast(means), "column_name").groupBy("column_name").agg(
        F.sum(F.col("_w") * apart * apart).alias("squares"), F.bool_or(~F.col("_v").isin(0.0, 1.0)).alias("many")
    )
    rows = quartiles.join(spread, "column_name").collect()
    return {
        r["column_name"]: Shape(r["n"], r["lo"], r["hi"], r["q3"] - r["q1"], math.sqrt(r["squares"] / max(r["n"] - 1, 1)))
        for r in rows
        if r["many"] or not skip_binary
    }


def _sums(shapes: dict[str, Shape], grid: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and column: the counts of all bins and the kernel sums of all grid points."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {name: np.zeros(shape.bins) for name, shape in shapes.items()}
        kernels = {name: np.zeros(grid) for name, shape in shapes.items() if shape.bandwidth}
        for batch in batches:
            names = batch.column("column_name").dictionary_encode()
            values, weights = batch.column("_v").to_numpy(), batch.column("_w").to_numpy()
            for code, name in enumerate(names.dictionary.to_pylist()):
                if name not in shapes:
                    continue
                mine = names.indices.to_numpy() == code
                v, w, shape = values[mine], weights[mine], shapes[name]
                # A value on an inner edge belongs to the bin above it, the maximum to the last one.
                np.add.at(counts[name], np.searchsorted(shape.edges[1:-1], v, "right"), w)
                points = shape.grid(grid)
                for at in range(0, len(v) if name in kernels else 0, _TOGETHER):
                    u = (points[:, None] - v[at : at + _TOGETHER]) / shape.bandwidth
                    kernels[name] += np.exp(-0.5 * u * u) @ w[at : at + _TOGETHER]
        for kind, found in (("histogram", counts), ("density", kernels)):
            for name, total in found.items():
                yield pa.RecordBatch.from_pydict(
                    {"column_name": [name] * len(total), "kind": [kind] * len(total), "point": pa.array(np.arange(1, len(total) + 1), pa.int32()), "total": total}
                )

    return sums


def distributions(df: DataFrame, columns: Sequence[str], skip_binary: bool = False, grid: int = GRID) -> DataFrame:
    """Histogram and density of every listed numeric column.

    Returns ``column_name, kind, point, x, x_end, value``.  A ``histogram`` row is a bin:
    its edges and the number of values; empty bins are included and the last bin also
    holds the maximum.  A ``density`` row is one of ``grid`` even points from the least to
    the largest value, with the Gaussian kernel density there; constant columns have none.
    NULL, NaN and infinite values are left out, as are columns without values and, with ``skip_binary``,
    those that hold only 0 and 1.

    The table is read once, into counts of each column's distinct values.  Every task adds
    its part of them to one array per column, so neither the number of passes nor the rows
    shuffled grow with the columns' values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns])
    freq = frequency_table(df.select(F.inline(pairs)), "value", ["column_name"]).where(F.abs("_v") < float("inf"))
    shapes = _shapes(freq, skip_binary)
    parts = freq.mapInArrow(_sums(shapes, grid), "column_name string, kind string, point int, total double")
    totals = parts.groupBy("column_name", "kind", "point").agg(F.sum("total").alias("total"))
    # One row per column.
    about = df.sparkSession.createDataFrame(
        [(name, s.lo, s.hi - s.lo, s.bins, s.n * s.bandwidth * math.sqrt(2 * math.pi)) for name, s in shapes.items()],
        "column_name string, lo double, spread double, bins int, scale double",
    )
    binned = F.col("kind") == "histogram"
    steps = F.when(binned, F.col("bins")).otherwise(grid - 1)
    return totals.join(F.broadcast(about), "column_name").select(
        "column_name",
        "kind",
        "point",
        (F.col("lo") + (F.col("point") - 1) * F.col("spread") / steps).alias("x"),
        F.when(binned, F.col("lo") + F.col("point") * F.col("spread") / steps).alias("x_end"),
        F.when(binned, F.col("total")).otherwise(F.col("total") / F.nullif(F.col("scale"), F.lit(0.0))).alias("value"),
    )


def histogram(df: DataFrame, column: str) -> DataFrame:
    """Equal-width bins of one column: ``bin, lo, hi, n``."""
    found = distributions(df, [column]).where(F.col("kind") == "histogram")
    return found.select(F.col("point").alias("bin"), F.col("x").alias("lo"), F.col("x_end").alias("hi"), F.col("value").cast("bigint").alias("n"))


def kde(df: DataFrame, column: str, grid: int = GRID) -> DataFrame:
    """Gaussian kernel density of one column: ``point, x, density``."""
    return distributions(df, [column], grid=grid).where(F.col("kind") == "density").select("point", "x", F.col("value").alias("density"))
