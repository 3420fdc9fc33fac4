"""Group aggregates, cross tabulations, leaderboards and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Exactly the first k rows in the given order, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge of
    k rows per partition, so no full sort happens; the ranks are assigned on those
    k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def group_leaderboard(
    df: DataFrame, by: str, metric: str, k: int = 10, count_name: str = "n", mean_name: str = "mean"
) -> DataFrame:
    """Rows and mean of ``metric`` per group (NULL group dropped), the k highest means."""
    g = df.where(_c(by).isNotNull()).groupBy(_c(by)).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(_c(metric)).alias(mean_name)
    )
    return top_k(g, [F.col(mean_name).desc_nulls_last(), _c(by).asc()], k)


def crosstab(df: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Counts per (row, col) pair over every combination of observed keys, 0 for empty
    cells; rows with a NULL key are dropped."""
    keyed = df.where(_c(row).isNotNull() & _c(col).isNotNull())
    counts = keyed.groupBy(_c(row), _c(col)).agg(F.count(F.lit(1)).alias(name))
    rows = counts.select(_c(row)).distinct()
    cols = counts.select(_c(col)).distinct()
    grid = rows.crossJoin(cols)
    return grid.join(counts, [row, col], "left").select(
        _c(row), _c(col), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )



def global_aggregates(df: DataFrame, *aggs: Column) -> DataFrame:
    """One row of whole-table aggregates (count, sum, mean ...), combined map-side."""
    return df.agg(*aggs)


def group_means(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Mean of each column per group, NULLs skipped; rows with a NULL key are dropped."""
    return df.where(_c(by).isNotNull()).groupBy(_c(by)).agg(*[F.avg(_c(c)).alias(c) for c in cols])


def group_stats(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Per group and column: ``<col>_mean``, ``<col>_std`` (sample) and ``<col>_count``."""
    aggs = []
    for c in cols:
        aggs += [F.avg(_c(c)).alias(f"{c}_mean"), F.stddev_samp(_c(c)).alias(f"{c}_std"),
                 F.count(_c(c)).alias(f"{c}_count")]
    return df.where(_c(by).isNotNull()).groupBy(_c(by)).agg(*aggs)


def row_percent(cells: DataFrame, row: str, count: str = "n", name: str = "percent") -> DataFrame:
    """Each cell of a count table as a percent of its row total; NULL for an empty row.

    ``cells`` is already aggregated (one row per cell), so the window partitions a
    table of cells, not of raw rows.
    """
    total = F.sum(_c(count)).over(Window.partitionBy(_c(row)))
    return cells.withColumn(name, F.when(total > 0, 100.0 * _c(count) / total))


def relative_lift(long: DataFrame, by: str, baseline: str, key: str = "variable", value: str = "mean",
                  name: str = "lift_percent") -> DataFrame:
    """Percent difference of each group's value from the baseline group's value, per key.

    ``long`` holds one row per (group, key).  NULL when either value is NULL or the
    baseline is 0.  Returns ``by, key, value, baseline_<value>, name``.
    """
    base_name = f"baseline_{value}"
    base = long.where(_c(by) == F.lit(baseline)).select(_c(key), _c(value).alias(base_name))
    j = long.join(base, key, "left")
    lift = F.when(
        _c(value).isNotNull() & F.col(base_name).isNotNull() & (F.col(base_name) != 0),
        100.0 * (_c(value) - F.col(base_name)) / F.col(base_name),
    )
    return j.select(_c(by), _c(key), _c(value), F.col(base_name), lift.alias(name))


def transpose_summary(df: DataFrame, index: str, cols: Sequence[str], labels: Sequence[str],
                      names: Sequence[str] | None = None) -> DataFrame:
    """Turn an aggregated table so each of ``cols`` is a row and each ``index`` label a column.

    Returns ``position, variable`` and one column per label (renamed by ``names``).
    The input is a summary (one row per label), so the pivot is over a small table.
    """
    long = df.select(
        _c(index),
        F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("variable"), _c(c).cast("double").alias("value"))
            for i, c in enumerate(cols)
        ])),
    )
    wide = long.groupBy("position", "variable").pivot(index, list(labels)).agg(F.first("value"))
    names = list(names) if names is not None else list(labels)
    return wide.select("position", "variable", *[_c(lbl).alias(n) for lbl, n in zip(labels, names)])


def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Sort with missing values last in both directions."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[_c(c).asc_nulls_last() if a else _c(c).desc_nulls_last() for c, a in zip(by, asc)])


def head(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first n rows in a stated order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def append_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates (UNION ALL)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
