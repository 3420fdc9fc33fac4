"""Projection, filtering, cleaning and feature derivation operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.functions.nulls import nan_to_null
from pryframe.functions.text import whole_days_between
from pryframe.operators.quantiles import exact_median


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    aliases: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Keep a subset of columns, add copies under new names (new -> old), drop others."""
    out = df.select(*[_c(k) for k in keep]) if keep is not None else df
    if aliases:
        out = out.withColumns({new: _c(old) for new, old in aliases.items()})
    return out.drop(*drop) if drop else out


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is true; a NULL comparison does not match."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value, case-sensitive replacement in one column; other values and NULL stay."""
    c = _c(column)
    expr = c
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def sentinel_to_null(c: Column, sentinel: float = 0) -> Column:
    """NULL where the value equals the missing-value sentinel (and where it is NaN)."""
    return F.when(nan_to_null(c) != F.lit(sentinel), c)


def encode_categories(c: Column, mapping: Mapping[str, int], default: int | None = None) -> Column:
    """Map trimmed, case-folded text to integer codes; unmapped or NULL gives ``default``."""
    key = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    expr = F.lit(default).cast("int")
    for text, code in mapping.items():
        expr = F.when(key == F.lit(text.lower()), F.lit(code)).otherwise(expr)
    return expr


def rule_flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (also for NULL)."""
    return F.when(F.coalesce(predicate, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def composite_scores(df: DataFrame, scales: Mapping[str, Sequence[str]]) -> DataFrame:
    """Mean of each scale's items as a double; a missing item makes the score NULL."""
    return df.withColumns(
        {
            name: (reduce(add, [_c(i).cast("double") for i in items]) / F.lit(float(len(items))))
            for name, items in scales.items()
        }
    )


def row_total(cols: Sequence[str]) -> Column:
    """Sum of the columns with ``+``: a NULL anywhere makes the total NULL."""
    return reduce(add, [_c(c) for c in cols])


def guarded_ratio(num: Column, den: Column, power: int = 2) -> Column:
    """``num / den**power`` where ``den > 0``, 0 where ``den <= 0``, NULL for NULL input."""
    return F.when(den > 0, num.cast("double") / F.pow(den.cast("double"), power)).when(den <= 0, F.lit(0.0))


def interaction_term(a: Column, b: Column) -> Column:
    return a * b


def cut(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` labelled in order; outside or NULL gives NULL."""
    expr = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        expr = F.when((c > F.lit(lo)) & (c <= F.lit(hi)), F.lit(label)).otherwise(expr)
    return expr


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add ``z = (x - mean) / population deviation`` per column; 0 for a constant column.

    The one-row moment aggregate is broadcast to every row.
    """
    moments = df.agg(
        *[F.avg(_c(c)).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(_c(c)).alias(f"_s{i}") for i, c in enumerate(cols)],
    )
    joined = df.crossJoin(F.broadcast(moments))
    z = {
        f"{prefix}{c}": F.when(
            _c(c).isNotNull(),
            F.when(F.col(f"_s{i}") > 0, (_c(c) - F.col(f"_m{i}")) / F.col(f"_s{i}")).otherwise(F.lit(0.0)),
        )
        for i, c in enumerate(cols)
    }
    return joined.withColumns(z).drop(*[f"_m{i}" for i in range(len(cols))], *[f"_s{i}" for i in range(len(cols))])


def with_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Attach the exact median of each column (over its non-null values) as ``_med_<col>``."""
    out = df
    for c in cols:
        med = exact_median(df, c, name=f"_med_{c}").select(f"_med_{c}")
        out = out.crossJoin(F.broadcast(med))
    # A column with no values has no median row; keep all rows with a NULL median.
    return out


def global_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding ``_med_<col>`` for every column, NULL where a column has no values."""
    base = df.sparkSession.range(1).select()
    for c in cols:
        med = exact_median(df, c, name=f"_med_{c}").select(f"_med_{c}")
        base = base.join(med, how="left")
    return base


def median_split(df: DataFrame, column: str, name: str) -> DataFrame:
    """'low' below the exact median, 'high' at or above it (ties go high), NULL for NULL."""
    meds = global_medians(df, [column])
    m = F.col(f"_med_{column}")
    return (
        df.crossJoin(F.broadcast(meds))
        .withColumn(name, F.when(_c(column) < m, F.lit("low")).when(_c(column) >= m, F.lit("high")))
        .drop(f"_med_{column}")
    )


def unique_delivery_aggs(df: DataFrame, order_col: str) -> list[Column]:
    """Per-key aggregates that find the rows at the latest ``order_col``.

    ``_hi`` holds the latest row and its digest, ``_lo`` the smallest digest among the rows
    at the latest value (ordering by the negated ``order_col`` first).  Rows that differ
    have different 128-bit digests, so the two digests agree only if the latest row is
    unique.  Both are plain ``max``/``min`` buffers, so they combine map-side in a batch and
    are kept per key in a stream's state store, and each holds at most one row.
    """
    cells = [_c(c) for c in df.columns]
    # Hashes skip NULLs, so which cells are NULL counts too.
    missing = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cells])
    digest = F.struct(F.xxhash64(*cells, missing).alias("a"), F.xxhash64(F.lit(1), missing, *cells).alias("b"))
    ts = _c(order_col)
    order_num = F.unix_micros(ts.cast("timestamp")) if isinstance(df.schema[order_col].dataType, (T.TimestampType, T.TimestampNTZType)) else ts
    return [
        F.max(F.struct(order_num.alias("o"), digest.alias("d"), F.struct(*cells).alias("r"))).alias("_hi"),
        F.min(F.struct((-order_num).alias("o"), digest.alias("d"))).alias("_lo"),
    ]


def is_unique_delivery() -> Column:
    """Whether the latest row that ``unique_delivery_aggs`` found is the only one at its time."""
    return F.col("_hi.d") == F.col("_lo.d")


def pick_unique_delivery(extremes: DataFrame) -> DataFrame:
    """Rows of ``unique_delivery_aggs`` whose latest row is unique, as the original columns."""
    return extremes.where(is_unique_delivery()).select("_hi.r.*")


def latest_unique_delivery(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the row with the latest ``order_col``.

    Rows equal in every column count once.  When different rows share the latest value,
    the key is dropped.  Both aggregates combine map-side, so a hot key never gathers in
    one task.
    """
    g = df.groupBy(_c(key).alias("_key")).agg(*unique_delivery_aggs(df, order_col))
    return pick_unique_delivery(g)


def column_decisions(df: DataFrame) -> DataFrame:
    """Which columns carry no information: at most one distinct value ('constant'), or a
    non-numeric column whose distinct count equals the row count ('identifier').

    Integer, floating and boolean columns count as numeric, so a unique numeric
    column is kept.  Distinct counts skip NULLs and the row count does not, so a
    unique text column with one NULL is kept too.
    """
    from pryframe.operators.profile import distinct_counts

    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.BooleanType))}
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    d = distinct_counts(df).crossJoin(F.broadcast(rows))
    is_num = F.col("column_name").isin(*numeric) if numeric else F.lit(False)
    const = F.col("distinct") <= 1
    ident = ~is_num & (F.col("distinct") == F.col("rows"))
    return d.select(
        "position", "column_name", "distinct", "rows",
        (const | ident).alias("dropped"),
        F.when(const, F.lit("constant")).when(ident, F.lit("identifier")).alias("reason"),
    )


def drop_uninformative(df: DataFrame) -> DataFrame:
    """Drop the columns ``column_decisions`` marks, keeping table order.

    The output schema depends on the data, so this runs one job and brings one row
    per column (never row-level data) to the driver.
    """
    dropped = {r["column_name"] for r in column_decisions(df).where("dropped").select("column_name").collect()}
    return df.select(*[_c(c) for c in df.columns if c not in dropped])


def bin_rare_categories(
    df: DataFrame, cols: Sequence[str], threshold: float = 0.05, other: str = "Other"
) -> DataFrame:
    """Replace values whose share of a column's non-null rows is strictly below
    ``threshold`` by ``other``; NULLs stay.

    At most ``1 / threshold`` values per column are frequent, so the frequent-value
    lists form one small row that is broadcast to every row.
    """
    cols = list(cols)
    if not cols:
        return df
    from pryframe.operators.profile import category_frequencies

    freq = category_frequencies(df, cols)
    keep = freq.where(F.col("percent") >= 100.0 * threshold)
    lists = keep.groupBy().agg(
        *[F.collect_list(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_keep{i}") for i, c in enumerate(cols)]
    )
    j = df.crossJoin(F.broadcast(lists))
    out = j.withColumns(
        {
            c: F.when(_c(c).isNull() | F.array_contains(F.col(f"_keep{i}"), _c(c)), _c(c)).otherwise(F.lit(other))
            for i, c in enumerate(cols)
        }
    )
    return out.drop(*[f"_keep{i}" for i in range(len(cols))])


def prep_pipeline(df: DataFrame, *steps) -> DataFrame:
    """Apply table-to-table steps in order (library operators or user functions)."""
    for step in steps:
        df = df.transform(step)
    return df


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; absent columns are NULL, others dropped."""
    have = set(df.columns)
    return df.select(*[
        (_c(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def recency_days(df: DataFrame, column: str, name: str = "recency_days") -> DataFrame:
    """Whole days from each row's ``column`` (timestamp_ntz) to the latest value in the column.

    The latest value is a one-row aggregate, broadcast to every partition, instead of
    an unpartitioned window that would pull all rows into one task.
    """
    ref = df.agg(F.max(_c(column)).alias("_ref"))
    return df.crossJoin(F.broadcast(ref)).withColumn(
        name, whole_days_between(_c(column), F.col("_ref"))
    ).drop("_ref")
