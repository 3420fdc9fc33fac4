"""Column profiling over a fixed number of passes, however wide the table is.

* one wide aggregate for counts and moments;
* one value-frequency table (``unpivot`` then ``groupBy(column, value).count()``),
  map-side combined, for distinct counts, modes, value domains and shares;
* one exact-quantile pipeline keyed by column name.

NaN counts as missing everywhere.  Result tables are long: one row per column
(or per column and value) with the column name as an ordinary field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.functions.nulls import is_float_type, nan_to_null
from pryframe.functions.text import value_text
from pryframe.operators.quantiles import exact_quantiles


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def is_numeric(dt: T.DataType) -> bool:
    """Integer, floating or decimal; booleans are not numeric for statistics."""
    return isinstance(dt, T.NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def clean_value(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    return nan_to_null(_c(name)) if is_float_type(dt) else _c(name)


def column_list(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` for every column, from the schema."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def table_overview(df: DataFrame) -> DataFrame:
    """Row count, column count and each column's 1-based position, name and Spark type."""
    n = df.agg(F.count(F.lit(1)).alias("rows"))
    return column_list(df).crossJoin(F.broadcast(n)).withColumn("columns", F.lit(len(df.columns)))


def missing_counts(df: DataFrame) -> DataFrame:
    """``column_name, missing, present`` per column from one aggregate."""
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(clean_value(df, c)).alias(f"_p{i}") for i, c in enumerate(names)])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(f"_p{i}")).alias("missing"),
            F.col(f"_p{i}").alias("present"),
        )
        for i, c in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def _sort_key(df: DataFrame, name: str):
    """(long, double, string) sort fields in the column's natural order."""
    dt = df.schema[name].dataType
    v = clean_value(df, name)
    null_l, null_d, null_s = F.lit(None).cast("bigint"), F.lit(None).cast("double"), F.lit(None).cast("string")
    if isinstance(dt, T.IntegralType):
        return v.cast("bigint"), null_d, null_s
    if isinstance(dt, T.NumericType):
        return null_l, v.cast("double"), null_s
    if isinstance(dt, T.BooleanType):
        return v.cast("bigint"), null_d, null_s
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(v.cast("timestamp")), null_d, null_s
    if isinstance(dt, T.DateType):
        return F.unix_date(v).cast("bigint"), null_d, null_s
    return null_l, null_d, v.cast("string")


def long_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to ``column_name, t, o_long, o_num, o_str`` with non-null values only."""
    cols = list(cols) if cols is not None else df.columns
    structs = []
    for c in cols:
        ol, od, os_ = _sort_key(df, c)
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                value_text(clean_value(df, c), df.schema[c].dataType).alias("t"),
                ol.alias("o_long"), od.alias("o_num"), os_.alias("o_str"),
            )
        )
    return df.select(F.inline(F.array(*structs))).where(F.col("t").isNotNull())


def value_frequencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column_name, t, o_long, o_num, o_str, n``: rows per distinct non-null value."""
    return long_values(df, cols).groupBy("column_name", "o_long", "o_num", "o_str", "t").agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_counts(df: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    """Exact distinct non-null values per column (0 for an all-null column)."""
    freq = freq if freq is not None else value_frequencies(df)
    d = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    return (
        column_list(df)
        .join(d, "column_name", "left")
        .select("position", "column_name", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"))
    )


def column_modes(df: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    """Most frequent non-null value as text, the smallest in natural order on ties."""
    freq = freq if freq is not None else value_frequencies(df)
    m = freq.groupBy("column_name").agg(
        F.min_by("t", F.struct(-F.col("n"), "o_long", "o_num", "o_str")).alias("mode"),
        F.max("n").alias("mode_count"),
    )
    return (
        column_list(df)
        .join(m, "column_name", "left")
        .select("column_name", "mode", F.coalesce("mode_count", F.lit(0)).cast("bigint").alias("mode_count"))
    )


def value_domains(df: DataFrame, max_distinct: int = 10, freq: DataFrame | None = None) -> DataFrame:
    """Sorted distinct values of each column with 1..max_distinct of them."""
    freq = freq if freq is not None else value_frequencies(df)
    small = (
        freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") <= max_distinct).select("column_name")
    )
    picked = freq.join(F.broadcast(small), "column_name", "left_semi")
    w = Window.partitionBy("column_name").orderBy("o_long", "o_num", "o_str")
    return picked.select("column_name", F.row_number().over(w).alias("ordinal"), F.col("t").alias("value"))


def category_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and percent of non-null rows for each category of each column."""
    freq = value_frequencies(df, cols)
    totals = freq.groupBy("column_name").agg(F.sum("n").alias("_tot"))
    return freq.join(F.broadcast(totals), "column_name").select(
        "column_name", F.col("t").alias("value"), "n", (100.0 * F.col("n") / F.col("_tot")).alias("percent")
    )


def numeric_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, v`` (double) for the non-null values of numeric columns."""
    structs = [F.struct(F.lit(c).alias("column_name"), clean_value(df, c).cast("double").alias("v")) for c in cols]
    return df.select(F.inline(F.array(*structs))).where(F.col("v").isNotNull())


def quartiles(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """min, q1, median, q3, max by linear interpolation, per numeric column (NULLs when empty)."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    q = exact_quantiles(numeric_long(df, cols), "v", [0.0, 0.25, 0.5, 0.75, 1.0], ["column_name"],
                        ["min", "q1", "median", "q3", "max"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(q, "column_name", "left").drop("n")


def moments(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """n, mean, sample std, bias-corrected skewness and excess kurtosis per numeric column.

    Values are unpivoted to ``(column_name, v)`` and aggregated per column, so the
    aggregation buffer does not grow with the number of columns.  Spark's
    ``skewness``/``kurtosis`` are the population g1 and g2; the sample corrections
    are applied here.  A constant column gets skew and kurt 0.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    g = numeric_long(df, cols).groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.stddev_pop("v").alias("sp"), F.skewness("v").alias("g1"), F.kurtosis("v").alias("g2"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    j = names.join(g, "column_name", "left")
    n = F.col("n").cast("double")
    const = F.col("sp") == 0
    skew = F.when(n >= 3, F.when(const, F.lit(0.0)).otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = F.when(
        n >= 4,
        F.when(const, F.lit(0.0)).otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))),
    )
    return j.select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean", "std", skew.alias("skew"), kurt.alias("kurt")
    )


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per numeric column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    m = moments(df, cols)
    q = quartiles(df, cols)
    return m.join(q, "column_name", "left").select(
        "column_name", F.col("n").alias("count"), "mean", "std", "min",
        F.col("q1").alias("p25"), F.col("median").alias("p50"), F.col("q3").alias("p75"), "max",
    )


def binary_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whether each numeric column's non-null values are a subset of {0, 1} (true when all null)."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = [F.coalesce(F.bool_and(clean_value(df, c).isin(0, 1)), F.lit(True)).alias(f"b{i}") for i, c in enumerate(cols)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("is_binary")) for i, c in enumerate(cols)]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per column with values."""
    long = numeric_long(df, cols)
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"], ["q1", "median", "q3"]).drop("n")
    fences = q.withColumns({
        "iqr": F.col("q3") - F.col("q1"),
    }).withColumns({
        "_lf": F.col("q1") - 1.5 * F.col("iqr"),
        "_uf": F.col("q3") + 1.5 * F.col("iqr"),
    })
    # One row per column: a proven-size broadcast.
    j = long.join(F.broadcast(fences), "column_name")
    inside = (F.col("v") >= F.col("_lf")) & (F.col("v") <= F.col("_uf"))
    agg = j.groupBy("column_name", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return agg


def univariate(df: DataFrame) -> DataFrame:
    """Per column: type, count, missing, unique, mode; quantiles and moments for numeric columns."""
    num = numeric_columns(df)
    freq = value_frequencies(df)
    base = (
        column_list(df)
        .join(missing_counts(df), "column_name")
        .join(distinct_counts(df, freq).drop("position"), "column_name")
        .join(column_modes(df, freq).drop("mode_count"), "column_name")
    )
    if num:
        base = base.join(quartiles(df, num), "column_name", "left").join(
            moments(df, num).drop("n"), "column_name", "left"
        )
    else:
        for c in ["min", "q1", "median", "q3", "max", "mean", "std", "skew", "kurt"]:
            base = base.withColumn(c, F.lit(None).cast("double"))
    return base.select(
        "column_name", "data_type", F.col("present").alias("count"), "missing",
        F.col("distinct").alias("unique"), "mode", "min", "q1", "median", "q3", "max", "mean", "std", "skew", "kurt",
    )
