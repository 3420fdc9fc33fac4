"""Profiling helpers meant for wide, large tables across a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.operators import profile
from pryframe.sources.parquet import load_table

APPROX_RSD = 0.02
# Below this estimate a column's distinct count is recounted exactly; the 2% standard error
# (5% is 2.5 standard errors) keeps every column with fewer than 100 true values far below it.
EXACT_BELOW = 1000


def approx_distinct(df: DataFrame, table_name: str) -> DataFrame:
    """Approximate distinct non-null values per column, exact for low-cardinality columns.

    Pass one unpivots every row into ``(column_name, hash of value)`` pairs and runs
    one keyed HyperLogLog++ aggregate, so each column's sketch is a group buffer
    (wide tables do not make one huge aggregation row) and partial sketches merge
    map-side.  Columns whose estimate is small are then counted exactly from a
    value-frequency table of those columns only, which is tiny because they have
    few values.  The estimates (one row per column) are the only thing read back
    between the passes.
    """
    cols = df.columns
    hashed = [
        F.struct(F.lit(c).alias("column_name"),
                 F.when(profile.clean_value(df, c).isNotNull(), F.xxhash64(profile.clean_value(df, c))).alias("h"))
        for c in cols
    ]
    est = (
        df.select(F.inline(F.array(*hashed)))
        .groupBy("column_name")
        .agg(F.approx_count_distinct("h", APPROX_RSD).alias("e"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    estimate = {r["column_name"]: int(r["e"]) for r in est}
    rows = int(est[0]["rows"]) if est else int(df.count())
    small = [c for c in cols if estimate.get(c, 0) < EXACT_BELOW]
    spark = df.sparkSession
    approx = spark.createDataFrame(
        [(table_name, c, estimate[c], rows) for c in cols if c not in small],
        "table_name string, column_name string, approx_distinct bigint, exact_rows bigint",
    )
    if not small:
        return approx
    exact = (
        profile.value_frequencies(df, small)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("approx_distinct"))
    )
    names = spark.createDataFrame([(c,) for c in small], "column_name string")
    exact = names.join(exact, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"),
        F.lit(rows).cast("bigint").alias("exact_rows"),
    )
    return approx.unionByName(exact)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every roster and survey response column."""
    parts = [approx_distinct(load_table(spark, data_dir, t), t) for t in ("roster", "survey_responses")]
    return parts[0].unionByName(parts[1])
