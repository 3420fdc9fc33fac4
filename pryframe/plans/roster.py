"""Sports-roster preparation and profiling.

The preparation flow is: decide which columns carry no information and drop them
with the saved row index, recode combined positions, then bin rare categories of
every text column into 'Other'.  Profiles describe either the stored roster or the
prepared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.operators import clean, distribution, groups, profile
from pryframe.sources.delivered_csv import load_delivered
from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize, publish, shared_dir, work_path

# Combined positions folded into a single position.
POSITION_RECODES = {"PG-SG": "PG", "SM-PF": "SF"}
RARE_SHARE = 0.05
SAVED_INDEX = "row_index"


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "roster")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def recode_positions(df: DataFrame) -> DataFrame:
    """Whole-value recode of the combined positions (PG-SG to PG, SM-PF to SF); other values stay."""
    return clean.recode_values(df, "position", POSITION_RECODES)


def prepare(df: DataFrame) -> DataFrame:
    """Drop uninformative columns and the saved index, recode positions, bin rare text values."""
    kept = clean.drop_uninformative(df)
    kept = kept.drop(SAVED_INDEX)
    if "position" in kept.columns:
        kept = recode_positions(kept)
    return clean.bin_rare_categories(kept, _string_columns(kept), RARE_SHARE)


def roster_column_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which roster columns are constant or identifiers and would be dropped."""
    return clean.column_decisions(_roster(spark, data_dir))


def roster_prepare(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Prepare the roster and write it as a Parquet table; returns the written table."""
    prepared = prepare(_roster(spark, data_dir))
    path = out_path or work_path(spark, "roster_prepared")
    prepared.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


EXPORT_COLUMNS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("player", "position", "team")],
    *[T.StructField(c, T.DoubleType()) for c in ("salary", "age", "games")],
])


def roster_exports_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish all delivered roster exports as one table under ``folder``, and return it.

    Records with more fields than their header are published beside it, in ``overlong``.
    The default folder is ``roster-exports`` in the shared folder.
    """
    folder = folder or f"{shared_dir(spark)}/roster-exports"
    table, overlong = load_delivered(load_table(spark, data_dir, "roster_exports"), EXPORT_COLUMNS)
    publish(overlong, f"{folder}/overlong")
    return publish(table, f"{folder}/table")


def roster_univariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every prepared roster column.

    The prepared table is written once: the profile reads it in several scans (counts,
    value frequencies, quantiles, moments), which would otherwise each repeat the
    preparation.
    """
    return profile.univariate(materialize(prepare(_roster(spark, data_dir)), "roster-prepared"))


def roster_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's position, name and Spark type."""
    return profile.table_overview(_roster(spark, data_dir)).select(
        "position", "column_name", "data_type", "rows", "columns"
    )


def roster_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present values per roster column (NaN counts as missing)."""
    return profile.missing_counts(_roster(spark, data_dir))


def roster_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values per roster column."""
    return profile.distinct_counts(_roster(spark, data_dir)).select("column_name", "distinct")


def roster_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted values of each roster column with one to ten distinct values."""
    return profile.value_domains(_roster(spark, data_dir), 10)


def roster_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum per numeric column."""
    return profile.describe(_roster(spark, data_dir))


def roster_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each roster column as text, the smallest on ties."""
    return profile.column_modes(_roster(spark, data_dir))


def roster_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of each numeric roster column (linear interpolation)."""
    return profile.quartiles(_roster(spark, data_dir))


def roster_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, bias-corrected skewness and excess kurtosis per numeric column."""
    return profile.moments(_roster(spark, data_dir))


def roster_binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each numeric roster column holds only 0 and 1."""
    return profile.binary_columns(_roster(spark, data_dir))


def roster_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each value of the text and boolean roster columns."""
    df = _roster(spark, data_dir)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    return profile.category_frequencies(df, cols)


def roster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers for numeric columns that are not 0/1 flags.

    Which columns are binary is a property of the data, so one aggregate row per
    column is read before the box statistics are planned.
    """
    df = _roster(spark, data_dir)
    flags = {r["column_name"]: r["is_binary"] for r in profile.binary_columns(df).collect()}
    cols = [c for c in profile.numeric_columns(df) if not flags.get(c, False)]
    return profile.box_stats(df, cols).select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width salary histogram with an automatically chosen bin count, empty bins included."""
    return distribution.histogram(_roster(spark, data_dir), "salary")


def salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of salaries on 200 even points (Scott's bandwidth)."""
    return distribution.kde(_roster(spark, data_dir), "salary", 200)


def roster_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and density of every numeric column of the prepared roster that is no 0/1 flag."""
    prepared = prepare(_roster(spark, data_dir))
    return distribution.distributions(prepared, profile.numeric_columns(prepared), skip_binary=True)


def team_salary_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten teams with the highest mean salary (NaN as missing) and their player counts."""
    df = _roster(spark, data_dir).withColumn("salary", F.when(~F.isnan("salary"), F.col("salary")))
    top = groups.group_leaderboard(df, "team", "salary", 10, "players", "mean_salary")
    return top.select("rank", "team", "players", "mean_salary")


def position_counts_after_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per position after the combined positions are recoded."""
    df = recode_positions(_roster(spark, data_dir))
    return df.groupBy("position").agg(F.count(F.lit(1)).alias("n"))


def roster_rare_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category of each text column after the recode, and whether it is binned."""
    df = recode_positions(_roster(spark, data_dir))
    freq = profile.category_frequencies(df, _string_columns(df))
    share = F.col("percent") / 100.0
    return freq.select(
        "column_name", "value", "n", share.alias("share"), (share < RARE_SHARE).alias("binned"),
        F.when(share < RARE_SHARE, F.lit("Other")).otherwise(F.col("value")).alias("result"),
    )


# Reference SQL (DuckDB dialect) for checking several of these jobs on the same table.
_ROSTER_COLUMNS = [
    ("row_index", "bigint"), ("player_code", "string"), ("player", "string"), ("position", "string"),
    ("team", "string"), ("salary", "double"), ("age", "bigint"), ("height_in", "double"), ("games", "bigint"),
    ("is_rookie", "bigint"), ("active", "boolean"), ("season", "string"), ("notes", "string"),
    ("updated_at", "timestamp"),
]
_NUMERIC = [c for c, t in _ROSTER_COLUMNS if t in ("bigint", "double")]


def _v(c: str, t: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if t == "double" else c


ROSTER_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({_v(c, t)}) AS missing, count({_v(c, t)}) AS present FROM roster"
    for c, t in _ROSTER_COLUMNS
)

ROSTER_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_v(c, t)}) AS distinct FROM roster" for c, t in _ROSTER_COLUMNS
)

ROSTER_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
    f"quantile_cont(v, 0.75) AS q3, max(v) AS max FROM (SELECT CAST({_v(c, t)} AS DOUBLE) AS v FROM roster)"
    for c, t in _ROSTER_COLUMNS if c in _NUMERIC
)

POSITION_COUNTS_AFTER_RECODE_SQL = """
SELECT CASE position WHEN 'PG-SG' THEN 'PG' WHEN 'SM-PF' THEN 'SF' ELSE position END AS position, count(*) AS n
FROM roster GROUP BY 1
"""

TEAM_SALARY_LEADERBOARD_SQL = """
WITH g AS (
  SELECT team, count(*) AS players, avg(CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS mean_salary
  FROM roster WHERE team IS NOT NULL GROUP BY team)
SELECT CAST(row_number() OVER (ORDER BY mean_salary DESC NULLS LAST, team) AS INTEGER) AS rank, team, players, mean_salary
FROM g ORDER BY rank LIMIT 10
"""

ROSTER_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT CAST({_v(c, t)} AS DOUBLE) AS v FROM roster)"
    for c, t in _ROSTER_COLUMNS if c in _NUMERIC
)

ROSTER_MOMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, n, mean, std,
      CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew,
      CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0
           ELSE ((n + 1.0) * (m4 / (m2 * m2) - 3.0) + 6.0) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END AS kurt
    FROM (
      SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
        avg(pow(v - mu, 2)) AS m2, avg(pow(v - mu, 3)) AS m3, avg(pow(v - mu, 4)) AS m4
      FROM (SELECT CAST({_v(c, t)} AS DOUBLE) AS v, avg(CAST({_v(c, t)} AS DOUBLE)) OVER () AS mu FROM roster))"""
    for c, t in _ROSTER_COLUMNS if c in _NUMERIC
)

ROSTER_BINARY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(bool_and(v IN (0, 1)), true) AS is_binary "
    f"FROM (SELECT CAST({_v(c, t)} AS DOUBLE) AS v FROM roster WHERE {_v(c, t)} IS NOT NULL)"
    for c, t in _ROSTER_COLUMNS if c in _NUMERIC
)

ROSTER_CATEGORY_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n, "
    f"100.0 * count(*) / sum(count(*)) OVER () AS percent FROM roster WHERE {c} IS NOT NULL GROUP BY {c}"
    for c, t in _ROSTER_COLUMNS if t in ("string", "boolean")
)

ROSTER_RARE_BINNING_SQL = (
    "WITH r AS (SELECT * REPLACE (CASE position WHEN 'PG-SG' THEN 'PG' WHEN 'SM-PF' THEN 'SF' ELSE position END "
    "AS position) FROM roster), c AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM r WHERE {c} IS NOT NULL GROUP BY {c}"
        for c, t in _ROSTER_COLUMNS if t == "string"
    ) + ") SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share, "
    "n / sum(n) OVER (PARTITION BY column_name) < 0.05 AS binned, "
    "CASE WHEN n / sum(n) OVER (PARTITION BY column_name) < 0.05 THEN 'Other' ELSE value END AS result FROM c"
)

ROSTER_BOX_STATS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT CAST({_v(c, t)} AS DOUBLE) AS v FROM roster WHERE {_v(c, t)} IS NOT NULL),
  q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
          bool_and(v IN (0, 1)) AS is_binary FROM v),
  w AS (SELECT *, q3 - q1 AS iqr,
          (SELECT min(v) FROM v WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
          (SELECT max(v) FROM v WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
  SELECT '{c}' AS column_name, q1, median, q3, iqr, lower_whisker, upper_whisker,
    (SELECT count(*) FROM v WHERE v < lower_whisker OR v > upper_whisker) AS outliers
  FROM w WHERE NOT is_binary)"""
    for c, t in _ROSTER_COLUMNS if c in _NUMERIC
)

_SALARY_VALUES_SQL = "v AS (SELECT salary AS x FROM roster WHERE salary IS NOT NULL AND NOT isnan(salary))"

SALARY_HISTOGRAM_SQL = "WITH " + _SALARY_VALUES_SQL + """,
s AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v),
w AS (SELECT *, mx - mn AS rng, 2 * iqr / pow(n, 1 / 3.0) AS fd, (mx - mn) / sqrt(n) AS sq,
        (mx - mn) / (log2(n) + 1) AS st FROM s WHERE n > 0),
k AS (SELECT *, CASE WHEN rng = 0 THEN 1
        ELSE greatest(1, CAST(ceil(rng / least(CASE WHEN fd > 0 THEN greatest(fd, sq / 2) ELSE sq / 2 END, st)) AS BIGINT))
        END AS k FROM w),
b AS (SELECT t.bin, mn + (t.bin - 1) * rng / k AS lo, mn + t.bin * rng / k AS hi, k.k, mx FROM k, range(1, k.k + 1) t(bin))
SELECT CAST(bin AS INTEGER) AS bin, lo, hi,
  (SELECT count(*) FROM v WHERE (x >= lo AND x < hi) OR (bin = b.k AND x = b.mx)) AS n
FROM b
"""

SALARY_DENSITY_SQL = "WITH " + _SALARY_VALUES_SQL + """,
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM v),
g AS (SELECT t.point, mn + (t.point - 1) * (mx - mn) / 199 AS gx, n, sd * pow(n, -0.2) AS h
      FROM s, range(1, 201) t(point) WHERE n >= 2 AND sd > 0)
SELECT CAST(point AS INTEGER) AS point, gx AS x,
  sum(exp(-0.5 * pow((gx - v.x) / h, 2))) / sqrt(2 * pi()) / (n * h) AS density
FROM g, v GROUP BY point, gx, n, h
"""



def distribution_sql(name: str, source: str = "roster") -> str:
    """Histogram and density rows of one numeric column, stated like those of the salaries."""
    histogram, density = (
        sql.replace("salary", f"CAST({name} AS DOUBLE)").replace("FROM roster", f"FROM {source}") for sql in (SALARY_HISTOGRAM_SQL, SALARY_DENSITY_SQL)
    )
    return (
        f"SELECT '{name}' AS column_name, 'histogram' AS kind, bin AS point, lo AS x, hi AS x_end, CAST(n AS DOUBLE) AS value FROM ({histogram}) "
        f"UNION ALL SELECT '{name}', 'density', point, x, NULL, density FROM ({density})"
    )


ROSTER_DISTRIBUTIONS_SQL = " UNION ALL ".join(distribution_sql(c) for c in ("salary", "age", "height_in", "games"))

# Spark's names for the stored column types.
_SPARK_TYPE_NAMES_SQL = """CASE data_type
  WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
  WHEN 'DATE' THEN 'date' ELSE lower(data_type) END"""

ROSTER_TABLE_OVERVIEW_SQL = f"""
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, {_SPARK_TYPE_NAMES_SQL} AS data_type,
  (SELECT count(*) FROM roster) AS rows,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'roster') AS INTEGER) AS columns
FROM information_schema.columns WHERE table_name = 'roster'
"""

ROSTER_COLUMN_DECISIONS_SQL = "WITH d AS (" + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, count(DISTINCT {_v(c, t)}) AS n_distinct, count(*) AS n_rows, "
    f"{'true' if t in ('bigint', 'double', 'boolean') else 'false'} AS numeric FROM roster"
    for i, (c, t) in enumerate(_ROSTER_COLUMNS)
) + """)
SELECT CAST(position AS INTEGER) AS position, column_name, n_distinct AS "distinct", n_rows AS "rows",
  n_distinct <= 1 OR (NOT numeric AND n_distinct = n_rows) AS dropped,
  CASE WHEN n_distinct <= 1 THEN 'constant' WHEN NOT numeric AND n_distinct = n_rows THEN 'identifier' END AS reason
FROM d
"""


def _text_sql(v: str, t: str) -> str:
    """Text of a value as the profiling jobs print it (timestamps in UTC, trailing zeros dropped)."""
    if t == "timestamp":
        full = f"strftime(timezone('UTC', {v}), '%Y-%m-%d %H:%M:%S.%f')"
        return f"regexp_replace(regexp_replace({full}, '0+$', ''), '\\.$', '')"
    return f"CAST({v} AS VARCHAR)"


ROSTER_VALUE_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS ordinal, "
    f"{_text_sql('v', t)} AS value FROM (SELECT DISTINCT {_v(c, t)} AS v FROM roster WHERE {_v(c, t)} IS NOT NULL) "
    f"WHERE (SELECT count(DISTINCT {_v(c, t)}) FROM roster) BETWEEN 1 AND 10"
    for c, t in _ROSTER_COLUMNS
)

ROSTER_COLUMN_MODES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH f AS (SELECT {_v(c, t)} AS v, count(*) AS n FROM roster WHERE {_v(c, t)} IS NOT NULL GROUP BY 1) "
    f"SELECT '{c}' AS column_name, (SELECT {_text_sql('v', t)} FROM f ORDER BY n DESC, v LIMIT 1) AS mode, "
    f"coalesce((SELECT max(n) FROM f), 0) AS mode_count)"
    for c, t in _ROSTER_COLUMNS
)
