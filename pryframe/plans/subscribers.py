"""Streaming-service subscriber cleaning, churn flags and watch-time smoothing.

Subscriber exports are raw and text-typed.  ``clean_subscribers`` keeps each user's
latest snapshot, normalises the country code, treats age 0 / NaN / NULL as missing
and fills it from the country median (else the overall median), parses dates in
the accepted spellings and derives tenure.  ``subscriber_flag_table`` encodes
gender and the cancel / rejoin answers and derives the churn-risk flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pryframe.functions.nulls import nan_to_null
from pryframe.functions.text import ntz_micros, parse_datetime, strip_ws, whole_days_between
from pryframe.operators import clean, smoothing
from pryframe.operators.quantiles import exact_median, frequency_table, quantiles_from_frequencies
from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize, publish, shared_dir

AGE_SENTINEL = 0
GENDER_CODES = {"female": 0, "male": 1}
YES_NO = {"yes": 1, "no": 0}
SMOOTHING_ALPHA = 0.3


# Reference SQL (DuckDB dialect) stating what the subscriber jobs return.
_KEPT_SQL = """
d AS (SELECT DISTINCT * FROM subscribers),
m AS (SELECT *, max(snapshot_at) OVER (PARTITION BY user_id) AS mx FROM d),
t AS (SELECT * FROM m WHERE snapshot_at = mx),
k AS (SELECT * FROM t WHERE user_id IN (SELECT user_id FROM t GROUP BY user_id HAVING count(*) = 1))
"""

SUBSCRIBER_FLAGS_SQL = "WITH " + _KEPT_SQL + """,
f AS (
  SELECT user_id,
    CASE lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) WHEN 'female' THEN 0 WHEN 'male' THEN 1 ELSE -1 END AS gender_code,
    CASE lower(regexp_replace(cancelled, '^\\s+|\\s+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS cancelled_flag,
    CASE lower(regexp_replace(rejoined, '^\\s+|\\s+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS rejoined_flag
  FROM k)
SELECT *, CASE WHEN cancelled_flag = 1 AND rejoined_flag = 0 THEN 1 ELSE 0 END AS churn_risk FROM f
"""

_DATE_SQL = """CASE
  WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%d')
  WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_full_match({s}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({s}, '%m/%d/%Y')
END"""

_USERS_SQL = _KEPT_SQL + """,
u AS (
  SELECT user_id,
    nullif(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS country,
    CASE WHEN age IS NULL OR isnan(age) OR age = 0 THEN NULL ELSE age END AS age,
    regexp_replace(signup_date, '^\\s+|\\s+$', '', 'g') AS sd,
    regexp_replace(last_active, '^\\s+|\\s+$', '', 'g') AS la,
    plan, avg_watch_minutes
  FROM k),
med AS (SELECT country, count(*) AS users, count(age) AS with_age, median(age) AS median_age FROM u GROUP BY country),
fills AS (SELECT med.*, coalesce(median_age, (SELECT median(age) FROM u)) AS fill_age FROM med)
"""

COUNTRY_AGE_MEDIANS_SQL = "WITH " + _USERS_SQL + """
SELECT country, users, with_age, users - with_age AS missing_age, median_age, fill_age FROM fills
"""

SUBSCRIBER_CLEAN_SQL = "WITH " + _USERS_SQL + """,
c AS (
  SELECT u.user_id, u.country, u.age, CAST(trunc(coalesce(u.age, fills.fill_age)) AS BIGINT) AS age_filled,
    """ + _DATE_SQL.format(s="u.sd") + """ AS signup_at,
    """ + _DATE_SQL.format(s="u.la") + """ AS last_active_at,
    u.plan, u.avg_watch_minutes
  FROM u JOIN fills ON u.country IS NOT DISTINCT FROM fills.country)
SELECT user_id, country, age, age_filled, signup_at, last_active_at,
  CAST(floor(date_diff('microsecond', signup_at, last_active_at) / 86400000000.0) AS BIGINT) AS tenure_days,
  plan, avg_watch_minutes
FROM c
"""

CHURN_RATE_SQL = (
    "WITH f AS (" + SUBSCRIBER_FLAGS_SQL + ") SELECT count(*) AS users, count_if(churn_risk = 1) AS at_risk, "
    "CASE WHEN count(*) > 0 THEN count_if(churn_risk = 1) / count(*) END AS churn_rate FROM f"
)

CHURN_BY_COUNTRY_SQL = (
    "WITH c AS (" + SUBSCRIBER_CLEAN_SQL + "), f AS (" + SUBSCRIBER_FLAGS_SQL + ") "
    "SELECT c.country, n.country_name, count(*) AS users, count_if(f.churn_risk = 1) AS at_risk, "
    "count_if(f.churn_risk = 1) / count(*) AS churn_rate, avg(c.age_filled) AS mean_age, "
    "avg(CASE WHEN NOT isnan(c.avg_watch_minutes) THEN c.avg_watch_minutes END) AS mean_watch "
    "FROM c JOIN f USING (user_id) LEFT JOIN countries n ON c.country = n.country_code "
    "GROUP BY c.country, n.country_name"
)

SIGNUP_COHORT_CHURN_SQL = (
    "WITH c AS (" + SUBSCRIBER_CLEAN_SQL + "), f AS (" + SUBSCRIBER_FLAGS_SQL + ") "
    "SELECT CAST(date_trunc('month', c.signup_at) AS DATE) AS cohort, count(*) AS users, "
    "count_if(f.churn_risk = 1) AS at_risk, count_if(f.churn_risk = 1) / count(*) AS churn_rate, "
    "median(c.tenure_days) AS median_tenure "
    "FROM c JOIN f USING (user_id) WHERE c.signup_at IS NOT NULL GROUP BY 1"
)

SUBSCRIBER_PLAN_CHURN_SQL = (
    "WITH c AS (" + SUBSCRIBER_CLEAN_SQL + "), f AS (" + SUBSCRIBER_FLAGS_SQL + ") "
    "SELECT c.plan, count(*) AS users, count_if(f.churn_risk = 1) AS at_risk, "
    "count_if(f.churn_risk = 1) / count(*) AS churn_rate, "
    "avg(CASE WHEN NOT isnan(c.avg_watch_minutes) THEN c.avg_watch_minutes END) AS mean_watch "
    "FROM c JOIN f USING (user_id) GROUP BY c.plan"
)

SUBSCRIBER_RETENTION_CURVE_SQL = (
    "WITH u AS (SELECT c.plan, c.tenure_days, f.churn_risk FROM (" + SUBSCRIBER_CLEAN_SQL + ") c JOIN (" + SUBSCRIBER_FLAGS_SQL + ") f USING (user_id) "
    "WHERE c.tenure_days >= 0), "
    "d AS (SELECT a.plan, a.tenure_days, a.lost, (SELECT count(*) FROM u WHERE u.plan IS NOT DISTINCT FROM a.plan AND u.tenure_days >= a.tenure_days) AS at_risk "
    "FROM (SELECT plan, tenure_days, count(*) AS lost FROM u WHERE churn_risk = 1 GROUP BY 1, 2) a) "
    "SELECT plan, tenure_days, at_risk, lost, product(1 - lost / at_risk) OVER (PARTITION BY plan ORDER BY tenure_days) AS retained FROM d"
)

SUBSCRIBER_RECENCY_SQL = (
    "WITH c AS (" + SUBSCRIBER_CLEAN_SQL + ") SELECT user_id, "
    "CAST(floor(date_diff('microsecond', last_active_at, (SELECT max(last_active_at) FROM c)) / 86400000000.0) AS BIGINT) "
    "AS recency_days FROM c"
)


def latest_snapshots(subs: DataFrame) -> DataFrame:
    """One row per user: the latest snapshot, repeats counted once, ties dropped."""
    return clean.latest_unique_delivery(subs, "user_id", "snapshot_at")


def _with_ages(kept: DataFrame) -> DataFrame:
    country = strip_ws(F.upper(F.col("country")))
    return kept.withColumns({
        "country": F.when(country != "", country),
        "age": clean.sentinel_to_null(F.col("age"), AGE_SENTINEL),
    })


def age_fill_values(users: DataFrame) -> DataFrame:
    """Per cleaned country (NULL included): users, ages present, median and the fill value."""
    per_country = users.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"), F.count("age").alias("with_age")
    )
    # One frequency table of (country, age) serves the country medians and, summed
    # over countries, the overall median.
    freq = frequency_table(users.withColumn("_k", F.coalesce(F.col("country"), F.lit("\u0000"))), "age", ["_k"])
    med = quantiles_from_frequencies(freq, [0.5], ["_k"], ["median_age"])
    overall_freq = freq.groupBy("_v").agg(F.sum("_w").alias("_w"))
    overall = quantiles_from_frequencies(overall_freq, [0.5], [], ["overall"]).select("overall")
    j = per_country.withColumn("_k", F.coalesce(F.col("country"), F.lit("\u0000"))).join(
        med.drop("n"), "_k", "left"
    ).drop("_k")
    # One row holding the overall median.
    j = j.crossJoin(F.broadcast(overall))
    return j.select(
        "country", "users", "with_age", (F.col("users") - F.col("with_age")).alias("missing_age"), "median_age",
        F.coalesce(F.col("median_age"), F.col("overall")).alias("fill_age"),
    )


def _clean_from_kept(kept: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Cleaned rows; the columns ``also`` of ``kept`` are passed through."""
    # The counts per country, the age medians and the rows themselves all read the kept
    # snapshots, so those are found and written once.
    columns = ["user_id", "country", "age", "signup_date", "last_active", "plan", "avg_watch_minutes", *also]
    users = materialize(_with_ages(kept).select(*columns), "subscribers-kept")
    # One row per cleaned country value.  Dirty codes give no proven bound, so no hint:
    # written first, the table has a known size, and the subscribers are only shuffled by
    # country if it is too large to broadcast.
    fills = materialize(age_fill_values(users).select("country", "fill_age"), "age-fills")
    j = users.join(fills, users["country"].eqNullSafe(fills["country"]), "left").drop(fills["country"])
    out = j.select(
        "user_id", "country", "age",
        F.coalesce(F.col("age"), F.col("fill_age")).cast("bigint").alias("age_filled"),
        parse_datetime(F.col("signup_date")).alias("signup_at"),
        parse_datetime(F.col("last_active")).alias("last_active_at"),
        "plan", "avg_watch_minutes", *also,
    )
    return out.withColumn("tenure_days", whole_days_between(F.col("signup_at"), F.col("last_active_at"))).select(
        "user_id", "country", "age", "age_filled", "signup_at", "last_active_at", "tenure_days", "plan",
        "avg_watch_minutes", *also,
    )


def clean_subscribers(subs: DataFrame) -> DataFrame:
    """One cleaned row per subscriber (see module docstring)."""
    return _clean_from_kept(latest_snapshots(subs))


FLAGS = ["gender_code", "cancelled_flag", "rejoined_flag", "churn_risk"]


def _with_flags(kept: DataFrame) -> DataFrame:
    codes = kept.withColumns({
        "gender_code": clean.encode_categories(F.col("gender"), GENDER_CODES, -1),
        "cancelled_flag": clean.encode_categories(F.col("cancelled"), YES_NO),
        "rejoined_flag": clean.encode_categories(F.col("rejoined"), YES_NO),
    })
    return codes.withColumn("churn_risk", clean.rule_flag((F.col("cancelled_flag") == 1) & (F.col("rejoined_flag") == 0)))


def subscriber_flag_table(subs: DataFrame) -> DataFrame:
    """Gender and cancel/rejoin codes and the churn-risk flag per kept subscriber."""
    return _with_flags(latest_snapshots(subs)).select("user_id", *FLAGS)


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "subscribers")


def subscriber_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one cleaned row per subscriber (dates parsed, ages filled, tenure derived) and return the table."""
    return materialize(clean_subscribers(_subs(spark, data_dir)), "subscribers")


def subscriber_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and cancel/rejoin codes and the churn-risk flag per subscriber."""
    return subscriber_flag_table(_subs(spark, data_dir))


def subscriber_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each user's last activity to the latest activity in the data."""
    c = clean_subscribers(_subs(spark, data_dir))
    return clean.recency_days(c, "last_active_at").select("user_id", "recency_days")


def unread_values(subs: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw texts that cleaning cannot interpret: ``column_name, raw_value, users``.

    Only the rows that cleaning keeps count.  A text is listed as delivered, so spellings
    that differ in case or white space have rows of their own.
    """
    kept = latest_snapshots(subs)

    def plain(column: str) -> Column:
        return F.lower(strip_ws(F.col(column)))

    codes = countries.select(F.lower("country_code").alias("_code")).distinct()
    kept = kept.join(codes, plain("country") == F.col("_code"), "left")
    unread = {
        "signup_date": parse_datetime(F.col("signup_date")).isNull(),
        "last_active": parse_datetime(F.col("last_active")).isNull(),
        "gender": ~plain("gender").isin(*GENDER_CODES, "unknown"),
        "cancelled": ~plain("cancelled").isin(*YES_NO),
        "rejoined": ~plain("rejoined").isin(*YES_NO),
        "country": F.col("_code").isNull(),
    }
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(test, F.col(c)).alias("raw_value")) for c, test in unread.items()])
    return kept.select(F.inline(texts)).where("raw_value IS NOT NULL").groupBy("column_name", "raw_value").agg(F.count("*").alias("users"))


def subscriber_unread_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriber texts that cleaning cannot interpret, with how many users have them."""
    return unread_values(_subs(spark, data_dir), load_table(spark, data_dir, "countries"))


def country_age_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: users, usable ages, the median and the value used to fill gaps."""
    users = _with_ages(latest_snapshots(_subs(spark, data_dir)))
    return age_fill_values(users)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers, those at churn risk, and the churn rate."""
    f = subscriber_flag_table(_subs(spark, data_dir))
    agg = f.agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("churn_risk") == 1).alias("at_risk"))
    return agg.withColumn("churn_rate", F.when(F.col("users") > 0, F.col("at_risk") / F.col("users")))


def _clean_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_from_kept(_with_flags(latest_snapshots(_subs(spark, data_dir))), FLAGS)


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, mean filled age and mean watch time per cleaned country."""
    j = _clean_with_flags(spark, data_dir)
    g = j.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("churn_risk") == 1).alias("at_risk"),
        F.avg("age_filled").alias("mean_age"),
        F.avg(nan_to_null(F.col("avg_watch_minutes"))).alias("mean_watch"),
    )
    countries = load_table(spark, data_dir, "countries").select(
        F.col("country_code"), F.col("country_name")
    )
    out = g.join(countries, g["country"] == countries["country_code"], "left")
    return out.select(
        "country", "country_name", "users", "at_risk", (F.col("at_risk") / F.col("users")).alias("churn_rate"),
        "mean_age", "mean_watch",
    )


def subscriber_plan_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and mean watch time per subscription plan; a missing plan is its own group."""
    j = _clean_with_flags(spark, data_dir)
    g = j.groupBy("plan").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("churn_risk") == 1).alias("at_risk"),
        F.avg(nan_to_null(F.col("avg_watch_minutes"))).alias("mean_watch"),
    )
    return g.select("plan", "users", "at_risk", (F.col("at_risk") / F.col("users")).alias("churn_rate"), "mean_watch")


def retention_curve(subs: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of each plan's subscribers still there after each day of tenure.

    A subscriber at churn risk left on the last day of the tenure; any other is known to
    have stayed up to that day.  Those whose tenure is unknown or negative don't count.
    There is a row for every day on which a subscriber of the plan left: ``at_risk`` of
    them were there until that day, ``lost`` left on it.

    Subscribers are first counted per plan and day, so the running sums go over days.
    """
    tenure = whole_days_between(parse_datetime(F.col("signup_date")), parse_datetime(F.col("last_active")))
    counts = _with_flags(latest_snapshots(subs)).groupBy("plan", tenure.alias("tenure_days")).agg(
        F.count("*").alias("ended"), F.sum("churn_risk").alias("lost")
    )
    # Written, as a filter on the days would take the parsing of dates along to the rows.
    days = materialize(counts, "tenure-days").where("tenure_days >= 0")
    plan = Window.partitionBy("plan")
    until = plan.orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    there = days.withColumn("at_risk", F.sum("ended").over(plan) - F.sum("ended").over(until) + F.col("ended"))
    kept = there.withColumn("retained", F.product(1 - F.col("lost") / F.col("at_risk")).over(until))
    return kept.where("lost > 0").select("plan", "tenure_days", "at_risk", "lost", "retained")


def subscriber_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each plan's subscribers retained after each day of tenure."""
    return retention_curve(_subs(spark, data_dir))


def signup_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and exact median tenure per signup month."""
    # Written once: the cohort counts and the tenure median both read it, and filters on
    # the stored dates no longer drag the date parsing into every pushed-down predicate.
    j = materialize(_clean_with_flags(spark, data_dir), "subscribers-clean").where(F.col("signup_at").isNotNull())
    j = j.withColumn("cohort", F.trunc(F.to_date("signup_at"), "month"))
    g = j.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("churn_risk") == 1).alias("at_risk"))
    med = exact_median(j, "tenure_days", ["cohort"], "median_tenure").drop("n")
    return g.join(med, "cohort", "left").select(
        "cohort", "users", "at_risk", (F.col("at_risk") / F.col("users")).alias("churn_rate"), "median_tenure"
    )


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_subscribers(_subs(spark, data_dir)).where(F.col("signup_at").isNotNull())
    return c.select("user_id", "avg_watch_minutes", F.col("signup_at"), ntz_micros(F.col("signup_at")).alias("_t"))


def watch_time_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed watch time (alpha 0.3) in signup order, ties by user_id."""
    s = _series(spark, data_dir)
    return smoothing.exponential_smoothing(
        s, "avg_watch_minutes", ["_t", "user_id"], ["user_id"], SMOOTHING_ALPHA
    ).select("user_id", "seq", "smoothed")


def final_smoothed_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last value of the smoothed watch-time series, also rounded half-even to 2 decimals."""
    s = _series(spark, data_dir)
    f = smoothing.final_smoothed(s, "avg_watch_minutes", ["_t", "user_id"], SMOOTHING_ALPHA)
    return f.select("n", "final_value", F.bround("final_value", 2).alias("final_rounded"))


def events_value_smoothing_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final smoothed event value over all events in (ts, event_id, value) order."""
    ev = load_table(spark, data_dir, "events").select("ts", "event_id", "value")
    return smoothing.final_smoothed(ev, "value", ["ts", "event_id", "value"], SMOOTHING_ALPHA)


def feature_table(users: DataFrame) -> DataFrame:
    """The finished subscriber table from cleaned rows with flags, with each user's place ``seq`` in the smoothed series.

    Recency and the smoothing of watch time run over all users; those without a readable
    signup date have no place in the series and no smoothed value.
    """
    series = users.where("signup_at IS NOT NULL").select("user_id", "avg_watch_minutes", ntz_micros(F.col("signup_at")).alias("_t"))
    smoothed = smoothing.exponential_smoothing(series, "avg_watch_minutes", ["_t", "user_id"], ["user_id"], SMOOTHING_ALPHA)
    return clean.recency_days(users, "last_active_at").join(smoothed, "user_id", "left").select(
        "user_id", "country",
        F.col("age_filled").alias("age"),
        "tenure_days",
        F.col("recency_days").alias("days_since_last_active"),
        "gender_code",
        F.col("cancelled_flag").alias("cancelled_code"),
        F.col("rejoined_flag").alias("rejoined_code"),
        "churn_risk", "plan",
        nan_to_null(F.col("avg_watch_minutes")).alias("avg_watch_minutes"),
        F.col("smoothed").alias("smoothed_engagement"),
        "seq",
    )


def feature_report(features: DataFrame) -> DataFrame:
    """One row: mean tenure to 2 decimals, mean churn risk to 3, and the last smoothed value to 2."""
    return features.agg(
        F.bround(F.avg("tenure_days"), 2).alias("mean_tenure_days"),
        F.bround(F.avg("churn_risk"), 3).alias("mean_churn_risk"),
        F.bround(F.max_by("smoothed_engagement", "seq"), 2).alias("last_smoothed_engagement"),
    )


def subscriber_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the finished subscriber table and its report under ``folder``, and return the table.

    The default folder is ``subscriber-features`` in the shared folder; the report lies in
    ``report`` beside the ``table``.
    """
    folder = folder or f"{shared_dir(spark)}/subscriber-features"
    features = materialize(feature_table(materialize(_clean_with_flags(spark, data_dir), "subscribers-clean")), "features")
    publish(feature_report(features), f"{folder}/report")
    return publish(features.drop("seq"), f"{folder}/table")


def _final_smoothed_sql(series: str, x: str, order: str, alpha: float) -> str:
    """The last smoothed value as one weighted sum: the first value weighs
    (1 - alpha)^(M - 1) and every later value alpha * (1 - alpha)^(M - c), with c the
    running count of values and M the total count."""
    return f"""
o AS (SELECT {x} AS x, row_number() OVER (ORDER BY {order}) AS seq FROM {series}),
c AS (SELECT x, count(x) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM o),
m AS (SELECT count(*) AS n, max(c) AS mm FROM c)
SELECT n, (SELECT CASE WHEN max(c) > 0 THEN sum(CASE WHEN x IS NULL THEN 0.0 WHEN c = 1 THEN pow({1 - alpha}, mm - 1) * x
  ELSE {alpha} * pow({1 - alpha}, mm - c) * x END) END FROM c) AS final_value
FROM m"""


_WATCH_SERIES_SQL = (
    "WITH sc AS (" + SUBSCRIBER_CLEAN_SQL + "), "
    "series AS (SELECT user_id, signup_at, CASE WHEN isnan(avg_watch_minutes) THEN NULL ELSE avg_watch_minutes END AS w "
    "FROM sc WHERE signup_at IS NOT NULL),"
)

FINAL_SMOOTHED_WATCH_TIME_SQL = (
    _WATCH_SERIES_SQL + " f AS (WITH " + _final_smoothed_sql("series", "w", "signup_at, user_id", SMOOTHING_ALPHA)
    + ") SELECT n, final_value, CAST(round_even(final_value, 2) AS DOUBLE) AS final_rounded FROM f"
)

EVENTS_VALUE_SMOOTHING_FINAL_SQL = "WITH " + _final_smoothed_sql(
    "(SELECT CASE WHEN isnan(value) THEN NULL ELSE value END AS v, ts, event_id, value FROM events)",
    "v", "ts, event_id, value", SMOOTHING_ALPHA,
)

WATCH_TIME_SMOOTHING_SQL = _WATCH_SERIES_SQL + f"""
o AS (SELECT user_id, w, row_number() OVER (ORDER BY signup_at, user_id) AS seq FROM series),
c AS (SELECT *, count(w) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM o)
SELECT a.user_id, a.seq,
  CASE WHEN a.c = 0 THEN NULL ELSE sum(CASE WHEN b.w IS NULL THEN 0.0 WHEN b.c = 1 THEN pow({1 - SMOOTHING_ALPHA}, a.c - 1) * b.w
    ELSE {SMOOTHING_ALPHA} * pow({1 - SMOOTHING_ALPHA}, a.c - b.c) * b.w END) END AS smoothed
FROM c a JOIN c b ON b.seq <= a.seq
GROUP BY a.user_id, a.seq, a.c
"""

SUBSCRIBER_FEATURES_SQL = (
    "WITH c AS (" + SUBSCRIBER_CLEAN_SQL + "), f AS (" + SUBSCRIBER_FLAGS_SQL + "), r AS (" + SUBSCRIBER_RECENCY_SQL + "), w AS (" + WATCH_TIME_SMOOTHING_SQL + ") "
    "SELECT user_id, country, age_filled AS age, tenure_days, recency_days AS days_since_last_active, gender_code, cancelled_flag AS cancelled_code, "
    "rejoined_flag AS rejoined_code, churn_risk, plan, CASE WHEN NOT isnan(avg_watch_minutes) THEN avg_watch_minutes END AS avg_watch_minutes, "
    "smoothed AS smoothed_engagement FROM c JOIN f USING (user_id) JOIN r USING (user_id) LEFT JOIN w USING (user_id)"
)

_UNREAD_SQL = {
    "signup_date": "c.signup_at IS NULL",
    "last_active": "c.last_active_at IS NULL",
    "gender": "{v} NOT IN ('female', 'male', 'unknown')",
    "cancelled": "{v} NOT IN ('yes', 'no')",
    "rejoined": "{v} NOT IN ('yes', 'no')",
    "country": "{v} NOT IN (SELECT lower(country_code) FROM countries)",
}

SUBSCRIBER_UNREAD_VALUES_SQL = "WITH " + _KEPT_SQL + ", c AS (" + SUBSCRIBER_CLEAN_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, k.{column} AS raw_value, count(*) AS users FROM k JOIN c USING (user_id) WHERE k.{column} IS NOT NULL AND "
    + test.format(v=f"lower(regexp_replace(k.{column}, '^\\s+|\\s+$', '', 'g'))") + f" GROUP BY k.{column}"
    for column, test in _UNREAD_SQL.items()
)
