"""Team-experience survey analysis.

Raw responses are delivered at least once and some arrive late.  ``score_responses``
keeps one delivery per response, blanks out-of-scale item values and computes eight
composite scores.  Every other job here starts from those scored rows and skips
NULLs per variable unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pryframe.functions.stats import pearson_from
from pryframe.operators import clean, correlation, groups, regression, validation
from pryframe.sources.parquet import load_table, table_glob
from pryframe.sources.workspace import materialize, work_path
from pryframe.streaming import upsert

# Valid range of each questionnaire item: 1-5 agreement items and 6-10 rating items.
ITEM_SCALES = {
    "TC1": (1, 5), "TC2": (1, 5), "PS1": (1, 5), "PS2": (1, 5), "SE1": (1, 5),
    "SE2": (1, 5), "NPS1": (1, 5), "NPS2": (1, 5), "GO1": (1, 5),
    "SIB1": (6, 10), "SIB2": (6, 10), "CA1": (6, 10), "RLS1": (6, 10),
}

# Composite scales: each score is the mean of its items.
SCALES = {
    "TeamCohesion": ["TC1", "TC2"],
    "SocialIdentity": ["SIB1", "SIB2"],
    "PsychSafety": ["PS1", "PS2"],
    "SelfEfficacy": ["SE1", "SE2"],
    "Performance": ["CA1"],
    "Learning": ["RLS1"],
    "Growth": ["GO1"],
    "WillingnessFuture": ["NPS1", "NPS2"],
}

# The eight analysis variables in report order.
VARIABLES = [
    "TeamCohesion", "SocialIdentity", "PsychSafety", "SelfEfficacy",
    "Performance", "Learning", "Growth", "WillingnessFuture",
]

CONDITIONS = ["TeamCohesion", "SocialIdentity", "PsychSafety", "SelfEfficacy"]

# Right-closed bands: 6-10 ratings and 1-5 scores.
RATING_EDGES, RATING_LABELS = [5, 8, 9, 11], ["Low (6-8)", "Medium (9)", "High (10)"]
SCORE_EDGES, SCORE_LABELS = [0, 3, 4, 6], ["Low (1-3)", "Medium (4)", "High (5)"]

SURVEY_SCORES_SQL = """
WITH d AS (SELECT DISTINCT * FROM survey_responses),
m AS (SELECT *, max(received_at) OVER (PARTITION BY response_id) AS mx FROM d),
t AS (SELECT * FROM m WHERE received_at = mx),
k AS (SELECT * FROM t WHERE response_id IN (SELECT response_id FROM t GROUP BY response_id HAVING count(*) = 1)),
c AS (
  SELECT response_id, respondent_id, team_id, wave, submitted_at,
    CASE WHEN TC1 BETWEEN 1 AND 5 THEN TC1 END AS TC1, CASE WHEN TC2 BETWEEN 1 AND 5 THEN TC2 END AS TC2,
    CASE WHEN PS1 BETWEEN 1 AND 5 THEN PS1 END AS PS1, CASE WHEN PS2 BETWEEN 1 AND 5 THEN PS2 END AS PS2,
    CASE WHEN SE1 BETWEEN 1 AND 5 THEN SE1 END AS SE1, CASE WHEN SE2 BETWEEN 1 AND 5 THEN SE2 END AS SE2,
    CASE WHEN NPS1 BETWEEN 1 AND 5 THEN NPS1 END AS NPS1, CASE WHEN NPS2 BETWEEN 1 AND 5 THEN NPS2 END AS NPS2,
    CASE WHEN GO1 BETWEEN 1 AND 5 THEN GO1 END AS GO1,
    CASE WHEN SIB1 BETWEEN 6 AND 10 THEN SIB1 END AS SIB1, CASE WHEN SIB2 BETWEEN 6 AND 10 THEN SIB2 END AS SIB2,
    CASE WHEN CA1 BETWEEN 6 AND 10 THEN CA1 END AS CA1, CASE WHEN RLS1 BETWEEN 6 AND 10 THEN RLS1 END AS RLS1
  FROM k)
SELECT response_id, respondent_id, team_id, wave, submitted_at,
  (TC1 + TC2) / 2.0 AS TeamCohesion, (SIB1 + SIB2) / 2.0 AS SocialIdentity,
  (PS1 + PS2) / 2.0 AS PsychSafety, (SE1 + SE2) / 2.0 AS SelfEfficacy,
  CAST(CA1 AS DOUBLE) AS Performance, CAST(RLS1 AS DOUBLE) AS Learning,
  CAST(GO1 AS DOUBLE) AS Growth, (NPS1 + NPS2) / 2.0 AS WillingnessFuture
FROM c
"""

SURVEY_SUMMARY_TABLE_SQL = (
    "WITH s AS (" + SURVEY_SCORES_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{v}' AS variable, count({v}) AS count, avg({v}) AS mean, "
        f"stddev_samp({v}) AS std, min({v}) AS min, max({v}) AS max, max({v}) - min({v}) AS range FROM s"
        for i, v in enumerate(VARIABLES)
    )
)


def _c(name: str):
    return F.col(f"`{name}`")


def score_kept(kept: DataFrame) -> DataFrame:
    """Blank out-of-scale items and compute the eight scores of already deduplicated rows."""
    in_scale = kept.withColumns(
        {item: F.when(_c(item).between(lo, hi), _c(item)) for item, (lo, hi) in ITEM_SCALES.items()}
    )
    scored = clean.composite_scores(in_scale, SCALES)
    return scored.select(
        "response_id", "respondent_id", "team_id", "wave", "submitted_at", *VARIABLES, "received_at"
    )


def score_responses(responses: DataFrame) -> DataFrame:
    """One scored row per kept response (see module docstring)."""
    return score_kept(clean.latest_unique_delivery(responses, "response_id", "received_at"))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_responses(load_table(spark, data_dir, "survey_responses"))


def survey_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the scored response table, one row per kept response with eight scores, and return it."""
    return materialize(_scores(spark, data_dir).drop("received_at"), "survey-scores")


def start_score_stream(
    responses: DataFrame, log_path: str, checkpoint_path: str, available_now: bool = True
):
    """Keep, per response_id, the extremes that decide its kept delivery, as a stream.

    ``responses`` is a streaming read of raw survey rows.  The state per response is
    the largest and smallest whole row at its latest ``received_at``; the scored
    table is derived from the change log by ``scored_from_log``.
    """
    aggs = clean.unique_delivery_aggs(responses, "received_at")
    return upsert.start_keyed_upsert(responses, ["response_id"], aggs, log_path, checkpoint_path, available_now)


def scored_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The scored response table as maintained by ``start_score_stream``."""
    extremes = upsert.current_rows(spark, log_path, ["response_id"])
    return score_kept(clean.pick_unique_delivery(extremes)).drop("received_at")


def survey_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every survey response through the keyed upsert and return the maintained table."""
    schema = load_table(spark, data_dir, "survey_responses").schema
    base = work_path(spark, "survey_score_stream")
    stream = upsert.file_stream(spark, table_glob(data_dir, "survey_responses"), schema)
    start_score_stream(stream, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return scored_from_log(spark, f"{base}/log")


def summary_table(scores: DataFrame, variables=VARIABLES) -> DataFrame:
    """count, mean, sample std, min, max and range per variable, in one aggregate."""
    aggs = []
    for i, v in enumerate(variables):
        aggs += [
            F.count(_c(v)).alias(f"n{i}"), F.avg(_c(v)).alias(f"m{i}"), F.stddev_samp(_c(v)).alias(f"s{i}"),
            F.min(_c(v)).alias(f"lo{i}"), F.max(_c(v)).alias(f"hi{i}"),
        ]
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(v).alias("variable"), F.col(f"n{i}").alias("count"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"), (F.col(f"hi{i}") - F.col(f"lo{i}")).alias("range"),
        )
        for i, v in enumerate(variables)
    ]
    return scores.agg(*aggs).select(F.inline(F.array(*rows)))


def survey_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, maximum and range of the eight scores."""
    return summary_table(_scores(spark, data_dir))


def survey_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """64 ordered pairs of the eight scores with pairwise-complete n and clamped r."""
    return correlation.correlation_matrix(_scores(spark, data_dir), VARIABLES)


FACTOR_SETS = {
    "Performance": ["TeamCohesion", "SocialIdentity", "PsychSafety", "SelfEfficacy", "WillingnessFuture"],
    "Growth": ["TeamCohesion", "SocialIdentity", "PsychSafety", "SelfEfficacy"],
}


def survey_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team conditions ranked within each target by signed correlation, with p-values."""
    scores = _scores(spark, data_dir)
    pairs = [(f, t) for t, fs in FACTOR_SETS.items() for f in fs]
    res = correlation.pearson_tests(scores, pairs)
    w = Window.partitionBy("y").orderBy(F.col("r").desc_nulls_last(), F.col("x"))
    return res.select(
        F.col("y").alias("target"),
        F.row_number().over(w).alias("rank"),
        F.col("x").alias("factor"),
        "n", "r", "p_value",
    )


def survey_correlation_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked factor correlations with shared variance (r squared) and a '***' label for p < 0.001."""
    ranked = survey_factor_ranking(spark, data_dir)
    return ranked.select(
        "target", "factor", "r", "p_value",
        (F.col("r") * F.col("r")).alias("shared_variance"),
        F.when(F.col("p_value") < 0.001, F.lit("***")).otherwise(F.lit("")).alias("label"),
    )


PAIR_TESTS = [
    ("Performance", "WillingnessFuture"), ("PsychSafety", "Learning"), ("PsychSafety", "SelfEfficacy"),
    ("SelfEfficacy", "Performance"), ("PsychSafety", "Performance"), ("SelfEfficacy", "PsychSafety"),
]


def survey_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation tests (n, r, t, p) for the score pairs the analysis reports."""
    return correlation.pearson_tests(_scores(spark, data_dir), PAIR_TESTS).select(
        "x", "y", "n", "r", "t_stat", "p_value"
    )


TREND_PAIRS = [(f, "Performance") for f in FACTOR_SETS["Performance"]] + [
    ("Performance", "WillingnessFuture"), ("PsychSafety", "Learning"), ("PsychSafety", "SelfEfficacy"),
]


def survey_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines for the plotted score pairs."""
    return correlation.trend_lines(_scores(spark, data_dir), TREND_PAIRS).select(
        "x", "y", "n", "slope", "intercept"
    )


COHORT_VARIABLES = [
    "TeamCohesion", "SocialIdentity", "PsychSafety", "SelfEfficacy", "WillingnessFuture", "Learning", "Growth",
]


def survey_performance_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top performers (Performance = 10) against low performers (Performance <= 8)."""
    scores = _scores(spark, data_dir)
    perf = F.col("Performance")
    return correlation.compare_cohorts(scores, perf == 10, perf <= 8, COHORT_VARIABLES)


REGRESSION_TARGETS = ["Performance", "Growth"]


def _regression_rows(scores: DataFrame) -> DataFrame:
    cols = CONDITIONS + REGRESSION_TARGETS
    out = scores
    for c in cols:
        out = out.where(_c(c).isNotNull())
    return out


def survey_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized OLS coefficients of the four team conditions for Performance and Growth."""
    rows = _regression_rows(_scores(spark, data_dir))
    return regression.coefficient_table(rows, CONDITIONS, REGRESSION_TARGETS, ["performance_coef", "growth_coef"])


def survey_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, intercept and in-sample R squared of the two standardized regressions."""
    rows = _regression_rows(_scores(spark, data_dir))
    return regression.ols_standardized(rows, CONDITIONS, REGRESSION_TARGETS).select(
        "target", "n", "intercept", "r_squared"
    )


def survey_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and R squared of the two regressions on each wave when fitted only on the waves before it."""
    return validation.forward_validation(_scores(spark, data_dir), "wave", CONDITIONS, REGRESSION_TARGETS)


def survey_standardized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the four team conditions for every scored response."""
    z = clean.standardize(_scores(spark, data_dir), CONDITIONS)
    return z.select("response_id", *[f"z_{c}" for c in CONDITIONS])


def survey_median_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low/high half of team cohesion and of psychological safety, and their product."""
    scores = _scores(spark, data_dir)
    meds = clean.global_medians(scores, ["TeamCohesion", "PsychSafety"])
    j = scores.crossJoin(F.broadcast(meds))

    def half(c):
        m = F.col(f"_med_{c}")
        return F.when(_c(c) < m, F.lit("low")).when(_c(c) >= m, F.lit("high"))

    return j.select(
        "response_id",
        half("TeamCohesion").alias("cohesion_half"),
        half("PsychSafety").alias("safety_half"),
        (F.col("PsychSafety") * F.col("TeamCohesion")).alias("ps_x_tc"),
    )


def _band(c: str, rating: bool = False):
    if rating:
        return clean.cut(_c(c), RATING_EDGES, RATING_LABELS)
    return clean.cut(_c(c), SCORE_EDGES, SCORE_LABELS)


def _labels(spark: SparkSession, name: str, labels) -> DataFrame:
    return spark.createDataFrame([(lbl,) for lbl in labels], f"{name} string")


def crosstab_cells(spark: SparkSession, scores: DataFrame) -> DataFrame:
    """All nine performance-by-willingness band cells with their response counts."""
    banded = scores.select(
        _band("Performance", rating=True).alias("performance_band"),
        _band("WillingnessFuture").alias("willingness_band"),
    ).where(F.col("performance_band").isNotNull() & F.col("willingness_band").isNotNull())
    counts = banded.groupBy("performance_band", "willingness_band").agg(F.count(F.lit(1)).alias("n"))
    grid = _labels(spark, "performance_band", RATING_LABELS).crossJoin(
        _labels(spark, "willingness_band", SCORE_LABELS)
    )
    return grid.join(counts, ["performance_band", "willingness_band"], "left").select(
        "performance_band", "willingness_band", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def performance_willingness_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses by performance band and willingness band; all nine cells, zeros included."""
    return crosstab_cells(spark, _scores(spark, data_dir))


def performance_willingness_row_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crosstab cell as a percent of its performance band."""
    cells = crosstab_cells(spark, _scores(spark, data_dir))
    return groups.row_percent(cells, "performance_band")


def _band_stats(spark: SparkSession, scores: DataFrame, band_col: str, aggs) -> DataFrame:
    banded = scores.withColumn("band", _band(band_col)).where(F.col("band").isNotNull())
    stats = banded.groupBy("band").agg(*aggs)
    return _labels(spark, "band", SCORE_LABELS).join(stats, "band", "left")


def psych_safety_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning, self-efficacy and performance statistics per psychological-safety band."""
    scores = _scores(spark, data_dir)
    aggs = [
        F.avg("Learning").alias("learning_mean"), F.stddev_samp("Learning").alias("learning_std"),
        F.count("Learning").alias("learning_count"),
        F.avg("SelfEfficacy").alias("efficacy_mean"), F.stddev_samp("SelfEfficacy").alias("efficacy_std"),
        F.avg("Performance").alias("performance_mean"), F.stddev_samp("Performance").alias("performance_std"),
    ]
    out = _band_stats(spark, scores, "PsychSafety", aggs)
    return out.withColumn("learning_count", F.coalesce(F.col("learning_count"), F.lit(0)).cast("bigint"))


def psych_safety_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent difference of each band's mean Learning and SelfEfficacy from the low band."""
    stats = psych_safety_band_stats(spark, data_dir)
    long = stats.select(
        "band",
        F.inline(F.array(
            F.struct(F.lit("Learning").alias("variable"), F.col("learning_mean").alias("mean")),
            F.struct(F.lit("SelfEfficacy").alias("variable"), F.col("efficacy_mean").alias("mean")),
        )),
    )
    return groups.relative_lift(long, "band", SCORE_LABELS[0])


def growth_band_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and mean team conditions per growth band; all three bands listed."""
    scores = _scores(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(c) for c in CONDITIONS]
    out = _band_stats(spark, scores, "Growth", aggs)
    return out.select("band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *CONDITIONS)


def growth_band_conditions_by_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth-band means transposed: one row per condition, one column per band."""
    bands = growth_band_conditions(spark, data_dir)
    return groups.transpose_summary(bands, "band", CONDITIONS, SCORE_LABELS, ["low", "medium", "high"])


MODERATION_TESTS = [("PsychSafety", "TeamCohesion"), ("SelfEfficacy", "PsychSafety")]


def moderation_test(scores: DataFrame, factor: str, moderator: str, outcome: str = "Performance") -> DataFrame:
    """r of factor and outcome in the low and high halves of the moderator's exact median."""
    meds = clean.global_medians(scores, [moderator])
    m = F.col(f"_med_{moderator}")
    j = scores.crossJoin(F.broadcast(meds))
    low, high = _c(moderator) < m, _c(moderator) >= m
    x, y = _c(factor), _c(outcome)

    def part(cond, tag):
        xs, ys = F.when(cond, x), F.when(cond, y)
        return [
            F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{tag}_rows"),
            F.regr_count(ys, xs).alias(f"{tag}_n"),
            F.regr_sxx(ys, xs).alias(f"{tag}_sxx"),
            F.regr_syy(ys, xs).alias(f"{tag}_syy"),
            F.regr_sxy(ys, xs).alias(f"{tag}_sxy"),
        ]

    agg = j.groupBy(m.alias("median")).agg(*part(low, "lo"), *part(high, "hi"))

    r_low = pearson_from(F.col("lo_sxy"), F.col("lo_sxx"), F.col("lo_syy"), F.col("lo_n"))
    r_high = pearson_from(F.col("hi_sxy"), F.col("hi_sxx"), F.col("hi_syy"), F.col("hi_n"))
    res = agg.select(
        F.lit(factor).alias("factor"), F.lit(moderator).alias("moderator"), "median",
        F.col("lo_rows").alias("n_low"), r_low.alias("r_low"),
        F.col("hi_rows").alias("n_high"), r_high.alias("r_high"),
    )
    both = F.col("r_low").isNotNull() & F.col("r_high").isNotNull()
    return res.withColumns({
        "gap": F.when(both, F.abs(F.col("r_low") - F.col("r_high"))),
        "stronger": F.when(both, F.when(F.abs("r_low") > F.abs("r_high"), "low").otherwise("high")),
    })


def moderation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each factor's link to Performance differs between moderator halves."""
    scores = _scores(spark, data_dir)
    parts = [moderation_test(scores, f, m) for f, m in MODERATION_TESTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mediation_ps_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of psychological safety on performance through self-efficacy."""
    return regression.mediation(_scores(spark, data_dir), "PsychSafety", "SelfEfficacy", "Performance")


QUADRANT_OUTCOMES = ["Performance", "Learning", "Growth", "WillingnessFuture"]


def resilience_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vulnerable (below both medians) and resilient (at or above both) responses, and their gap."""
    # Both medians and the groups read the scores, so responses are scored only once.
    scores = materialize(_scores(spark, data_dir).select("PsychSafety", "TeamCohesion", *QUADRANT_OUTCOMES), "survey-scores")
    meds = clean.global_medians(scores, ["PsychSafety", "TeamCohesion"])
    j = scores.crossJoin(F.broadcast(meds))
    ps, tc = F.col("PsychSafety"), F.col("TeamCohesion")
    mps, mtc = F.col("_med_PsychSafety"), F.col("_med_TeamCohesion")
    vul = F.coalesce((ps < mps) & (tc < mtc), F.lit(False))
    res = F.coalesce((ps >= mps) & (tc >= mtc), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(vul).alias("vn"), F.count_if(res).alias("rn")]
    for o in QUADRANT_OUTCOMES:
        aggs += [F.avg(F.when(vul, _c(o))).alias(f"v_{o}"), F.avg(F.when(res, _c(o))).alias(f"r_{o}")]
    row = j.agg(*aggs)

    def share(n):
        return F.when(F.col("total") > 0, F.col(n) / F.col("total"))

    groups = [
        F.struct(F.lit("vulnerable").alias("grp"), F.col("vn").alias("n"), share("vn").alias("share"),
                 *[F.col(f"v_{o}").alias(o) for o in QUADRANT_OUTCOMES]),
        F.struct(F.lit("resilient").alias("grp"), F.col("rn").alias("n"), share("rn").alias("share"),
                 *[F.col(f"r_{o}").alias(o) for o in QUADRANT_OUTCOMES]),
        F.struct(F.lit("gap").alias("grp"), (F.col("rn") - F.col("vn")).alias("n"),
                 F.lit(None).cast("double").alias("share"),
                 *[(F.col(f"r_{o}") - F.col(f"v_{o}")).alias(o) for o in QUADRANT_OUTCOMES]),
    ]
    return row.select(F.inline(F.array(*groups)))


def confound_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of safety, efficacy and performance, and whether safety's link is stronger."""
    scores = _scores(spark, data_dir)
    pairs = [("SelfEfficacy", "Performance"), ("PsychSafety", "Performance"), ("SelfEfficacy", "PsychSafety")]
    tests = correlation.pearson_tests(scores, pairs)
    agg = tests.agg(
        F.max(F.when((F.col("x") == "SelfEfficacy") & (F.col("y") == "Performance"), F.col("r"))).alias("se_perf"),
        F.max(F.when((F.col("x") == "PsychSafety") & (F.col("y") == "Performance"), F.col("r"))).alias("ps_perf"),
        F.max(F.when((F.col("x") == "SelfEfficacy") & (F.col("y") == "PsychSafety"), F.col("r"))).alias("se_ps"),
    )
    return agg.withColumn("ps_stronger", F.col("ps_perf") > F.col("se_perf"))


def _split_trend_lines(spark: SparkSession, scores: DataFrame, moderator: str, x: str, y: str) -> DataFrame:
    """The line of ``y`` on ``x`` in the low and the high half of ``moderator``; an empty half has n = 0."""
    lines = correlation.grouped_trend_lines(clean.median_split(scores, moderator, "half"), "half", x, y)
    return _labels(spark, "half", ["low", "high"]).join(lines, "half", "left").select(
        "half", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "slope", "intercept"
    )


def cohesion_split_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """PsychSafety-to-Performance line fitted separately in the low and high cohesion halves."""
    return _split_trend_lines(spark, _scores(spark, data_dir), "TeamCohesion", "PsychSafety", "Performance")


def safety_split_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """SelfEfficacy-to-Performance line fitted separately in the low and high psychological-safety halves."""
    return _split_trend_lines(spark, _scores(spark, data_dir), "PsychSafety", "SelfEfficacy", "Performance")


def team_survey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: scored responses, distinct respondents and the mean of each score."""
    scores = _scores(spark, data_dir)
    return scores.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("respondent_id").alias("respondents"),
        *[F.avg(v).alias(v) for v in VARIABLES],
    )


LATE_AFTER_MICROS = 2 * 86_400 * 1_000_000


def team_safety_spread(scores: DataFrame) -> DataFrame:
    """Per team: how psychological safety varies inside the team
    (sample deviation and range) next to its mean safety and performance."""
    return scores.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("PsychSafety").alias("safety_mean"),
        F.stddev_samp("PsychSafety").alias("safety_std"),
        (F.max("PsychSafety") - F.min("PsychSafety")).alias("safety_range"),
        F.avg("Performance").alias("performance_mean"),
    )


def survey_team_safety_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: spread of psychological safety and mean performance."""
    return team_safety_spread(_scores(spark, data_dir))


def wave_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave: scored responses, late deliveries (over 2 days) and the mean of each score."""
    scores = _scores(spark, data_dir)
    late = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) > LATE_AFTER_MICROS
    return scores.groupBy("wave").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(late).alias("late"),
        *[F.avg(v).alias(v) for v in VARIABLES],
    )


APPROX_ACCURACY = 10_000


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (rank error 1/10000 of n) of the eight scores in one pass."""
    scores = _scores(spark, data_dir)
    aggs = []
    for i, v in enumerate(VARIABLES):
        aggs += [
            F.count(_c(v)).alias(f"n{i}"),
            F.percentile_approx(_c(v), [0.25, 0.5, 0.75], APPROX_ACCURACY).alias(f"q{i}"),
        ]
    rows = [
        F.struct(
            F.lit(v).alias("variable"), F.col(f"n{i}").alias("n"),
            F.get(F.col(f"q{i}"), 0).alias("q1"), F.get(F.col(f"q{i}"), 1).alias("median"),
            F.get(F.col(f"q{i}"), 2).alias("q3"),
        )
        for i, v in enumerate(VARIABLES)
    ]
    return scores.agg(*aggs).select(F.inline(F.array(*rows)))


def survey_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the survey analysis and write its four result tables as CSV with headers.

    Returns one row per table with the rows read back from what was written.
    """
    from pryframe.sources.csv import read_csv, write_csv
    from pryframe.sources.workspace import materialize, work_path

    from pryframe.sources.workspace import materialize

    base = out_dir or work_path(spark, "survey_report")
    # The four tables share the scored responses: score once, then read them four times.
    scores = materialize(_scores(spark, data_dir), "survey-scores")
    perf = F.col("Performance")
    tables = {
        "survey_summary_table": summary_table(scores),
        "survey_correlation_matrix": correlation.correlation_matrix(scores, VARIABLES),
        "survey_performance_cohorts": correlation.compare_cohorts(scores, perf == 10, perf <= 8, COHORT_VARIABLES),
        "survey_regression_coefficients": regression.coefficient_table(
            _regression_rows(scores), CONDITIONS, REGRESSION_TARGETS, ["performance_coef", "growth_coef"]
        ),
    }
    counts = []
    for name, df in tables.items():
        path = f"{base}/{name}"
        write_csv(df.coalesce(1), path)
        counts.append(read_csv(spark, path, df.schema).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB dialect) for checking several of these jobs on the same tables.
_SCORED = "WITH s AS (" + SURVEY_SCORES_SQL + ") "


def _pairs_sql(pairs) -> str:
    parts = []
    for x, y in pairs:
        parts.append(
            f"SELECT '{x}' AS x, '{y}' AS y, regr_count({y}, {x}) AS n, regr_sxx({y}, {x}) AS sxx, "
            f"regr_syy({y}, {x}) AS syy, regr_sxy({y}, {x}) AS sxy FROM s"
        )
    return " UNION ALL ".join(parts)


SURVEY_CORRELATION_MATRIX_SQL = (
    _SCORED + ", m AS (" + _pairs_sql([(a, b) for a in VARIABLES for b in VARIABLES]) + ") "
    "SELECT x AS row_var, y AS col_var, n, "
    "CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, "
    "CASE WHEN x = y THEN 1.0 ELSE sxy / sqrt(sxx * syy) END)) END AS r FROM m"
)

SURVEY_PERFORMANCE_COHORTS_SQL = _SCORED + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{v}' AS variable, count(*) FILTER (WHERE Performance = 10) AS high_n, "
    f"count(*) FILTER (WHERE Performance <= 8) AS low_n, avg({v}) FILTER (WHERE Performance = 10) AS high_mean, "
    f"avg({v}) FILTER (WHERE Performance <= 8) AS low_mean, "
    f"avg({v}) FILTER (WHERE Performance = 10) - avg({v}) FILTER (WHERE Performance <= 8) AS difference FROM s"
    for i, v in enumerate(COHORT_VARIABLES)
)


def _band_sql(col: str, rating: bool) -> str:
    edges, labels = (RATING_EDGES, RATING_LABELS) if rating else (SCORE_EDGES, SCORE_LABELS)
    whens = " ".join(
        f"WHEN {col} > {lo} AND {col} <= {hi} THEN '{lbl}'" for lo, hi, lbl in zip(edges[:-1], edges[1:], labels)
    )
    return f"CASE {whens} END"


PERFORMANCE_WILLINGNESS_CROSSTAB_SQL = (
    _SCORED + ", b AS (SELECT " + _band_sql("Performance", True) + " AS performance_band, "
    + _band_sql("WillingnessFuture", False) + " AS willingness_band FROM s), "
    "p AS (SELECT * FROM (VALUES " + ", ".join(f"('{x}')" for x in RATING_LABELS) + ") t(performance_band)), "
    "w AS (SELECT * FROM (VALUES " + ", ".join(f"('{x}')" for x in SCORE_LABELS) + ") t(willingness_band)) "
    "SELECT p.performance_band, w.willingness_band, count(b.performance_band) AS n FROM p CROSS JOIN w "
    "LEFT JOIN b ON b.performance_band = p.performance_band AND b.willingness_band = w.willingness_band "
    "GROUP BY 1, 2"
)

GROWTH_BAND_CONDITIONS_SQL = (
    _SCORED + ", b AS (SELECT *, " + _band_sql("Growth", False) + " AS band FROM s), "
    "l AS (SELECT * FROM (VALUES " + ", ".join(f"('{x}')" for x in SCORE_LABELS) + ") t(band)) "
    "SELECT l.band, count(b.band) AS n, " + ", ".join(f"avg(b.{c}) AS {c}" for c in CONDITIONS)
    + " FROM l LEFT JOIN b ON b.band = l.band GROUP BY l.band"
)

TEAM_SURVEY_SUMMARY_SQL = (
    _SCORED + "SELECT team_id, count(*) AS responses, count(DISTINCT respondent_id) AS respondents, "
    + ", ".join(f"avg({v}) AS {v}" for v in VARIABLES) + " FROM s GROUP BY team_id"
)

SURVEY_TREND_LINES_SQL = (
    _SCORED + ", m AS (" + " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, regr_count({y}, {x}) AS n, regr_sxx({y}, {x}) AS sxx, "
        f"regr_sxy({y}, {x}) AS sxy, regr_avgx({y}, {x}) AS mx, regr_avgy({y}, {x}) AS my FROM s"
        for x, y in TREND_PAIRS
    ) + ") SELECT x, y, n, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope, "
    "CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept FROM m"
)

SURVEY_STANDARDIZED_SCORES_SQL = (
    _SCORED + "SELECT response_id, " + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}"
        for c in CONDITIONS
    ) + " FROM s"
)

SURVEY_MEDIAN_HALVES_SQL = (
    _SCORED + ", md AS (SELECT median(TeamCohesion) AS mt, median(PsychSafety) AS mp FROM s) "
    "SELECT response_id, "
    "CASE WHEN TeamCohesion IS NULL THEN NULL WHEN TeamCohesion < mt THEN 'low' ELSE 'high' END AS cohesion_half, "
    "CASE WHEN PsychSafety IS NULL THEN NULL WHEN PsychSafety < mp THEN 'low' ELSE 'high' END AS safety_half, "
    "PsychSafety * TeamCohesion AS ps_x_tc FROM s CROSS JOIN md"
)

_SCORED_WITH_RECEIVED = "WITH s AS (" + SURVEY_SCORES_SQL.replace(
    "SELECT response_id, respondent_id, team_id, wave, submitted_at,",
    "SELECT response_id, respondent_id, team_id, wave, submitted_at, received_at,",
) + ") "

WAVE_SCORE_TREND_SQL = (
    _SCORED_WITH_RECEIVED + "SELECT wave, count(*) AS responses, "
    "count_if(date_diff('microsecond', submitted_at, received_at) > 2 * 86400000000) AS late, "
    + ", ".join(f"avg({v}) AS {v}" for v in VARIABLES) + " FROM s GROUP BY wave"
)

PSYCH_SAFETY_BAND_STATS_SQL = (
    _SCORED + ", b AS (SELECT *, " + _band_sql("PsychSafety", False) + " AS band FROM s), "
    "l AS (SELECT * FROM (VALUES " + ", ".join(f"('{x}')" for x in SCORE_LABELS) + ") t(band)) "
    "SELECT l.band, avg(b.Learning) AS learning_mean, stddev_samp(b.Learning) AS learning_std, "
    "count(b.Learning) AS learning_count, avg(b.SelfEfficacy) AS efficacy_mean, "
    "stddev_samp(b.SelfEfficacy) AS efficacy_std, avg(b.Performance) AS performance_mean, "
    "stddev_samp(b.Performance) AS performance_std FROM l LEFT JOIN b ON b.band = l.band GROUP BY l.band"
)

PERFORMANCE_WILLINGNESS_ROW_PERCENT_SQL = (
    "WITH c AS (" + PERFORMANCE_WILLINGNESS_CROSSTAB_SQL + ") SELECT performance_band, willingness_band, n, "
    "CASE WHEN sum(n) OVER (PARTITION BY performance_band) > 0 "
    "THEN 100.0 * n / sum(n) OVER (PARTITION BY performance_band) END AS percent FROM c"
)

PSYCH_SAFETY_LIFT_SQL = (
    "WITH st AS (" + PSYCH_SAFETY_BAND_STATS_SQL + "), "
    "m AS (SELECT band, 'Learning' AS variable, learning_mean AS mean FROM st "
    "UNION ALL SELECT band, 'SelfEfficacy', efficacy_mean FROM st), "
    f"base AS (SELECT variable, mean AS baseline_mean FROM m WHERE band = '{SCORE_LABELS[0]}') "
    "SELECT m.band, m.variable, m.mean, base.baseline_mean, "
    "CASE WHEN m.mean IS NULL OR base.baseline_mean IS NULL OR base.baseline_mean = 0 THEN NULL "
    "ELSE 100.0 * (m.mean - base.baseline_mean) / base.baseline_mean END AS lift_percent "
    "FROM m JOIN base USING (variable)"
)

RESILIENCE_QUADRANTS_SQL = (
    _SCORED + ", md AS (SELECT median(PsychSafety) AS mp, median(TeamCohesion) AS mt, count(*) AS total FROM s), "
    "g AS (SELECT CASE WHEN PsychSafety < mp AND TeamCohesion < mt THEN 'vulnerable' "
    "WHEN PsychSafety >= mp AND TeamCohesion >= mt THEN 'resilient' END AS grp, s.*, total FROM s CROSS JOIN md), "
    "q AS (SELECT grp, count(*) AS n, count(*) / max(total) AS share, avg(Performance) AS Performance, "
    "avg(Learning) AS Learning, avg(Growth) AS Growth, avg(WillingnessFuture) AS WillingnessFuture "
    "FROM g WHERE grp IS NOT NULL GROUP BY grp), "
    "l AS (SELECT * FROM (VALUES ('vulnerable'), ('resilient')) t(grp)), "
    "q2 AS (SELECT l.grp, coalesce(q.n, 0) AS n, coalesce(q.share, 0.0) AS share, q.Performance, q.Learning, "
    "q.Growth, q.WillingnessFuture FROM l LEFT JOIN q USING (grp)) "
    "SELECT * FROM q2 UNION ALL SELECT 'gap', r.n - v.n, NULL, r.Performance - v.Performance, "
    "r.Learning - v.Learning, r.Growth - v.Growth, r.WillingnessFuture - v.WillingnessFuture "
    "FROM q2 r, q2 v WHERE r.grp = 'resilient' AND v.grp = 'vulnerable'"
)

GROWTH_BAND_CONDITIONS_BY_VARIABLE_SQL = (
    "WITH g AS (" + GROWTH_BAND_CONDITIONS_SQL + ") " + " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS variable, "
        f"max(CASE WHEN band = '{SCORE_LABELS[0]}' THEN {c} END) AS low, "
        f"max(CASE WHEN band = '{SCORE_LABELS[1]}' THEN {c} END) AS medium, "
        f"max(CASE WHEN band = '{SCORE_LABELS[2]}' THEN {c} END) AS high FROM g"
        for i, c in enumerate(CONDITIONS)
    )
)

SURVEY_TEAM_SAFETY_SPREAD_SQL = (
    _SCORED + "SELECT team_id, count(*) AS responses, avg(PsychSafety) AS safety_mean, "
    "stddev_samp(PsychSafety) AS safety_std, max(PsychSafety) - min(PsychSafety) AS safety_range, "
    "avg(Performance) AS performance_mean FROM s GROUP BY team_id"
)


def _corr_sql(sxy: str, sxx: str, syy: str, n: str) -> str:
    return (f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 THEN "
            f"greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END")


COHESION_SPLIT_TREND_LINES_SQL = (
    _SCORED + ", md AS (SELECT median(TeamCohesion) AS mt FROM s), "
    "h AS (SELECT CASE WHEN TeamCohesion < mt THEN 'low' WHEN TeamCohesion >= mt THEN 'high' END AS half, "
    "PsychSafety AS x, Performance AS y FROM s CROSS JOIN md), "
    "g AS (SELECT half, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, "
    "regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my FROM h WHERE half IS NOT NULL GROUP BY half), "
    "l AS (SELECT * FROM (VALUES ('low'), ('high')) t(half)) "
    "SELECT l.half, coalesce(g.n, 0) AS n, CASE WHEN g.n >= 2 AND g.sxx > 0 THEN g.sxy / g.sxx END AS slope, "
    "CASE WHEN g.n >= 2 AND g.sxx > 0 THEN g.my - g.sxy / g.sxx * g.mx END AS intercept "
    "FROM l LEFT JOIN g USING (half)"
)

SAFETY_SPLIT_TREND_LINES_SQL = COHESION_SPLIT_TREND_LINES_SQL.replace("PsychSafety AS x", "SelfEfficacy AS x").replace("TeamCohesion) AS mt", "PsychSafety) AS mt").replace(
    "WHEN TeamCohesion", "WHEN PsychSafety"
)

MODERATION_EFFECTS_SQL = (
    _SCORED + ", t AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS factor, '{m}' AS moderator, {f} AS fv, {m} AS mv, Performance AS y FROM s"
        for f, m in MODERATION_TESTS
    ) + "), md AS (SELECT factor, moderator, median(mv) AS median FROM t GROUP BY factor, moderator), "
    "h AS (SELECT t.factor, t.moderator, CASE WHEN mv < median THEN 'low' WHEN mv >= median THEN 'high' END AS half, "
    "fv, y FROM t JOIN md USING (factor, moderator)), "
    "g AS (SELECT factor, moderator, half, count(*) AS n, " + _corr_sql(
        "regr_sxy(y, fv)", "regr_sxx(y, fv)", "regr_syy(y, fv)", "regr_count(y, fv)"
    ) + " AS r FROM h WHERE half IS NOT NULL GROUP BY factor, moderator, half) "
    "SELECT md.factor, md.moderator, md.median, coalesce(lo.n, 0) AS n_low, lo.r AS r_low, "
    "coalesce(hi.n, 0) AS n_high, hi.r AS r_high, abs(lo.r - hi.r) AS gap, "
    "CASE WHEN lo.r IS NULL OR hi.r IS NULL THEN NULL WHEN abs(lo.r) > abs(hi.r) THEN 'low' ELSE 'high' END AS stronger "
    "FROM md LEFT JOIN g lo ON lo.factor = md.factor AND lo.moderator = md.moderator AND lo.half = 'low' "
    "LEFT JOIN g hi ON hi.factor = md.factor AND hi.moderator = md.moderator AND hi.half = 'high'"
)

CONFOUND_CHECK_SQL = (
    _SCORED + ", c AS (SELECT " + ", ".join(
        _corr_sql(f"regr_sxy({y}, {x})", f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_count({y}, {x})") + f" AS {name}"
        for name, x, y in [("se_perf", "SelfEfficacy", "Performance"), ("ps_perf", "PsychSafety", "Performance"),
                           ("se_ps", "SelfEfficacy", "PsychSafety")]
    ) + " FROM s) SELECT se_perf, ps_perf, se_ps, ps_perf > se_perf AS ps_stronger FROM c"
)
