"""What survey deliveries get wrong, and how teams move from wave to wave."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pryframe.functions.text import strip_ws
from pryframe.operators import clean
from pryframe.plans.survey import ITEM_SCALES, LATE_AFTER_MICROS, SURVEY_SCORES_SQL, score_responses
from pryframe.sources.parquet import load_table

#: Mean safety and cohesion below this flag a team; a rise of so much in both is a recovery.
LOW_PULSE, RECOVERY = 3.5, 0.5


def rejects(responses: DataFrame) -> DataFrame:
    """What scoring leaves out: ``response_id, item, value, reason``.

    A response whose latest delivery is contradictory gives one row (``conflict``), a kept
    one gives a row for each item beyond its scale (``out_of_scale``).  Both come from the
    one aggregate that finds each response's latest delivery.
    """
    latest = responses.groupBy(F.col("response_id").alias("_key")).agg(*clean.unique_delivery_aggs(responses, "received_at"))
    conflict = ~clean.is_unique_delivery()
    items = [F.struct(F.lit(i).alias("item"), F.col("_hi.r")[i].cast("bigint").alias("value"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for i, (lo, hi) in ITEM_SCALES.items()]
    beyond = F.filter(F.array(*items), lambda x: (x["value"] < x["lo"]) | (x["value"] > x["hi"]))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("item"), F.lit(None).cast("bigint").alias("value"), F.lit(0).alias("lo"), F.lit(0).alias("hi")))
    found = latest.select(F.col("_key").alias("response_id"), conflict.alias("conflict"), F.explode(F.when(conflict, nothing).otherwise(beyond)).alias("x"))
    return found.select("response_id", "x.item", "x.value", F.when(F.col("conflict"), "conflict").otherwise("out_of_scale").alias("reason"))


def survey_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses and item values that scoring leaves out, with the reason."""
    return rejects(load_table(spark, data_dir, "survey_responses"))


def late_by_channel(responses: DataFrame) -> DataFrame:
    """Per channel, NULL included, the share of responses received more than two days after submission."""
    kept = clean.latest_unique_delivery(responses, "response_id", "received_at")
    channel = F.lower(strip_ws(F.col("channel")))
    late = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) > LATE_AFTER_MICROS
    counts = kept.groupBy(F.nullif(channel, F.lit("")).alias("channel")).agg(F.count("*").alias("responses"), F.count_if(late).alias("late"))
    return counts.withColumn("late_share", F.col("late") / F.col("responses"))


def survey_late_delivery_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late survey responses per channel."""
    return late_by_channel(load_table(spark, data_dir, "survey_responses"))


def team_pulses(scores: DataFrame) -> DataFrame:
    """Every team's mean scores per wave, whether they are low, and whether a low team recovered.

    The comparison with the wave before runs over one row per team and wave, not over responses.
    """
    means = ("PsychSafety", "TeamCohesion", "SocialIdentity")
    pulses = scores.groupBy("team_id", "wave").agg(F.count("*").alias("responses"), *[F.avg(c).alias(c) for c in means])
    low = (F.col("PsychSafety") < LOW_PULSE) & (F.col("TeamCohesion") < LOW_PULSE)
    pulses = pulses.withColumn("flagged", F.coalesce(F.col("PsychSafety").isNotNull() & F.col("TeamCohesion").isNotNull() & low, F.lit(False)))
    before = Window.partitionBy("team_id").orderBy("wave")
    changes = {f"{name}_change": F.col(c) - F.lag(c).over(before) for name, c in (("safety", "PsychSafety"), ("cohesion", "TeamCohesion"))}
    pulses = pulses.withColumns({**changes, "was_flagged": F.lag("flagged").over(before)})
    least = F.when(F.col("safety_change").isNotNull() & F.col("cohesion_change").isNotNull(), F.least("safety_change", "cohesion_change"))
    return pulses.withColumn("recovered", F.when(F.col("was_flagged"), least >= RECOVERY - 1e-9)).drop("was_flagged")


def team_pulse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams low on safety and cohesion per survey wave, and their recovery."""
    return team_pulses(score_responses(load_table(spark, data_dir, "survey_responses")))


#: Team conditions that may precede performance, or follow it.
LEADING = ("PsychSafety", "TeamCohesion")


def condition_lead(scores: DataFrame) -> DataFrame:
    """Whether a team condition runs ahead of performance from one wave to the next, or behind it.

    Per condition, the pairs are the teams and waves with both mean scores there and in the
    wave after.  All values are z-scored over the pairs.  ``condition_first`` is the weight
    of the earlier condition for the later performance beside the earlier performance, and
    ``performance_first`` that of the earlier performance for the later condition beside the
    earlier condition.  Both are NULL where a value is constant or the two earlier ones
    move exactly together.

    With two z-scored predictors the weights follow from correlations alone, so one
    aggregate over the small table of teams and waves gives everything.
    """
    teams = scores.groupBy("team_id", "wave").agg(*[F.avg(c).alias(c) for c in (*LEADING, "Performance")])
    after = Window.partitionBy("team_id").orderBy("wave")
    follows = F.lead("wave").over(after) == F.col("wave") + 1
    pairs = teams.withColumns({f"next_{c}": F.when(follows, F.lead(c).over(after)) for c in (*LEADING, "Performance")})
    measured, found = [], []
    for c in LEADING:
        four = {"c0": c, "p0": "Performance", "c1": f"next_{c}", "p1": "next_Performance"}
        whole = reduce(and_, [F.col(v).isNotNull() for v in four.values()])
        value = {k: F.when(whole, F.col(v)) for k, v in four.items()}
        measured += [
            F.count_if(whole).alias(f"{c}_pairs"),
            reduce(and_, [F.min(v) < F.max(v) for v in value.values()]).alias(f"{c}_vary"),
            *[F.corr(value[a], value[b]).alias(f"{c}_{a}{b}") for a, b in (("c0", "p0"), ("c0", "p1"), ("p0", "p1"), ("c0", "c1"), ("p0", "c1"))],
        ]
        both = F.col(f"{c}_c0p0")
        alone = F.when(F.col(f"{c}_vary") & (1 - both * both > 1e-12), 1 - both * both)
        found.append(F.struct(
            F.lit(c).alias("condition"),
            F.col(f"{c}_pairs").alias("pairs"),
            ((F.col(f"{c}_c0p1") - both * F.col(f"{c}_p0p1")) / alone).alias("condition_first"),
            ((F.col(f"{c}_p0c1") - both * F.col(f"{c}_c0c1")) / alone).alias("performance_first"),
        ))
    return pairs.agg(*measured).select(F.inline(F.array(*found)))


def team_condition_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether teams' safety and cohesion precede their performance from wave to wave, or follow it."""
    return condition_lead(score_responses(load_table(spark, data_dir, "survey_responses")))


# Reference SQL (DuckDB dialect) stating what the checks return.
_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM survey_responses),
t AS (SELECT * FROM d QUALIFY received_at = max(received_at) OVER (PARTITION BY response_id)),
n AS (SELECT *, count(*) OVER (PARTITION BY response_id) AS copies FROM t)
"""

SURVEY_REJECTS_SQL = _LATEST_SQL + "SELECT DISTINCT response_id, NULL AS item, NULL AS value, 'conflict' AS reason FROM n WHERE copies > 1 " + " ".join(
    f"UNION ALL SELECT response_id, '{i}', {i}, 'out_of_scale' FROM n WHERE copies = 1 AND {i} NOT BETWEEN {lo} AND {hi}" for i, (lo, hi) in ITEM_SCALES.items()
)

SURVEY_LATE_DELIVERY_BY_CHANNEL_SQL = _LATEST_SQL + r"""
SELECT nullif(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '') AS channel, count(*) AS responses,
  count_if(received_at > submitted_at + INTERVAL 48 HOUR) AS late, count_if(received_at > submitted_at + INTERVAL 48 HOUR) / count(*) AS late_share
FROM n WHERE copies = 1 GROUP BY 1
"""

TEAM_PULSE_FLAGS_SQL = f"""
WITH p AS (
  SELECT team_id, wave, count(*) AS responses, avg(PsychSafety) AS PsychSafety, avg(TeamCohesion) AS TeamCohesion, avg(SocialIdentity) AS SocialIdentity,
    coalesce(avg(PsychSafety) < 3.5 AND avg(TeamCohesion) < 3.5, false) AS flagged
  FROM ({SURVEY_SCORES_SQL}) GROUP BY team_id, wave),
c AS (
  SELECT *, PsychSafety - lag(PsychSafety) OVER w AS safety_change, TeamCohesion - lag(TeamCohesion) OVER w AS cohesion_change, lag(flagged) OVER w AS was
  FROM p WINDOW w AS (PARTITION BY team_id ORDER BY wave))
SELECT * EXCLUDE (was), CASE WHEN was AND safety_change IS NOT NULL AND cohesion_change IS NOT NULL
  THEN safety_change >= 0.5 - 1e-9 AND cohesion_change >= 0.5 - 1e-9 END AS recovered
FROM c
"""

TEAM_CONDITION_LEAD_SQL = f"""
WITH t AS (SELECT team_id, wave, avg(PsychSafety) AS PsychSafety, avg(TeamCohesion) AS TeamCohesion, avg(Performance) AS p FROM ({SURVEY_SCORES_SQL}) GROUP BY 1, 2),
u AS (SELECT team_id, wave, p, 'PsychSafety' AS condition, PsychSafety AS c FROM t UNION ALL SELECT team_id, wave, p, 'TeamCohesion', TeamCohesion FROM t),
q AS (
  SELECT a.condition, a.c AS c0, a.p AS p0, b.c AS c1, b.p AS p1
  FROM u a JOIN u b ON a.team_id = b.team_id AND a.condition = b.condition AND b.wave = a.wave + 1
  WHERE a.c IS NOT NULL AND a.p IS NOT NULL AND b.c IS NOT NULL AND b.p IS NOT NULL),
r AS (
  SELECT condition, count(*) AS pairs,
    CASE WHEN min(c0) < max(c0) AND min(p0) < max(p0) AND min(c1) < max(c1) AND min(p1) < max(p1) THEN covar_pop(c0, p0) / stddev_pop(c0) / stddev_pop(p0) END AS e,
    covar_pop(c0, p1) / nullif(stddev_pop(c0) * stddev_pop(p1), 0) AS cp, covar_pop(p0, p1) / nullif(stddev_pop(p0) * stddev_pop(p1), 0) AS pp,
    covar_pop(c0, c1) / nullif(stddev_pop(c0) * stddev_pop(c1), 0) AS cc, covar_pop(p0, c1) / nullif(stddev_pop(p0) * stddev_pop(c1), 0) AS pc
  FROM q GROUP BY 1)
SELECT k.condition, coalesce(pairs, 0) AS pairs,
  CASE WHEN 1 - e * e > 1e-12 THEN (cp - e * pp) / (1 - e * e) END AS condition_first, CASE WHEN 1 - e * e > 1e-12 THEN (pc - e * cc) / (1 - e * e) END AS performance_first
FROM (VALUES ('PsychSafety'), ('TeamCohesion')) k(condition) LEFT JOIN r USING (condition)
"""
