"""Faults of survey deliveries and team pulses, on responses made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pryframe.plans import survey, survey_quality
from pryframe.plans.survey import ITEM_SCALES

T0 = dt.datetime(2025, 1, 1)


def _response(key, minutes=0, channel="web", late=dt.timedelta(0), **items):
    values = {i: lo for i, (lo, _) in ITEM_SCALES.items()} | items
    return (key, T0, T0 + late + dt.timedelta(minutes=minutes), channel, *values.values())


def _table(spark, rows):
    return spark.createDataFrame(rows, "response_id long, submitted_at timestamp, received_at timestamp, channel string, " + ", ".join(f"{i} long" for i in ITEM_SCALES))


def test_rejects_name_conflicts_and_values_beyond_the_scale(spark):
    rows = [
        _response(1, TC1=0, SIB1=99, PS1=None), _response(1, TC1=0, SIB1=99, PS1=None),  # delivered twice
        _response(2, TC1=1), _response(2, TC1=2, TC2=0),  # contradictory
        _response(3, TC1=9), _response(3, minutes=5, TC1=4),  # replaced by a good one
    ]
    got = sorted(tuple(r) for r in survey_quality.rejects(_table(spark, rows)).collect())
    assert got == [(1, "SIB1", 99, "out_of_scale"), (1, "TC1", 0, "out_of_scale"), (2, None, None, "conflict")]


def test_quadrants_score_the_responses_once(spark, scratch):
    """Medians are 2.5 for safety and 3 for cohesion; 5 lacks a score, 6 is contradictory, 1 comes twice."""
    low, high = {"PS1": 1, "PS2": 1, "TC1": 2, "TC2": 2}, {"PS1": 4, "PS2": 4, "TC1": 4, "TC2": 4}
    rows = [_response(1, **low), _response(1, **low), _response(2, **low, CA1=8), _response(3, **high, CA1=10), _response(4, **high, CA1=None)]
    rows += [_response(5, PS1=None, TC1=3, TC2=3), _response(6, **low), _response(6, **high)]
    extra = {"respondent_id": F.lit(1), "team_id": F.lit(1), "wave": F.lit(1)}
    _table(spark, rows).withColumns(extra).write.parquet(f"{scratch}/survey_responses.parquet")
    found = survey.resilience_quadrants(spark, scratch)
    assert {r["grp"]: (r["n"], r["share"], r["Performance"]) for r in found.collect()} == {"vulnerable": (2, 0.4, 7.0), "resilient": (2, 0.4, 10.0), "gap": (0, None, 3.0)}
    assert not [f for f in found.inputFiles() if scratch in f]

    _table(spark, []).withColumns(extra).write.parquet(f"{scratch}/empty/survey_responses.parquet")
    assert {r["grp"]: (r["n"], r["share"]) for r in survey.resilience_quadrants(spark, f"{scratch}/empty").collect()} == {"vulnerable": (0, None), "resilient": (0, None), "gap": (0, None)}


def test_late_shares_by_channel(spark):
    two = dt.timedelta(days=2)
    rows = [_response(1, channel=" Web "), _response(2, late=two), _response(3, late=two + dt.timedelta(microseconds=1)), _response(4, channel=" "), _response(5, channel=None, late=2 * two)]
    got = {r["channel"]: (r["responses"], r["late"], r["late_share"]) for r in survey_quality.late_by_channel(_table(spark, rows)).collect()}
    assert got == {"web": (3, 1, 1 / 3), None: (2, 1, 0.5)}


def test_pulses_flag_low_teams_and_their_recovery(spark):
    rows = [(1, 1, 3.0, 3.4), (1, 4, 3.5, 3.9), (1, 5, None, 5.0), (1, 6, 4.0, 4.0), (2, 1, 3.4, 3.5), (2, 2, 5.0, 5.0), (3, 1, 2.0, 2.0), (3, 2, 2.4, 4.0), (4, 1, None, 1.0)]
    scores = spark.createDataFrame([(*r, 1.0) for r in rows], "team_id long, wave int, PsychSafety double, TeamCohesion double, SocialIdentity double")
    got = {(r["team_id"], r["wave"]): (r["flagged"], r["recovered"]) for r in survey_quality.team_pulses(scores).collect()}
    assert got == {
        (1, 1): (True, None), (1, 4): (False, True), (1, 5): (False, None), (1, 6): (False, None), (2, 1): (False, None),
        (2, 2): (False, None), (3, 1): (True, None), (3, 2): (False, False), (4, 1): (False, None),
    }


def test_a_condition_ahead_of_performance_is_found(spark):
    schema = "team_id long, wave int, PsychSafety double, TeamCohesion double, Performance double"
    safety = [[3.0, 1.0, 4.0, 1.0, 5.0], [2.0, 5.0, 3.0, 4.0, 1.0], [4.0, 4.0, 2.0, 5.0, 3.0]]
    # Performance repeats the safety of the wave before; cohesion is missing throughout.
    rows = [(t, w + 1, s[w], None, s[w - 1] if w else 3.0) for t, s in enumerate(safety) for w in range(5)]
    lead = {r["condition"]: r for r in survey_quality.condition_lead(spark.createDataFrame(rows, schema)).collect()}
    assert lead["PsychSafety"]["pairs"] == 12 and abs(lead["PsychSafety"]["condition_first"] - 1) < 1e-9
    assert abs(lead["PsychSafety"]["performance_first"]) < 1
    assert tuple(lead["TeamCohesion"]) == ("TeamCohesion", 0, None, None)
    apart = spark.createDataFrame([r for r in rows if r[1] != 3], schema)  # waves 2 and 4 don't follow each other
    assert survey_quality.condition_lead(apart).first()["pairs"] == 6
