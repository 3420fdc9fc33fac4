"""Streamed upserts end equal to the batch jobs, for any batch split, order and restart."""

import datetime as dt

from pyspark.sql import functions as F

from pryframe.plans import entities, survey
from pryframe.sources.parquet import load_table
from pryframe.streaming import upsert


def _split(df, folder, parts, seed, only=None):
    """Write ``df`` as ``parts`` files in a shuffled order (or just the parts in ``only``)."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in only if only is not None else range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def _same(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_score_stream_equals_batch_over_split_and_restart(spark, small_dir, scratch):
    raw = load_table(spark, small_dir, "survey_responses")
    # Re-deliver a slice of rows so repeats land in other batches than their originals.
    again = raw.sample(fraction=0.2, seed=3)
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    # The first run sees half the files; the restart from the same checkpoint sees the rest.
    _split(raw.unionByName(again), f"{scratch}/in", 6, seed=11, only=[0, 1, 2])
    stream = upsert.file_stream(spark, f"{scratch}/in/part*", raw.schema, max_files_per_trigger=1)
    survey.start_score_stream(stream, log, ck).awaitTermination()
    mid = survey.scored_from_log(spark, log)
    first = spark.read.parquet(f"{scratch}/in/part*")
    _same(mid, survey.score_responses(first).drop("received_at"))

    _split(raw.unionByName(again), f"{scratch}/in", 6, seed=11, only=[3, 4, 5])
    stream = upsert.file_stream(spark, f"{scratch}/in/part*", raw.schema, max_files_per_trigger=2)
    survey.start_score_stream(stream, log, ck).awaitTermination()
    _same(survey.scored_from_log(spark, log), survey.survey_scores(spark, small_dir))


def test_score_stream_late_tie_and_repeat(spark, scratch):
    schema = (
        "response_id bigint, respondent_id bigint, team_id bigint, submitted_at timestamp, received_at timestamp, "
        "wave int, channel string, TC1 bigint, TC2 bigint, SIB1 bigint, SIB2 bigint, PS1 bigint, PS2 bigint, "
        "SE1 bigint, SE2 bigint, NPS1 bigint, NPS2 bigint, CA1 bigint, RLS1 bigint, GO1 bigint, comment string"
    )
    t0 = dt.datetime(2024, 1, 1)

    def row(rid, recv_days, tc1, comment=None):
        return (rid, 1, 1, t0, t0 + dt.timedelta(days=recv_days), 1, "web",
                tc1, 3, 7, 7, 3, 3, 3, 3, 3, 3, 8, 8, 3, comment)

    batches = [
        # response 1 arrives, later its late copy with a later received_at wins;
        # response 2 gets two different rows at the same received_at: dropped;
        # response 3 is delivered twice unchanged.
        [row(1, 1, 2), row(2, 1, 4), row(3, 1, 5)],
        [row(2, 1, 5, "edited"), row(3, 1, 5)],
        [row(1, 9, 4), row(3, 1, 5)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/b{i}")
    stream = upsert.file_stream(spark, f"{scratch}/in/b*", spark.createDataFrame([], schema).schema, 1)
    survey.start_score_stream(stream, f"{scratch}/log", f"{scratch}/ck").awaitTermination()
    got = {r["response_id"]: r["TeamCohesion"] for r in survey.scored_from_log(spark, f"{scratch}/log").collect()}
    assert got == {1: 3.5, 3: 4.0}


def test_entity_stream_equals_batch(spark, small_dir, scratch):
    raw = load_table(spark, small_dir, "api_fetches")
    _split(raw, f"{scratch}/in", 5, seed=5)
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    stream = upsert.file_stream(spark, f"{scratch}/in/part[01]", raw.schema, max_files_per_trigger=1)
    entities.start_entity_stream(stream, log, ck).awaitTermination()
    stream = upsert.file_stream(spark, f"{scratch}/in/part*", raw.schema, max_files_per_trigger=1)
    entities.start_entity_stream(stream, log, ck).awaitTermination()
    got, rejects = entities.entity_tables_from_log(spark, log)
    _same(got, entities.entity_table(raw))
    _same(rejects, entities.entity_rejects_of(raw))


def test_compacted_log_reads_the_same(spark, small_dir, scratch):
    raw = load_table(spark, small_dir, "survey_responses")
    _split(raw, f"{scratch}/in", 3, seed=2)
    stream = upsert.file_stream(spark, f"{scratch}/in/part*", raw.schema, max_files_per_trigger=1)
    survey.start_score_stream(stream, f"{scratch}/log", f"{scratch}/ck").awaitTermination()
    upsert.compact_log(spark, f"{scratch}/log", ["response_id"], f"{scratch}/compact")
    _same(survey.scored_from_log(spark, f"{scratch}/compact"), survey.scored_from_log(spark, f"{scratch}/log"))
