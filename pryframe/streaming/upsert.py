"""Keyed tables kept current by Structured Streaming.

A stream of raw rows is reduced per key by an ordinary streaming aggregation in
update mode: Spark keeps one aggregation buffer per key in its checkpointed state
store and, after each micro-batch, emits the new value of every key the batch
touched.  ``foreachBatch`` lands those rows in a change log with one folder per
batch id, written in overwrite mode, so a batch replayed after a failure replaces
its own folder instead of adding to it.  Together with the offsets and state in the
checkpoint, a restart neither loses nor repeats a row.

The current table is the newest logged value of each key (``current_rows``), one
aggregate that combines map-side.  ``compact_log`` folds a log into one batch so
that readers stay fast as batches accumulate.

Because the per-key buffers are aggregates such as ``max``, ``min`` and ``max_by``,
the result does not depend on how rows are split into batches or on their order:
a late row that wins its key replaces the stored value, and a repeated row changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files under ``path``, a folder or a glob.

    Files that appear later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _log_batch(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{log_path}/{BATCH_COLUMN}={batch_id}"
        )

    return write


def start_keyed_upsert(
    stream: DataFrame,
    keys: Sequence[Column | str],
    aggs: Sequence[Column],
    log_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps ``groupBy(keys).agg(aggs)`` current in the change log.

    ``available_now`` processes everything present and stops; otherwise the query
    runs with ``processing_time`` micro-batches until stopped.
    """
    reduced = stream.groupBy(*keys).agg(*aggs)
    writer = (
        reduced.writeStream.outputMode("update")
        .foreachBatch(_log_batch(log_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_keyed_upsert(
    stream: DataFrame,
    keys: Sequence[Column | str],
    aggs: Sequence[Column],
    log_path: str,
    checkpoint_path: str,
) -> None:
    """Process every row available now, then return."""
    q = start_keyed_upsert(stream, keys, aggs, log_path, checkpoint_path, available_now=True)
    q.awaitTermination()


def current_rows(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """The newest logged value of each key, without the batch column."""
    log = spark.read.parquet(log_path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in values]), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*keys, "_v.*")


def compact_log(spark: SparkSession, log_path: str, keys: Sequence[str], out_path: str) -> None:
    """Write the current rows of a change log as a one-batch log at ``out_path``.

    The batch id is the newest one folded in, so the compacted log can be read by
    ``current_rows`` like any other.
    """
    newest = spark.read.parquet(log_path).agg(F.max(BATCH_COLUMN)).first()[0]
    cur = current_rows(spark, log_path, keys)
    cur.write.mode("errorifexists").parquet(f"{out_path}/{BATCH_COLUMN}={newest}")
