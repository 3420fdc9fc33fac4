"""Exponential smoothing of one global series, as a blocked prefix scan.

The recurrence ``s[i] = alpha * x[i] + (1 - alpha) * s[i-1]`` is sequential, but a
run of rows acts on the incoming state as an affine map ``s -> A * s + B`` with
``A = (1 - alpha)^m`` (m non-null values in the run) and
``B = sum(alpha * x_j * (1 - alpha)^(m - c_j))`` (c_j the running non-null count),
and such maps compose (Blelloch, 1990).  So:

1. rows get an exact global position ``seq``: the rows are range-partitioned on
   all order columns, sorted within each range and numbered in place, and range
   offsets come from a small table of range sizes;
2. rows are cut into blocks of at most ``block_rows`` consecutive positions and each
   block's ``(A, B)`` is computed by built-in aggregates (every power is <= 1, so
   nothing overflows);
3. the small table of block maps is scanned in order to get each block's incoming
   state;
4. each block is finished by one Arrow-batched ``applyInPandas`` pass that starts
   from its incoming state and works on whole arrays.

A NULL (or NaN) value carries the previous state forward; rows before the first
value get NULL, and the first value starts the series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.functions.nulls import nan_to_null
from pryframe.sources.workspace import materialize

BLOCK_ROWS = 1_000_000
#: Rows smoothed by one closed form.
CHUNK = 64


def sequence_rows(df: DataFrame, order_by: Sequence[str], name: str = "seq", ranges: int | None = None) -> DataFrame:
    """Add the exact 1-based position of each row in ``order_by`` order (ascending, NULLs last).

    Rows are range-partitioned on all order columns together (Spark samples the
    composite key, so a value of the first column shared by many rows is split by
    the later columns), sorted within each range, and numbered in place; each
    range's offset comes from a table of range sizes with one row per range.  The
    numbered ranges are written once and both steps read that table: Spark samples the
    range borders anew for every exchange, so sizes and rows taken from two exchanges
    would not belong together.  Rows equal in every order column are interchangeable.
    """
    spark = df.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    order = [F.col(f"`{c}`").asc_nulls_last() for c in order_by]
    # The id is the partition index in the top bits and the row's place in the
    # sorted partition in the low 33 bits.
    tagged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    tagged = tagged.select(
        "*", F.shiftright("_mid", 33).alias("_r"), F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_rn")
    ).drop("_mid")
    tagged = materialize(tagged, "numbered-ranges")
    sizes = tagged.groupBy("_r").agg(F.count(F.lit(1)).alias("_sz"))
    # One row per range: ordering this small table by one window is cheap.
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_sz").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_sz")
    out = tagged.join(F.broadcast(offsets), "_r")
    return out.withColumn(name, (F.col("_off") + F.col("_rn") + 1).cast("bigint")).drop("_r", "_rn", "_off")


def _block_maps(seq: DataFrame, alpha: float, block_rows: int) -> DataFrame:
    """Per block: first value, non-null count m, and the affine map (A, B) from state 0."""
    nonnull = F.col("_x").isNotNull()
    w = Window.partitionBy("_blk").orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = seq.withColumn("_c", F.count("_x").over(w))
    per_block = Window.partitionBy("_blk")
    counted = counted.withColumn("_m", F.count("_x").over(per_block))
    contrib = F.when(nonnull, alpha * F.col("_x") * F.pow(F.lit(1.0 - alpha), (F.col("_m") - F.col("_c")).cast("double")))
    return counted.groupBy("_blk").agg(
        F.first("_m").alias("m"),
        F.coalesce(F.sum(contrib), F.lit(0.0)).alias("b"),
        F.min_by("_x", F.when(nonnull, F.col("_seq"))).alias("x0"),
        F.max("_seq").alias("last_seq"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("a", F.pow(F.lit(1.0 - alpha), F.col("m").cast("double")))


def _scan_blocks(maps: DataFrame) -> DataFrame:
    """Incoming and outgoing state of every block, by a scan of the block-map table.

    The table has one row per block of up to ``block_rows`` rows, so this single
    small group is the only sequential step over all blocks.
    """

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk")
        carry = None
        ins, outs = [], []
        for a, b, m, x0 in zip(pdf["a"], pdf["b"], pdf["m"], pdf["x0"]):
            ins.append(carry)
            if carry is None:
                carry = a * float(x0) + b if m > 0 else None
            else:
                carry = a * carry + b
            outs.append(carry)
        return pd.DataFrame(
            {"_blk": pdf["_blk"].to_numpy(), "s_in": ins, "s_out": outs, "last_seq": pdf["last_seq"].to_numpy(),
             "rows": pdf["rows"].to_numpy()}
        )

    schema = "_blk bigint, s_in double, s_out double, last_seq bigint, rows bigint"
    return maps.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(scan, schema)


def _prepare(df: DataFrame, value: str, order_by: Sequence[str], block_rows: int,
             keep: Sequence[str] = ()) -> DataFrame:
    """The series as ``keep..., _seq, _blk, _x``, written once to the shared folder.

    Both the block maps and the finishing pass read the series; materializing it
    computes it, and everything upstream of it, once.
    """
    x = nan_to_null(F.col(f"`{value}`").cast("double"))
    base = df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, *order_by])], x.alias("_x"))
    # Numbering samples the narrow series for its range borders and then deals it out.
    seq = sequence_rows(materialize(base, "smoothing-input"), order_by, "_seq")
    seq = seq.withColumn("_blk", F.floor((F.col("_seq") - 1) / block_rows).cast("bigint"))
    return materialize(seq.select(*[F.col(f"`{k}`") for k in keep], "_seq", "_blk", "_x"), "smoothing-series")


def final_smoothed(df: DataFrame, value: str, order_by: Sequence[str], alpha: float = 0.3,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row: n (rows in the series) and the state after the last row."""
    prepared = _prepare(df, value, order_by, block_rows)
    scanned = _scan_blocks(_block_maps(prepared, alpha, block_rows))
    total = scanned.agg(F.sum("rows").alias("n"), F.max_by("s_out", "_blk").alias("final_value"))
    return total.select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "final_value")


def _recurrence(inputs: np.ndarray, keep: float, before: float) -> np.ndarray:
    """``s[i] = keep * s[i-1] + inputs[i]`` from the state ``before``, without a loop over rows.

    Within short chunks the closed form is one matrix product.  The states at the chunk
    ends follow the same recurrence with ``keep ** CHUNK``, so they are found the same way.
    """
    chunks = -(-len(inputs) // CHUNK)
    padded = np.zeros(chunks * CHUNK)
    padded[: len(inputs)] = inputs
    places = np.arange(CHUNK)
    apart = places[:, None] - places
    weights = np.where(apart >= 0, keep ** np.maximum(apart, 0), 0.0)
    inner = padded.reshape(chunks, CHUNK) @ weights.T
    starts = np.full(chunks, before)
    if chunks > 1:
        starts[1:] = _recurrence(inner[:-1, -1], keep**CHUNK, before)
    return (inner + starts[:, None] * keep ** (places + 1)).ravel()[: len(inputs)]


def _smoothed(values: np.ndarray, before: float | None, alpha: float) -> np.ndarray:
    """Smoothed values of consecutive rows; NaN carries the state forward, or stays where there is none yet."""
    given = ~np.isnan(values)
    found = values[given]
    if before is None or np.isnan(before):
        before = found[0] if len(found) else np.nan  # the first value starts the series
        states = np.concatenate([[np.nan], _recurrence(alpha * found, 1.0 - alpha, before)])
    else:
        states = np.concatenate([[before], _recurrence(alpha * found, 1.0 - alpha, before)])
    return states[np.cumsum(given)]


def exponential_smoothing(df: DataFrame, value: str, order_by: Sequence[str], keep: Sequence[str],
                          alpha: float = 0.3, block_rows: int = BLOCK_ROWS, seq_name: str = "seq",
                          out_name: str = "smoothed") -> DataFrame:
    """Every row with its position ``seq`` and smoothed value; ``keep`` columns pass through."""
    prepared = _prepare(df, value, order_by, block_rows, keep)
    scanned = _scan_blocks(_block_maps(prepared, alpha, block_rows)).select("_blk", "s_in")
    joined = prepared.join(scanned, "_blk")
    keep = list(keep)
    fields = [joined.schema[k] for k in keep]
    schema = T.StructType(fields + [T.StructField(seq_name, T.LongType()), T.StructField(out_name, T.DoubleType())])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_seq")
        res = pdf[keep].copy()
        res[seq_name] = pdf["_seq"].to_numpy()
        smoothed = pd.Series(_smoothed(pdf["_x"].to_numpy(dtype=float, na_value=np.nan), pdf["s_in"].iloc[0], alpha), index=pdf.index)
        res[out_name] = smoothed.astype(object).where(smoothed.notna(), None)
        return res

    return joined.groupBy("_blk").applyInPandas(finish, schema)
