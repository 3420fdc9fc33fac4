"""A reproducible shuffle of a table into shards of equal row counts.

Every row gets a global number, a Feistel network permutes the numbers, and the permuted
number says which shard and which slot in it the row takes.  Nothing is drawn at random
or stored: the place of row ``i`` can be computed from ``i``, the row count and the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pryframe.sources.parquet import load_table

ROUNDS = 4
#: Stretches in which rows are numbered side by side, at least; their counts are summed up in one small table.
STRETCHES = 4096
ROWS_PER_STRETCH = 1_000_000


def _side(rows: int) -> int:
    return math.isqrt(max(rows - 1, 0)) + 1


def _round(i: int, half: Column, side: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(i), half), F.lit(side))


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Feistel permutation of 0 to ``side * side - 1``, the smallest square that holds ``rows``."""
    side = _side(rows)
    left, right = F.floor(number / side), number % side
    for i in range(ROUNDS):
        left, right = right, (left + _round(i, right, side, seed)) % side
    return left * side + right


def unpermuted(number: Column, rows: int, seed: int) -> Column:
    """The number that ``permuted`` turns into this one."""
    side = _side(rows)
    left, right = F.floor(number / side), number % side
    for i in reversed(range(ROUNDS)):
        left, right = F.pmod(right - _round(i, left, side, seed), F.lit(side)), left
    return left * side + right


def _walked(number: Column, rows: int, seed: int, steps: int) -> Column:
    """Permute again, up to ``steps`` times, while the number lies outside the table."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), number, lambda x, _: F.when(x < rows, x).otherwise(permuted(x, rows, seed)))


def _steps(spark: SparkSession, rows: int, seed: int) -> int:
    """Steps after which every row that was sent outside the table has come back into it.

    Such a row first lands on a number outside whose inverse lies inside, and from there
    it always returns.  Other numbers outside may go round among themselves for ever, but
    no row meets those.  At most about ``2 * sqrt(rows)`` numbers lie outside, so trying
    them all is cheap.
    """
    side, steps = _side(rows), 4
    landed = spark.range(rows, max(rows, side * side)).where(unpermuted(F.col("id"), rows, seed) < rows)
    while not landed.where(_walked(F.col("id"), rows, seed, steps) >= rows).isEmpty():
        steps *= 2
    return steps


def shard_rows(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """The rows of ``df`` with a ``shard`` (0 to ``shards - 1``) and a ``slot`` in it.

    Shard sizes differ by one row at most and slots run from 0 without gaps.  Rows are
    numbered by a hash of ``keys`` and then by the keys, nulls first, so the result
    depends on the rows alone and not on files or partitions; rows with equal keys may
    trade places.  Input columns named ``shard`` or ``slot`` are replaced.
    """
    rows = df.count()
    stretches = max(STRETCHES, rows // ROWS_PER_STRETCH)
    df = df.drop("shard", "slot")
    held = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), F.pmod(F.xxhash64(*keys), F.lit(stretches)).alias("stretch"))
    counts = held.groupBy("stretch").count()
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inner = Window.partitionBy("stretch").orderBy(*(F.col("row")[key] for key in keys))
    number = (F.col("start") + F.row_number().over(inner) - 1).cast("long")
    steps = _steps(df.sparkSession, rows, seed)
    place = _walked(permuted(F.col("number"), rows, seed).cast("long"), rows, seed, steps)
    return (
        held.join(F.broadcast(starts), "stretch")  # one small row for every ROWS_PER_STRETCH rows
        .select("row", number.alias("number"))
        .select("row", place.alias("place"))
        .select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document among 24 shards of equal row counts."""
    docs = load_table(spark, sf_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(docs, ["doc_id", "text_crc32", "size"], shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
