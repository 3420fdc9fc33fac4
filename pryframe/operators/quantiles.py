"""Exact quantiles and medians that stay distributed.

Spark's ``percentile`` keeps every value of a group in one buffer.  Here the values
are first compressed into a value-frequency table (map-side combined) and put in order
of group and value over all partitions.  Each partition is a block.  The rows that a
group has in earlier blocks are a running sum over one small row per group and block, so
it is known in which block each wanted rank lies, and only those blocks are searched.  No
task ever holds more than one block, so a group with a third of all rows is spread
out, and the same plan serves every size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pryframe.functions.nulls import is_float_type, nan_to_null
from pryframe.sources.workspace import materialize


def _join_blocks(rows: DataFrame, blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on group and block in which a NULL key matches a NULL key."""
    on = [*keys, "_block"]
    renamed = blocks.withColumnsRenamed({k: f"_key{i}" for i, k in enumerate(on)})
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(on)]
    return rows.join(renamed, same, "inner").drop(*[f"_key{i}" for i in range(len(on))])


def _in_blocks(freq: DataFrame, keys: list[str], blocks: int | None) -> DataFrame:
    """Write ``freq`` in order of group and value, with the ``_block`` that each row is in."""
    order = [*[F.col(f"`{k}`") for k in keys], F.col("_v")]
    ranged = freq.repartitionByRange(blocks, *order) if blocks else freq.repartitionByRange(*order)
    return materialize(ranged.withColumn("_block", F.spark_partition_id()), "value-frequencies")


def frequency_table(df: DataFrame, value: str, keys: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """``keys..., _v, _w, _block``: rows per distinct non-null value of each group, written once.

    The table holds one row per distinct value of each group and is read several times by
    the quantile steps; writing it to the shared folder computes its input once and keeps
    the plans of callers that nest quantiles from growing with every use.  Several quantile
    calls may share one table.  ``blocks`` sets the number of blocks; by default there are
    as many as the session has shuffle partitions, fewer for small tables.
    """
    keys = list(keys)
    v = F.col(f"`{value}`").cast("double")
    # Only floating columns can hold NaN; skipping the guard elsewhere keeps the value
    # expression from being repeated in the generated code.
    if is_float_type(df.schema[value].dataType):
        v = nan_to_null(v)
    freq = (
        df.select(*[F.col(f"`{k}`") for k in keys], v.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    return _in_blocks(freq, keys, blocks)


def _block_sizes(freq: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and block: its rows ``_in``, the group's rows ``_before`` it and in all, ``_n``."""
    sizes = freq.groupBy(*keys, "_block").agg(F.sum("_w").alias("_in"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumns({"_before": F.coalesce(F.sum("_in").over(before), F.lit(0)), "_n": F.sum("_in").over(group)})


def _ranks(freq: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    """The values in the blocks of ``sizes`` with the first and last rank that each has in its group."""
    through = Window.partitionBy(*keys, "_block").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("_before") + F.sum("_w").over(through) - 1
    ranked = _join_blocks(freq, sizes, keys).withColumn("_hi", last)
    return ranked.select(*keys, "_v", "_w", (F.col("_hi") - F.col("_w") + 1).alias("_lo"), "_hi", "_n")


def value_ranks(df: DataFrame, value: str, keys: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Distinct non-null values per key with their 0-based rank span and the group size.

    Returns ``keys..., _v, _w, _lo, _hi, _n``: value, its row count, the first and last
    0-based rank it occupies among the sorted non-null values of its group, and the
    group's non-null count.
    """
    keys = list(keys)
    freq = frequency_table(df, value, keys, blocks)
    return _ranks(freq, _block_sizes(freq, keys), keys)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    names: Sequence[str] | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per key group.

    Position ``p * (n - 1)`` in the sorted non-null values (NaN counts as null), as
    pandas ``quantile`` and Spark ``percentile`` define it.  Returns ``keys..., n,
    <name>...``; groups with no values do not appear.
    """
    return quantiles_from_frequencies(frequency_table(df, value, keys, blocks), probs, keys, names)


def quantiles_from_frequencies(
    freq: DataFrame, probs: Sequence[float], keys: Sequence[str] = (), names: Sequence[str] | None = None
) -> DataFrame:
    """``exact_quantiles`` over a value-frequency table ``keys..., _v, _w``.

    A ``_block`` column, as ``frequency_table`` gives it for the same keys, is used;
    without one the table is put in order first.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"_q{i}" for i in range(len(probs))]
    if "_block" not in freq.columns:
        freq = _in_blocks(freq, keys, None)
    at = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]

    def within(rank: Column, first: Column, last: Column) -> Column:
        return (first <= rank) & (rank <= last)

    block = (F.col("_before"), F.col("_before") + F.col("_in") - 1)
    wanted = reduce(or_, [within(end(h), *block) for h in at for end in (F.floor, F.ceil)])
    ranks = _ranks(freq, _block_sizes(freq, keys).where(wanted), keys)
    span = (F.col("_lo"), F.col("_hi"))
    found = [F.max(F.when(within(end(h), *span), F.col("_v"))).alias(f"_{side}{i}") for i, h in enumerate(at) for side, end in (("low", F.floor), ("high", F.ceil))]
    ends = ranks.groupBy(*keys).agg(F.max("_n").alias("_n"), *found).where("_n IS NOT NULL")
    def between(i: int, h: Column) -> Column:
        low, high, above = F.col(f"_low{i}"), F.col(f"_high{i}"), h - F.floor(h)
        return F.when(low == high, low).otherwise((1 - above) * low + above * high)

    return ends.select(*keys, F.col("_n").alias("n"), *[between(i, h).alias(name) for i, (h, name) in enumerate(zip(at, names))])


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median (mean of the middle two for an even count) per key group."""
    return exact_quantiles(df, value, [0.5], keys, [name])
