"""Packing documents into training sequences by best fit, in a hierarchy of rounds.

Pieces are dealt into groups by a hash, so that long and short ones meet however the
input is ordered, and each group is packed with best fit decreasing.  Sequences that are
nearly full are final.  The others become items themselves: they are dealt into fewer and
larger groups, packed by best fit again, and so on until one group is left or nothing
fits any more.  Only the fill of an open sequence travels between rounds.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.llm.tokens import definition, encoder
from pryframe.llm.words import slices
from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Free tokens up to which a sequence counts as nearly full.
SLACK = 4
#: Items packed together in the first round; each later round doubles it, up to the second number.
GROUP, LARGEST_GROUP = 10_000, 640_000

_SLICE_BYTES = 4 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, number long"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, largest first, each into the fullest bin that still takes it.

    Returns each item's bin and its offset in it, and the fill of every bin.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fills: list[int] = []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_sizes = 0  # bit f is set if a bin with f free tokens is open
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = by_free[free].pop()
            if not by_free[free]:
                free_sizes &= ~(1 << free)
        else:
            free, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        by_free[free - size].append(chosen)
        free_sizes |= 1 << (free - size)
    return bins, offsets, np.array(fills, np.int64)


def _pieces(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, known = TaskContext.get().partitionId() << 33, encoder(vocabulary)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for rows, raw in slices(batches, "text", _SLICE_BYTES):
            found: list[tuple[int | None, int, int, int, int]] = []
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), known.encode(raw)):
                data = ids + end
                size, start, piece = len(data) // 4, 0, 0
                while start < size:
                    length = (size - start) % SEQUENCE_TOKENS or SEQUENCE_TOKENS
                    found.append((doc_id, piece, start, length, zlib.crc32(data[4 * start : 4 * (start + length)])))
                    start, piece = start + length, piece + 1
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(number, number + len(found)))], ["doc_id", "piece", "start", "length", "ids_crc32", "number"])
            number += len(found)

    return pieces


def _merged(items: pa.Table) -> pa.Table:
    """Pack items into each other; the first one in a sequence names it."""
    roots = items.column("root").to_numpy()
    bins, offsets, fills = best_fit(items.column("fill").to_numpy(), SEQUENCE_TOKENS)
    names = np.zeros(len(fills), np.int64)
    names[bins[offsets == 0]] = roots[offsets == 0]
    return pa.table({"root": roots, "into": names[bins], "shift": offsets, "filled": fills[bins]})


def _packed(items: DataFrame, group: int, level: int) -> DataFrame:
    """``items`` (``root`` and ``fill``) packed in random groups of about ``group``."""
    groups = -(-items.count() // group)
    dealt = items.groupBy(F.pmod(F.xxhash64("root", F.lit(level)), F.lit(max(groups, 1))))
    return dealt.applyInArrow(_merged, "root long, into long, shift long, filled long")


def pack(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most 1024 tokens.

    ``documents`` needs ``doc_id`` and ``text``; a null text is empty.  A document is its
    token ids and one end mark.  Only a longer document is cut: its first piece takes
    what is over a multiple of 1024 and the others are full.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.
    Rows that repeat a ``doc_id``, or have none, are packed as documents of their own.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialize(texts.mapInArrow(_pieces(vocabulary), _PIECES), "pieces")
    opened = F.col("fill") < SEQUENCE_TOKENS - SLACK
    # Where each piece has gone: into the sequence `root`, `shift` tokens after its beginning.
    first = _packed(pieces.select(F.col("number").alias("root"), F.col("length").alias("fill")), GROUP, 0)
    moved = materialize(first.select(F.col("root").alias("number"), F.col("into").alias("root"), "shift", F.col("filled").alias("fill")), "moved")
    left, group, level = moved.where(opened).select("root").distinct().count(), GROUP, 0
    while left > 1:
        whole, level = left <= group, level + 1
        merged = _packed(moved.where(opened).select("root", "fill").distinct(), group, level).withColumnRenamed("shift", "further")
        moved = materialize(
            moved.join(merged, "root", "left").select(
                "number", F.coalesce("into", "root").alias("root"), (F.col("shift") + F.coalesce("further", F.lit(0))).alias("shift"), F.coalesce("filled", "fill").alias("fill")
            ),
            "moved",
        )
        before, left = left, moved.where(opened).select("root").distinct().count()
        if whole or left == before and group == LARGEST_GROUP:
            break
        group = min(2 * group, LARGEST_GROUP)
    return pieces.join(moved.drop("fill"), "number").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("root").alias("sequence_id"), F.col("shift").alias("offset")
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens that hold every document."""
    return pack(load_table(spark, sf_dir, "documents"), definition())
