"""Removal of passages that repeat an earlier document, by difference-cover anchors.

A repeated passage is a run of 13 words that also occurs in a document with a smaller
id.  Hashing every 13-word window of the corpus would shuffle as many keys as there are
words.  Instead, shorter windows of 7 words are hashed, and only where the word's
position modulo 7 lies in the difference cover {0, 1, 3}.  For any two positions there
is a shift below 7 that brings both into the cover, so two copies of a 13-word run
always share an anchor at the same place in the run.  Only runs around anchors that two
documents share are then extended to full windows and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.llm.words import Words, inside, mix, slices, windows
from pryframe.sources.parquet import load_table

RUN_WORDS = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR_WORDS = RUN_WORDS - PERIOD + 1

#: Text whose window hashes meet in one task; more text means more tasks.
TEXT_PER_PART = 32 << 20
_SLICE_BYTES = 8 << 20
#: Anchors only propose, and about as many meet in a task at any size of input, so half a hash will do.
_HASH_TYPE = {False: np.uint32, True: np.uint64}
_SENT = "part int, known boolean, hash binary, id binary, row binary, place binary"


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive stretches of an array as one binary value each."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _extremes(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the smallest and largest id among the entries with its hash."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    begin = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    low, high = np.empty_like(ids), np.empty_like(ids)
    if len(begin):
        low[order] = np.minimum.reduceat(ids[order], begin)[group]
        high[order] = np.maximum.reduceat(ids[order], begin)[group]
    return low, high


def _send(hashes: np.ndarray, ids: np.ndarray, rows: np.ndarray, places: np.ndarray, parts: int, later_only: bool) -> pa.RecordBatch:
    """Rows that carry the entries to the task which compares their hashes.

    What the entries here already settle among themselves is marked as known and sent
    on by document, so a hash that fills a third of the corpus reaches its task as a few
    entries from each slice of text.
    """
    low, high = _extremes(hashes, ids)
    if later_only:
        known, open_ = ids > low, ids == low
    else:
        known = low != high
        edge = np.zeros(len(hashes), bool)
        for end in (low, high):
            at = np.flatnonzero(known & (ids == end))
            edge[at[np.unique(hashes[at], return_index=True)[1]]] = True
        open_ = ~known | edge
    by_hash, by_row = _part(hashes, parts), _part(rows, parts)
    hashes = hashes.astype(_HASH_TYPE[later_only])
    batches = []
    for is_known, chosen, part in ((False, open_, by_hash), (True, known, by_row)):
        at = np.flatnonzero(chosen)
        at = at[np.argsort(part[at], kind="stable")]
        target, begin = np.unique(part[at], return_index=True)
        bounds = np.append(begin, len(at))
        none = np.zeros(len(bounds), np.int64)
        batches.append(
            pa.RecordBatch.from_arrays(
                [
                    pa.array(target, pa.int32()),
                    pa.array(np.full(len(target), is_known)),
                    _binary(hashes[at], none if is_known else bounds),
                    _binary(ids[at], none if is_known else bounds),
                    _binary(rows[at], bounds),
                    _binary(places[at].astype(np.int32), bounds),
                ],
                ["part", "known", "hash", "id", "row", "place"],
            )
        )
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0] if any(len(b) for b in batches) else batches[0]


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Even shares of the hash range, by the upper half of the hash."""
    return ((keys.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _compare(parts: int, later_only: bool) -> Callable[[pa.Table], pa.Table]:
    """Find the entries whose hash occurs in another document, or in an earlier one, and send them on by document."""

    def compare(sent: pa.Table) -> pa.Table:
        known = np.array(sent.column("known").to_pylist(), bool)
        fresh, settled = sent.filter(pa.array(~known)), sent.filter(pa.array(known))
        ids = _joined(fresh.column("id"), np.int64)
        low, high = _extremes(_joined(fresh.column("hash"), _HASH_TYPE[later_only]), ids)
        hit = ids > low if later_only else low != high
        rows = np.concatenate([_joined(fresh.column("row"), np.int64)[hit], _joined(settled.column("row"), np.int64)])
        places = np.concatenate([_joined(fresh.column("place"), np.int32)[hit], _joined(settled.column("place"), np.int32)])
        order = np.lexsort((places, rows, _part(rows, parts)))
        target, begin = np.unique(_part(rows, parts)[order], return_index=True)
        bounds = np.append(begin, len(order))
        return pa.table({"target": pa.array(target, pa.int32()), "row": _binary(rows[order], bounds), "place": _binary(places[order], bounds)})

    return compare


def _gathered(sent: pa.Table) -> pa.Table:
    """All places found in each document, as one value."""
    rows, places = _joined(sent.column("row"), np.int64), _joined(sent.column("place"), np.int32)
    order = np.argsort(rows, kind="stable")
    row, begin = np.unique(rows[order], return_index=True)
    return pa.table({"row": pa.array(row, pa.int64()), "places": _binary(places[order], np.append(begin, len(order)))})


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("doc_id").fill_null(2**63 - 1).to_numpy(zero_copy_only=False)


def _anchors(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text", _SLICE_BYTES):
            words = Words(texts)
            place = np.arange(len(words)) - words.first[words.text]
            whole = inside(words.text, ANCHOR_WORDS)
            long_enough = np.diff(words.first)[words.text[: len(whole)]] >= RUN_WORDS
            at = np.flatnonzero(whole & long_enough & np.isin(place[: len(whole)] % PERIOD, COVER))
            text = words.text[at]
            keys = windows(words.hashes(), ANCHOR_WORDS)[at]
            yield _send(keys, _ids(rows)[text], rows.column("row").to_numpy()[text], place[at], parts, later_only=False)

    return anchors


def _covered(words: Words, places: pa.Array, before: int, after: int) -> np.ndarray:
    """Which words lie from ``before`` words ahead of a marked place to ``after`` behind it, within its text."""
    edges = np.zeros(len(words) + 1, np.int64)
    for text, found in enumerate(places.to_pylist()):
        if found:
            begin, end = words.first[text], words.first[text + 1]
            at = np.frombuffer(found, np.int32) + begin
            np.add.at(edges, np.maximum(at - before, begin), 1)
            np.add.at(edges, np.minimum(at + after + 1, end), -1)
    return np.cumsum(edges[:-1]) > 0


def _extended(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text", _SLICE_BYTES):
            words = Words(texts)
            whole = inside(words.text, RUN_WORDS)
            at = np.flatnonzero(whole & _covered(words, rows.column("places"), PERIOD - 1, 0)[: len(whole)])
            text = words.text[at]
            # Other word hashes than the anchors', so that a chance match of one is not one of the other.
            keys = windows(mix(words.hashes() + np.uint64(1)), RUN_WORDS)[at]
            yield _send(keys, _ids(rows)[text], rows.column("row").to_numpy()[text], at - words.first[text], parts, later_only=True)

    return extended


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches, "text", _SLICE_BYTES):
        words = Words(texts)
        removed = _covered(words, rows.column("places"), 0, RUN_WORDS - 1)
        kept = np.flatnonzero(~removed)
        edges = np.zeros(len(words.data) + 1, np.int8)
        edges[words.starts[kept]] += 1
        edges[words.ends[kept] + 1] -= 1  # each kept word takes the one byte after it along
        data = words.data.copy()
        data[words.ends] = 0x20
        last = np.ones(len(kept), bool)
        last[:-1] = words.text[kept[1:]] != words.text[kept[:-1]]
        stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
        stays[words.ends[kept[last]]] = False
        lengths = np.add.reduceat(stays, words.bounds[:-1], dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[stays])])
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        columns = {"n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": text}
        kept_columns = {k: rows.column(k) for k in rows.schema.names if k not in ("row", "places")}
        yield pa.RecordBatch.from_pydict(kept_columns | columns)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut every 13-word run that also starts in a document with a smaller ``doc_id``.

    ``documents`` needs an integer ``doc_id`` and a ``text``.  All runs are judged on
    the texts as given, so the result does not depend on the order of removal.  Returns
    every input row and column with three more columns, which replace input columns of
    the same name: ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by
    one space.  A null text counts as empty.  Rows without a ``doc_id`` count as later
    than all others; rows that share a ``doc_id`` do not remove from each other.

    Windows are compared by 64-bit hashes, and a run is cut only when both its anchor
    and its full window match, under separate hashes.
    """
    added = ("n_words", "n_removed", "kept_text")
    rest = [c for c in documents.columns if c not in ("doc_id", "text", *added)]
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *([F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest")] if rest else []),
    ).withColumn("row", F.xxhash64("doc_id", "text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(tasks, -(-size // TEXT_PER_PART))

    def places(sent: DataFrame, later_only: bool) -> DataFrame:
        found = sent.groupBy("part").applyInArrow(_compare(parts, later_only), "target int, row binary, place binary")
        return found.groupBy("target").applyInArrow(_gathered, "row long, places binary")

    shared = places(docs.select("doc_id", "text", "row").mapInArrow(_anchors(parts), _SENT), later_only=False)
    repeated = places(docs.join(shared, "row").select("doc_id", "text", "row", "places").mapInArrow(_extended(parts), _SENT), later_only=True)
    marked = docs.join(repeated, "row", "left")
    kinds = (T.LongType(), T.LongType(), T.StringType())
    schema = T.StructType([*docs.drop("row").schema, *(T.StructField(name, kind) for name, kind in zip(added, kinds))])
    out = marked.select(*docs.columns, "places").mapInArrow(_without_repeats, schema)
    return out.select("doc_id", "text", *(["rest.*"] if rest else []), *added)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words counted and removed in every document, with a digest of the text left."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    )
