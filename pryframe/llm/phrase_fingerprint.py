"""Fingerprints from the phrases a Lempel-Ziv compressor finds in a text.

A text is parsed from left to right into phrases, each the shortest string not seen as a
phrase before.  Texts that would compress well together share many phrases, so the
overlap of their phrase sets measures likeness without compressing any pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.sources.parquet import load_table

#: Smallest phrase hashes kept, 32 bits each.
KEPT = 128


def phrases(text: str, known: tuple[str, ...] | list[str] = ()) -> list[str]:
    """The phrases of ``text`` in order, after those in ``known``."""
    seen, found, phrase = set(known), list(known), ""
    for ch in text:
        phrase += ch
        if phrase not in seen:
            seen.add(phrase)
            found.append(phrase)
            phrase = ""
    if phrase and phrase not in seen:
        found.append(phrase)
    return found


def fingerprint(found: list[str]) -> np.ndarray:
    """The smallest distinct hashes of a phrase set, in order."""
    if not found:
        return np.zeros(0, np.uint32)
    hashes = np.unique((pd.util.hash_array(np.array(found, object), categorize=False) >> np.uint64(32)).astype(np.uint32))
    return hashes[:KEPT]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets: the share of common hashes among the smallest of both."""
    both = np.union1d(a, b)[:KEPT]
    if not len(both):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both).sum() / len(both))


def _hex(prints: np.ndarray) -> str:
    return prints.astype(">u4").tobytes().hex()


def _parsed(text: str) -> tuple[list[str], np.ndarray]:
    found = phrases(text)
    return found, fingerprint(found)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row and its edited text.  Within a stretch, rows follow in order; a lent row only serves the one before it."""
    before = None
    out: list[tuple] = []
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def batch() -> pa.RecordBatch:
        columns = [pa.array(list(c), k) for c, k in zip(zip(*out), kinds)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, names)

    for rows in batches:
        for cells in zip(*(rows.column(c) for c in ("stretch", "lent", "doc_id", "text"))):
            stretch, lent, doc_id, text = (c.as_py() for c in cells)
            text = text or ""
            found, own = _parsed(text)
            if before and before[0] == stretch:
                _, last_id, last, last_found, last_own = before
                cut = len(last) - len(last) // 3
                edited = last[:cut] + text[: len(last) // 3]
                # Phrases that end before the cut are those of the edited text too.
                ends = np.cumsum([len(p) for p in last_found])
                same = int(np.searchsorted(ends, cut, "right"))
                begin = int(ends[same - 1]) if same else 0
                changed = fingerprint(phrases(edited[begin:], last_found[:same]))
                sha = hashlib.sha256(edited.encode()).hexdigest()
                out.append((last_id, len(last), sha, _hex(last_own), _hex(changed), likeness(last_own, changed), likeness(last_own, own)))
                if len(out) >= 1000:
                    yield batch()
            before = None if lent else (stretch, doc_id, text, found, own)
    if out:
        yield batch()


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and compare them with the next document.

    Documents follow each other by descending ``doc_id`` (rows without one come last, rows
    with the same one by a hash of the text) and the first follows the last.  In the
    edited copy the last third of the characters gives way to the beginning of the next
    document.  A null text is empty; two empty texts are alike.

    The order is cut into stretches of about equal size.  The first document of each
    stretch is also sent to the end of the one before, so every document meets its next
    one with one shuffle of the texts and no task sees more than its stretch.
    """
    docs = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("place", F.array(*(F.lit(i / parts) for i in range(1, parts))), 100 * parts)).first()[0] if parts > 1 else []
    cuts = F.array(*(F.lit(c) for c in sorted(set(cuts or [])))).cast("array<long>")
    # Stretch 0 holds the largest ids.
    docs = docs.withColumn("stretch", F.size(F.filter(cuts, lambda c: F.col("place") <= c)))
    heads = docs.groupBy("stretch").agg(F.max(F.struct("place", "tie")).alias("head")).orderBy("stretch").collect()  # one row per stretch
    lent = [(h["head"]["place"], h["head"]["tie"], heads[i - 1]["stretch"]) for i, h in enumerate(heads)]
    lent_to = documents.sparkSession.createDataFrame(lent, "place long, tie long, lent int")
    targets = F.array(F.struct(F.col("stretch").alias("stretch"), F.lit(False).alias("lent")), F.struct(F.col("lent").alias("stretch"), F.lit(True).alias("lent")))
    placed = (
        docs.join(F.broadcast(lent_to), ["place", "tie"], "left")
        .select("doc_id", "text", "place", "tie", F.inline(F.filter(targets, lambda t: t["stretch"].isNotNull())))
    )
    ordered = placed.repartition(parts, "stretch").sortWithinPartitions("stretch", "lent", F.desc("place"), F.desc("tie"))
    return ordered.select("stretch", "lent", "doc_id", "text").mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with their likeness."""
    return compare_with_next(load_table(spark, sf_dir, "documents"))
