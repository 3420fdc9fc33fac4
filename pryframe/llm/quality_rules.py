"""Quality rules for documents, with a verdict on each host from its failure rate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.llm.words import Words, inside, mix, slices, windows
from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: More symbols than one to ten words count as a failure of the host, not of the document.
WORDS_PER_SYMBOL = 10
#: Hosts above this shrunk failure rate are rejected whole.
MAX_HOST_FAILURE = 0.5

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SLICE_BYTES = 2 << 20
_WHITE = b" \t\n\v\f\r"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def _repeated_words(words: Words) -> np.ndarray:
    """Whether each word lies in a three-word window that its text holds twice or more."""
    whole = np.flatnonzero(inside(words.text, 3))
    keys = mix(windows(words.hashes(), 3)[whole] + words.text[whole].astype(np.uint64))
    _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
    at = whole[count[group] > 1]
    marked = np.zeros(len(words), bool)
    for k in range(3):
        marked[at + k] = True
    return marked


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches, "text", _SLICE_BYTES):
        words = Words(texts)

        def per_text(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds]), pa.int64())

        white = np.isin(words.data, list(_WHITE))
        found = {
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "word_chars": per_text(~white & (words.data & 0xC0 != 0x80), words.bounds),
            "n_symbols": per_text(_SYMBOL[words.data], words.bounds),
            "n_dup_lines": pa.array([_repeated_lines(t) for t in texts], pa.int64()),
            "n_repeat_words": per_text(_repeated_words(words), words.first),
        }
        yield pa.RecordBatch.from_pydict({k: rows.column(k) for k in rows.schema.names} | found)


def measure(documents: DataFrame) -> DataFrame:
    """The documents with their ``SIGNALS``, measured on the whole ``text`` (null: none).

    ``word_chars`` are the code points in words, ``n_dup_lines`` the lines with a word
    that equal an earlier line, ``n_repeat_words`` the words in three-word windows found
    twice or more.  Input columns of these names are replaced.
    """
    documents = documents.drop(*SIGNALS)
    schema = T.StructType([*documents.schema, *(T.StructField(name, T.LongType()) for name in SIGNALS)])
    return documents.mapInArrow(_measured, schema)


def document_fails() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_failure_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host, the share of documents that fail a rule, shrunk towards the overall share.

    The prior is a beta distribution fitted to the hosts themselves by the method of
    moments: the spread of their rates, less what chance alone would give, tells how
    many documents the prior is worth.  So a host with three bad pages out of three is
    not judged like one with three thousand.
    """
    fails = document_fails() | (WORDS_PER_SYMBOL * F.col("n_symbols") > F.col("n_words"))
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.count_if(fails).alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    spread = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.avg(rate * rate).alias("square"), F.avg(rate).alias("middle"), F.avg(1 / F.col("n")).alias("per_doc")
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("square") - F.col("middle") * F.col("middle") - chance * F.col("per_doc"), F.lit(1e-6))
    prior = spread.select("mean", F.greatest(chance / between - 1, F.lit(1.0)).alias("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "n", "failed", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("failure_rate")
    )


def judge(documents: DataFrame, host: str) -> DataFrame:
    """The documents with their signals, ``base_failed`` and ``kept``.

    A document is kept when it passes the document rules and its host is not rejected.
    Documents without a host are judged alone.  Only rejected hosts are joined back, and
    the texts are measured once for the hosts and once for the result, so no text is
    shuffled or stored.
    """
    measured = measure(documents.drop("base_failed", "kept"))
    thin = measure(documents.select(F.col(host), "text")).drop("text")
    rejected = materialize(host_failure_rates(thin, host).where(F.col("failure_rate") > MAX_HOST_FAILURE).select("host"), "rejected_hosts")
    rejected = rejected.select(F.col("host").alias("_rejected_host"))
    return (
        measured.join(rejected, F.col(host) == F.col("_rejected_host"), "left")
        .withColumn("base_failed", document_fails())
        .withColumn("kept", ~F.col("base_failed") & F.col("_rejected_host").isNull())
        .drop("_rejected_host")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality signals and verdict of every document, with its source as the host."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return judge(docs, "source").select("doc_id", *SIGNALS, "base_failed", "kept")
