"""Near-duplicate documents by MinHash with tensored banding.

Banding looks two documents up in many hash tables, and each table key joins several
minimum hashes.  Computing fresh minimum hashes for every table is the costly part.
Here the keys are built from two small collections of half-keys: table ``(i, j)`` uses
half-key ``i`` of the first collection with half-key ``j`` of the second.  So ``m * m``
tables need only ``2 * m`` half-keys, about the square root of the usual work.
Candidates found in the tables are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.llm.components import connected_components
from pryframe.llm.words import Words, inside, mix, slices, windows
from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize

#: Half-keys in each collection; their pairs give HALVES * HALVES tables.
HALVES = 7
#: Minimum hashes joined in one half-key.
PER_HALF = 2
SHINGLE_WORDS = 5
#: Under one table key, the second pass compares each document with so many before it; the third takes the rest.
REACH = 32
#: Counters (a power of two) that tell common shingles from rare ones.
BUCKETS = 1 << 20
#: Documents that share a rare shingle are compared in blocks of about so many.
BLOCK = 1000

#: Longs of parity bits (a power of two) by which pairs are judged before their full sets are compared.
_PARITY_LONGS = 16

_SLICE_BYTES = 2 << 20
_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, (2 * HALVES, PER_HALF), dtype=np.uint64)
_HALF_KEYS = [f"{side}{i}" for side in "pq" for i in range(HALVES)]
#: 128 bits, each telling whether an odd number of a document's shingles falls to it.
_PARITY = ["parity0", "parity1"]


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's set begins.

    A text with fewer than ``size`` words has its whole word sequence as its one shingle.
    """
    words = Words(texts)
    hashes = words.hashes(lower=True)
    whole = inside(words.text, size)
    found, text = windows(hashes, size)[whole], words.text[: len(whole)][whole]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = words.first[short]
        joined = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            joined[has] = mix(joined[has] + hashes[first[has] + k] + np.uint64(k + 1))
        found, text = np.concatenate([found, joined]), np.concatenate([text, short])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(len(texts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches, "text", _SLICE_BYTES):
        found, first = shingle_sets(texts, SHINGLE_WORDS)
        size = np.diff(first)
        full = size > 0
        begin = first[:-1][full]

        def per_text(values: np.ndarray, reduce: np.ufunc) -> np.ndarray:
            out = np.zeros(len(texts), np.uint64)
            if len(begin):
                out[full] = reduce.reduceat(values, begin)
            return out

        columns = {"doc_id": rows.column("doc_id"), "n_shingles": size.astype(np.int64)}
        columns["set_sum"] = per_text(found, np.add).view(np.int64)
        columns["set_xor"] = per_text(mix(found + np.uint64(1)), np.bitwise_xor).view(np.int64)
        bit, word = np.uint64(1) << (found >> np.uint64(58)), (found >> np.uint64(57)) & np.uint64(1)
        for k, name in enumerate(_PARITY):
            columns[name] = per_text(np.where(word == k, bit, np.uint64(0)), np.bitwise_xor).view(np.int64)
        for name, seeds in zip(_HALF_KEYS, _SEEDS):
            half = np.zeros(len(texts), np.uint64)
            for seed in seeds:
                half = mix(half + per_text((found ^ seed) * np.uint64(0x9E3779B97F4A7C15) ^ (found >> np.uint64(29)), np.minimum))
            columns[name] = half.view(np.int64)
        yield pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in columns.items()})


def _with_parity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with the ``size`` of its shingle set and many more ``parity`` bits than the tables carry."""
    for rows, texts in slices(batches, "text", _SLICE_BYTES):
        found, first = shingle_sets(texts, SHINGLE_WORDS)
        size = np.diff(first)
        parity = np.zeros((len(texts), _PARITY_LONGS), np.uint64)
        word = (found >> np.uint64(32)) & np.uint64(_PARITY_LONGS - 1)
        np.bitwise_xor.at(parity, (np.repeat(np.arange(len(texts)), size), word), np.uint64(1) << (found >> np.uint64(58)))
        begin = np.arange(len(texts) + 1, dtype=np.int32) * _PARITY_LONGS
        lists = pa.ListArray.from_arrays(pa.array(begin), pa.array(parity.view(np.int64).ravel()))
        columns = [rows.column("doc_id"), rows.column("text"), pa.array(size.astype(np.int64)), lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "size", "parity"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches, "text", _SLICE_BYTES):
        found, first = shingle_sets(texts, SHINGLE_WORDS)
        sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found.view(np.int64)))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["doc_id", "shingles"])


def _near(percent: int, size: np.ndarray, parity: list[np.ndarray], at: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the sets of rows ``at`` and ``other`` may have ``percent`` in common.

    They differ in at least as many shingles as their sizes do, and as their parity bits do.
    """
    bits = sum(np.bitwise_count((x[at] ^ x[other]).view(np.uint64)).astype(np.int64) for x in parity)
    differ = np.maximum(np.abs(size[at] - size[other]), bits)
    return (100 + percent) * differ <= (100 - percent) * (size[at] + size[other])


def _ordered(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _neighbours(percent: int, reach: int, crowded: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of rows that follow each other within ``reach`` rows under one table key.

    Left out are pairs of one group, which are linked already, and pairs that cannot have
    ``percent`` in common.  With ``crowded``, a document that shares a key with rows out of
    reach, or with rows that may lie in another partition, is paired with itself.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("key", "doc", "size", "group", *_PARITY)
        held = [np.zeros(0, np.int64) for _ in names]
        first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            before = len(held[0])
            held = [np.concatenate([x, batch.column(c).to_numpy()]) for x, c in zip(held, names)]
            key, doc, size, group, *parity = held
            first = key[0] if first is None else first
            for back in range(1, reach + 1):
                at = np.arange(max(before, back), len(key))
                at = at[(key[at] == key[at - back]) & (group[at] != group[at - back])]
                at = at[_near(percent, size, parity, at, at - back)]
                yield _ordered(doc[at], doc[at - back])
            if crowded:
                at = np.arange(max(before, reach + 1), len(key))
                at = at[key[at] == key[at - reach - 1]]
                alone = np.unique(doc[np.concatenate([at, at - reach - 1, np.flatnonzero(key == first)])])
                yield _ordered(alone, alone)
            held = [x[-reach - 1 :] for x in held]
        if crowded and first is not None:
            last = held[1][held[0] == held[0][-1]]
            yield _ordered(last, last)

    return neighbours


def _meeting(classes: DataFrame) -> DataFrame:
    """The rows that may share a table key with others, and which half-keys they have in common with any (``shared``).

    A table key is made of two half-keys, so it can only repeat if both of them do.
    """
    halves = classes.select("doc", F.explode(F.array(*_HALF_KEYS)).alias("half"))
    repeated = materialize(halves.groupBy("half").count().where("count > 1").select("half"), "repeated-halves")
    shared = halves.join(repeated, "half", "left_semi").groupBy("doc").agg(F.collect_set("half").alias("shared"))
    both = [F.arrays_overlap("shared", F.array(*side)) for side in (_HALF_KEYS[:HALVES], _HALF_KEYS[HALVES:])]
    return materialize(classes.join(shared, "doc").where(both[0] & both[1]), "meeting")


def _candidates(meeting: DataFrame, percent: int, reach: int, crowded: bool = False) -> DataFrame:
    """Table neighbours ``a, b`` of different ``group``, and ``crowded`` documents as ``a, a``."""
    tables = [
        F.when(
            F.array_contains("shared", F.col(f"p{i}")) & F.array_contains("shared", F.col(f"q{j}")),
            F.struct(
                F.xxhash64(F.lit(i * HALVES + j), f"p{i}", f"q{j}").alias("key"),
                # Another half-key in each table, so that every table brings other documents together.
                F.col(f"p{(i + 1 + j % (HALVES - 1)) % HALVES}").alias("finer"),
            ),
        )
        for i in range(HALVES)
        for j in range(HALVES)
    ]
    parts = int(meeting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        meeting.select("doc", F.col("n_shingles").alias("size"), "group", *_PARITY, F.inline(F.array_compact(F.array(*tables))))
        .repartitionByRange(parts, "key", "finer")
        .sortWithinPartitions("key", "finer", "doc")
        .mapInArrow(_neighbours(percent, reach, crowded), "a long, b long")
        .distinct(),
        "pairs",
    )


def _possible(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets may have ``percent`` in common, as they differ in at least as many shingles as parity bits."""

    def about(doc: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(doc), F.col("size").alias(f"size_{doc}"), F.col("parity").alias(f"parity_{doc}"))

    bits = F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return materialize(
        pairs.join(about("b"), "b")
        .join(about("a"), "a")
        .where((100 + percent) * differ <= (100 - percent) * (F.col("size_a") + F.col("size_b")))
        .select("a", "b")
        .distinct(),
        "pairs",
    )


def _shingles(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the ``wanted`` documents."""
    return materialize(texts.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingle_sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have ``percent`` in common."""
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .withColumn("common", common)
        .where(100 * F.col("common") >= percent * (F.size("left") + F.size("right") - F.col("common")))
        .select("a", "b")
    )


def _links(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    pairs = _possible(texts, pairs, percent)
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return _confirmed(pairs, _shingles(texts, wanted), percent)


def _rarest(percent: int, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each set's rarest shingles, and how many of the set are ``left`` from there on.

    All sets are put in one order, by ``counts`` and then by hash.  What two sets have in
    common is left in both from their first common shingle on, so that one is among those
    from which at least ``percent`` of the set is left.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column("shingles")
            size = sets.value_lengths().to_numpy()
            found, row = sets.flatten().to_numpy(), np.repeat(np.arange(len(size)), size)
            order = np.lexsort((found, counts[found & (len(counts) - 1)], row))
            left = np.repeat(np.cumsum(size), size) - np.arange(len(found))
            chosen = 100 * left >= percent * size[row]
            row = pa.array(row[chosen])
            others = {k: batch.column(k).take(row) for k in ("doc", "size", "group", *_PARITY)}
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(found[order][chosen]), "left": pa.array(left[chosen].astype(np.int64)), **others})

    return rarest


def _sharing(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All pairs of different groups under one key that may have ``percent`` in common; rows come by key and group."""
    names = ("key", "group", "doc", "size", "left", *_PARITY)

    def pairs(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, group, doc, size, left, *parity = rows
        at = np.arange(len(key))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        other = np.maximum.accumulate(np.where(new, at, 0))  # where the row's own group begins
        while len(at):
            other = other - 1
            same = (other >= 0) & (key[other] == key[at])
            at, other = at[same], other[same]
            may = (100 + percent) * np.minimum(left[at], left[other]) >= percent * (size[at] + size[other])
            a, b = at[may], other[may]
            near = _near(percent, size, parity, a, b)
            if near.any():
                yield _ordered(doc[a[near]], doc[b[near]])

    def sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64) for _ in names]
        for batch in batches:
            held = [np.concatenate([x, batch.column(c).to_numpy()]) for x, c in zip(held, names)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            yield from pairs([x[:whole] for x in held])
            held = [x[whole:] for x in held]
        yield from pairs(held)

    return sharing


def _crowded_links(texts: DataFrame, classes: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """All links between ``crowded`` documents of different ``group``, however many share a key.

    Alike sets share one of their rarest shingles.  Documents that share one are compared in
    blocks, each pair of blocks on its own, so a common shingle is spread over many tasks.
    """
    sets = _shingles(texts, crowded)
    buckets = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.col("shingle").bitwiseAND(F.lit(BUCKETS - 1)).cast("int").alias("bucket")).count().toArrow()
    counts = np.zeros(BUCKETS, np.int32)
    counts[buckets.column("bucket").to_numpy()] = np.minimum(buckets.column("count").to_numpy(), 2**31 - 1)
    about = classes.select("doc", F.col("n_shingles").alias("size"), "group", *_PARITY)
    rare = materialize(
        sets.withColumnRenamed("doc_id", "doc")
        .join(about, "doc")
        .mapInArrow(_rarest(percent, counts), "shingle long, left long, doc long, size long, group long, " + ", ".join(f"{k} long" for k in _PARITY)),
        "rare_shingles",
    )
    shared = rare.groupBy("shingle").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK)
    pairs = materialize(
        rare.join(shared.select("shingle", blocks.alias("blocks")), "shingle")
        .withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("key", F.xxhash64("shingle", F.least("own", "with"), F.greatest("own", "with")))
        .select("key", "group", "doc", "size", "left", *_PARITY)
        .repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
        .sortWithinPartitions("key", "group")
        .mapInArrow(_sharing(percent), "a long, b long")
        .distinct(),
        "pairs",
    )
    return _confirmed(pairs, sets, percent)


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % in common.

    ``documents`` needs an integer ``doc_id`` and a ``text``.  Words are lower-cased
    (A to Z) and a document's set holds its distinct runs of five words; the similarity
    of two sets is the size of their intersection over that of their union.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links, its own included) and ``kept`` (true for
    that document).  Texts without words link with nothing.  Rows that repeat a
    ``doc_id`` count as one document, even with other text; rows without a ``doc_id``
    form no links and stay (``component_id`` null, ``kept`` true).

    Equal sets are merged by a 128-bit digest first, so exact copies, however many, reach
    the tables as one row.  Sets whose half-keys no other set has are left out of the
    tables, as nothing could meet them there.  Within a table key, documents are ordered
    by a further half-key.  A first pass compares direct neighbours and groups what it
    links; a second one looks ``REACH`` documents back and compares only those of
    different groups, as other links would change no group.  Documents that share a key with others out of
    reach go through a third pass, which finds every link between their groups by the
    rarest shingles of their sets.  Two documents with 85 % in common meet under about
    half of the tables.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    layout = "doc_id long, n_shingles long, set_sum long, set_xor long, " + ", ".join(f"{k} long" for k in _PARITY + _HALF_KEYS)
    signed = materialize(docs.mapInArrow(_signatures, layout), "signatures")

    digest = ["set_sum", "set_xor", "n_shingles"]
    classes = materialize(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*digest)
        .agg(F.min("doc_id").alias("doc"), *(F.first(k).alias(k) for k in _PARITY + _HALF_KEYS)),
        "classes",
    )

    meeting = _meeting(classes)
    # Every pass reads texts, so the few that it may need are sorted out once.
    wanted = meeting.select(F.col("doc").alias("doc_id")).distinct()
    texts = materialize(
        docs.join(wanted.hint("merge"), "doc_id").mapInArrow(_with_parity, "doc_id long, text string, size long, parity array<long>"), "texts"
    )

    def grouped_by(found: DataFrame) -> DataFrame:
        return meeting.join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn("group", F.coalesce("component", "doc"))

    found = connected_components(_links(texts, _candidates(meeting.withColumn("group", F.col("doc")), percent, 1), percent))
    pairs = _candidates(grouped_by(found), percent, REACH, crowded=True)
    found = connected_components(_links(texts, pairs.where("a <> b"), percent).union(found.select("node", "component")))
    crowded = pairs.where("a = b").select(F.col("a").alias("doc_id"))
    if not crowded.isEmpty():
        found = connected_components(_crowded_links(texts, grouped_by(found), crowded, percent).union(found.select("node", "component")))
    grouped = classes.join(found.withColumnRenamed("node", "doc"), "doc", "left").select(
        *digest, F.coalesce("component", "doc").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.least("doc_id", "component"))
    return signed.join(grouped, digest, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at 85 % similarity."""
    return near_duplicates(load_table(spark, sf_dir, "documents"), percent=85)
