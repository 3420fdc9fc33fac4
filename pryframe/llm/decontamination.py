"""Benchmark passages inside training documents, found through an FM-index of each shard of texts.

A shard is a few megabytes of whole documents inside one task.  Its index answers where
any phrase occurs without reading the texts again, so all phrases of the benchmark are
searched side by side, and no document is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.llm.words import Words, slices, utf8
from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize

#: Consecutive words that count as a leak.
PHRASE_WORDS = 10
#: Benchmark text sent to the executors at once; more is searched for in further passes.
BLOCK_BYTES = 16 << 20

_SHARD_BYTES = 4 << 20
#: Every so many places of a run, the index keeps the position in the text.
_SAMPLED = 8

#: Lower-cases A to Z and turns every other ASCII character but digits and letters into a space.
_FOLDED = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i) in string.ascii_letters + string.digits else 0x20 for i in range(256))


def _folded_words(texts: list[bytes]) -> Words:
    return Words([text.translate(_FOLDED) for text in texts])


class _Bits:
    """Bits that tell how many ones come before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def at(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling; every 0 counts as a different, smaller sign."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + np.count_nonzero(ends))
    reach = 1
    while True:
        behind = np.zeros(len(text), np.int64)
        behind[: max(len(text) - reach, 0)] = rank[reach:] + 1
        key = rank * (int(rank.max()) + 2) + behind
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        if new[-1] == len(text) - 1:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        reach *= 2


class FMIndex:
    """An index of a text of numbers, in which 0 ends a run; the last number must be 0.

    The wavelet levels hold the number before each sorted suffix, bit by bit, and count
    how often any number occurs among the first so many of them.
    """

    def __init__(self, text: np.ndarray, symbols: int):
        order = _suffix_order(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        before = text[order - 1]
        place = np.arange(len(text)) - np.maximum.accumulate(np.where(np.concatenate([[True], text[:-1] == 0]), np.arange(len(text)), 0))
        sampled = place[order] % _SAMPLED == 0  # a run's first place is always among them
        self.sampled, self.position = _Bits(sampled), order[sampled]
        self.levels = []
        for bit in range(symbols.bit_length())[::-1]:
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones)))
            before = np.concatenate([before[~ones], before[ones]])

    def _rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``place``."""
        begin = np.zeros(len(place), np.int64)
        for bit, ones in self.levels:
            high = (symbol >> bit & 1).astype(bool)
            to, start = ones.ones(place), ones.ones(begin)
            place = np.where(high, ones.zeros + to, place - to)
            begin = np.where(high, ones.zeros + start, begin - start)
        return place - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive) of each phrase, one a row, among the sorted suffixes."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.smaller[-1])
        alive = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            symbol = symbol[alive]
            low[alive] = self.smaller[symbol] + self._rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self._rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, place: np.ndarray) -> np.ndarray:
        """Positions in the text of sorted suffixes: step back word by word to a sampled one."""
        position, steps = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        walking = np.arange(len(place))
        place = place.copy()
        while len(walking):
            known = self.sampled.at(place[walking])
            found = walking[known]
            position[found] = self.position[self.sampled.ones(place[found])] + steps[found]
            walking = walking[~known]
            symbol, at, begin = np.zeros(len(walking), np.int64), place[walking], np.zeros(len(walking), np.int64)
            for _, ones in self.levels:
                high = ones.at(at)
                to, start = ones.ones(at), ones.ones(begin)
                at = np.where(high, ones.zeros + to, at - to)
                begin = np.where(high, ones.zeros + start, begin - start)
                symbol = symbol << 1 | high
            place[walking] = self.smaller[symbol] + at - begin
            steps[walking] += 1
        return position


@dataclass
class Phrases:
    """The benchmark's phrases as word numbers, those of one length together, and the items of each."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place here, plus one
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # phrases, their (phrase, item) pairs
    items: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], size: int) -> Phrases:
        words = _folded_words([text for _, text in items])
        vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        counts = np.diff(words.first)
        by_length = []
        for length in sorted({min(int(n), size) for n in counts if n}):
            whole = np.flatnonzero(counts >= size) if length == size else np.flatnonzero(counts == length)
            starts = np.concatenate([np.arange(words.first[i], words.first[i + 1] - length + 1) for i in whole])
            phrases, which = np.unique(numbers[starts[:, None] + np.arange(length)] + 1, axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), words.text[starts]], axis=1), axis=0)
            by_length.append((phrases, pairs[:, 0], pairs[:, 1]))
        return cls(vocabulary, by_length, [item for item, _ in items])


def _occurrences(words: Words, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Phrase pairs found in the words of a shard: item number, first word and length of each occurrence.

    Only runs of words that the benchmark has too, and that are as long as its shortest
    phrase, are indexed: no phrase can occur anywhere else.
    """
    if not phrases.by_length or not len(words):
        return
    hashes = words.hashes()
    number = np.searchsorted(phrases.vocabulary, hashes)
    number = np.where(phrases.vocabulary[np.minimum(number, len(phrases.vocabulary) - 1)] == hashes, number + 1, 0)
    known = number > 0
    breaks = np.concatenate([[True], (known[1:] != known[:-1]) | (words.text[1:] != words.text[:-1])])
    begins = np.flatnonzero(breaks)
    lengths = np.diff(np.append(begins, len(words)))
    runs = known[begins] & (lengths >= phrases.by_length[0][0].shape[1])
    begins, lengths = begins[runs], lengths[runs]
    if not len(begins):
        return
    # Each run is followed by one place that holds 0.
    offsets = np.cumsum(lengths + 1) - lengths - 1
    source = np.repeat(begins - offsets, lengths + 1) + np.arange(int((lengths + 1).sum()))
    text = np.append(number, 0)[source]
    text[offsets + lengths] = 0
    index = FMIndex(text, len(phrases.vocabulary))
    for rows, phrase, item in phrases.by_length:
        low, high = index.search(rows)
        found = np.flatnonzero(high > low)
        counts = (high - low)[found]
        place = np.repeat(low[found] - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        at = source[index.locate(place)]
        # Every occurrence once for each item that has the phrase.
        first, last = np.searchsorted(phrase, np.repeat(found, counts)), np.searchsorted(phrase, np.repeat(found, counts), "right")
        shared = last - first
        pair = np.repeat(first - np.cumsum(shared) + shared, shared) + np.arange(int(shared.sum()))
        yield item[pair], np.repeat(at, shared), rows.shape[1]


FOUND = ("n_words", "n_hit", "spans", "items")
_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _searched(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text", _SHARD_BYTES):
            words = _folded_words(texts)
            edges = np.zeros(len(words) + 1, np.int64)
            items = [set(found or ()) for found in rows.column("items").to_pylist()]
            for text, spans in enumerate(rows.column("spans").to_pylist()):
                for span in spans or ():  # from earlier passes
                    begin, end = span["begin"] + words.bounds[text], span["end"] + words.bounds[text]
                    edges[np.searchsorted(words.starts, begin)] += 1
                    edges[np.searchsorted(words.ends, end, "right")] -= 1
            for item, at, length in _occurrences(words, phrases):
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                for text, number in np.unique(np.stack([words.text[at], item], axis=1), axis=0).tolist():
                    if phrases.items[number] is not None:
                        items[text].add(phrases.items[number])
            hit = np.cumsum(edges[:-1]) > 0
            ahead = np.concatenate([[False], hit[:-1] & (words.text[1:] == words.text[:-1])]) if len(hit) else hit
            begins = np.flatnonzero(hit & ~ahead)
            behind = np.concatenate([ahead[1:] & hit[1:], [False]]) if len(hit) else hit
            ends = np.flatnonzero(hit & ~behind)
            shift = words.bounds[words.text[begins]]
            spans = pa.StructArray.from_arrays([pa.array(words.starts[begins] - shift), pa.array(words.ends[ends] - shift)], ["begin", "end"])
            per_text = np.searchsorted(words.text[begins], np.arange(len(texts) + 1)).astype(np.int32)
            found = {
                "n_words": pa.array(np.diff(words.first), pa.int64()),
                "n_hit": pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first]), pa.int64()),
                "spans": pa.ListArray.from_arrays(pa.array(per_text), spans),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict({k: rows.column(k) for k in rows.schema.names} | found)

    return searched


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """The documents with the benchmark passages they hold.

    ``documents`` needs a ``text``, ``benchmark`` an ``item_id`` and a ``text``.  Words are
    runs of digits, letters and non-ASCII characters, A to Z in lower case.  A phrase is
    ``size`` consecutive words of an item, or a shorter item as a whole.  Returns every
    input row and column with four more, which replace input columns of the same name:
    ``n_words``; ``n_hit``, the words inside an occurrence of any phrase; ``spans``, those
    words merged to stretches of UTF-8 bytes (``end`` excluded), as ``without_passages``
    takes them; ``items``, the ids of the items found, as sorted texts.

    A null text has no words.  Items that repeat an id count as one; an item without an id
    marks words but is not listed.  The benchmark goes to the executors in blocks of about
    ``BLOCK_BYTES``, one pass over the documents for each.  Words are compared by 64-bit hashes.
    """
    size_of = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size_of // BLOCK_BYTES
    empty = {"n_words": "long", "n_hit": "long", "spans": "array<struct<begin:long,end:long>>", "items": "array<string>"}
    found = documents.drop(*FOUND).withColumn("text", F.col("text").cast("string"))
    found = found.withColumns({name: F.lit(None).cast(kind) for name, kind in empty.items()})
    for block in range(blocks):
        # About BLOCK_BYTES, however large the benchmark is.
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select(F.col("item_id").cast("string"), F.col("text").cast("string"))
        rows = part.toArrow()
        phrases = Phrases.of(list(zip(rows.column(0).to_pylist(), utf8(rows.column(1)))), size)
        found = found.mapInArrow(_searched(phrases), T.StructType(found.schema.fields))
        if block + 1 < blocks:
            found = materialize(found, "searched")
    return found


def without_passages(text: Column, spans: Column) -> Column:
    """``text`` with its ``spans`` cut out."""
    data = text.cast("binary")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["begin"]), F.array(F.octet_length(text).cast("long")))
    pieces = F.zip_with(begins, ends, lambda b, e: F.substring(data, (b + 1).cast("int"), (e - b).cast("int")).cast("string"))
    return F.array_join(pieces, "")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, load_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
