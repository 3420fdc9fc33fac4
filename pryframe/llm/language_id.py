"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by a forward
pass over its characters, so the result does not hang on one segmentation.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.llm.words import slices
from pryframe.sources.parquet import load_table

VOCABULARY = "piece_bpe_32k.model"
#: Documents per language that the piece probabilities are learned from, about; all where there are fewer.
TRAINING_DOCUMENTS = 1000
SMOOTHING = 0.1
#: Probability of a character that no piece covers.
UNKNOWN = 1e-7
UNDETERMINED = "und"

_WORD_START = "▁"
_LETTERS = regex.compile(r"\p{L}+")
_REMEMBERED = 200_000
_TABLE_WIDTH = 40


@functools.cache
def _pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _counted(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _pieces(model)
        for rows, texts in slices(batches, "text", 1 << 20):
            found: Counter[tuple[str, str]] = Counter()
            for lang, text in zip(rows.column("lang").to_pylist(), texts):
                words = " ".join(_LETTERS.findall(text.decode().lower()))
                found.update((lang, piece) for piece in vocabulary.encode(words, out_type=str))
            if found:
                keys = list(found)
                yield pa.RecordBatch.from_pydict({"lang": [k[0] for k in keys], "piece": [k[1] for k in keys], "n": pa.array([found[k] for k in keys], pa.int64())})

    return counted


def _extend(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings that grow by one character each."""
    keys = (keys ^ codes) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(32))


def _key(piece: str) -> int:
    keys = np.zeros(1, np.uint64)
    for ch in piece:
        keys = _extend(keys, np.array([ord(ch)], np.uint64))
    return int(keys[0])


class Languages:
    """Piece probabilities of the learned languages; its size is bounded by the vocabulary."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.names = sorted({lang for lang, _ in counts})
        totals = [sum(n for (lang, _), n in counts.items() if lang == name) for name in self.names]
        pieces = {piece for _, piece in counts}
        self.pieces = {
            p: tuple((counts.get((name, p), 0) + SMOOTHING) / (total + SMOOTHING * len(pieces)) for name, total in zip(self.names, totals)) for p in pieces
        }
        self.longest = max(map(len, pieces), default=1)
        named = sorted((_key(p), chances) for p, chances in self.pieces.items())
        self.keys = np.array([k for k, _ in named], np.uint64)
        self.chances = np.array([c for _, c in named], float).reshape(len(named), len(self.names))
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.keys >> np.uint64(44)] = True

    def score(self, words: list[str]) -> np.ndarray:
        """``log_probabilities`` of many words at once; words too long for a table of characters go one by one."""
        out = np.zeros((len(words), len(self.names)))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        for at in np.flatnonzero(sizes > _TABLE_WIDTH):
            out[at] = self.log_probabilities(words[at])
        order = np.flatnonzero(sizes <= _TABLE_WIDTH)
        if not len(order):
            return out
        order = order[np.argsort(-sizes[order], kind="stable")]
        sizes = sizes[order]
        width = int(sizes[0])
        codes = np.array([_WORD_START + words[i] for i in order], f"<U{width}").view(np.uint32).reshape(len(order), width).astype(np.uint64)
        reach = np.zeros((width + 1, len(order), len(self.names)))
        reach[0] = 1.0
        for i in range(width):
            keys = np.zeros(len(order), np.uint64)
            for j in range(i + 1, min(width, i + self.longest) + 1):
                live = int(np.searchsorted(-sizes, -j, "right"))  # words of at least j characters come first
                keys = _extend(keys[:live], codes[:live, j - 1])
                hit = np.flatnonzero(self.possible[keys >> np.uint64(44)])
                found = np.searchsorted(self.keys, keys[hit])
                same = self.keys[np.minimum(found, len(self.keys) - 1)] == keys[hit]
                hit, found = hit[same], found[same]
                reach[j, hit] += reach[i, hit] * self.chances[found]
                if j == i + 1:
                    missed = np.ones(live, bool)
                    missed[hit] = False
                    reach[j, :live][missed] += reach[i, :live][missed] * UNKNOWN
        out[order] = np.log(np.maximum(reach[sizes, np.arange(len(order))], 1e-300))
        return out

    def log_probabilities(self, word: str) -> tuple[float, ...]:
        """Forward pass: the log of the summed probability of all segmentations, in each language."""
        text = _WORD_START + word
        size, width = len(text), len(self.names)
        reach: list[list[float] | None] = [None] * (size + 1)
        reach[0] = [1.0] * width
        shift = 0.0
        get = self.pieces.get
        for i in range(size):
            here = reach[i]
            if here is None:
                continue
            if max(here) < 1e-200:  # long words: keep the numbers in range
                for j in range(i, min(size, i + self.longest) + 1):
                    if reach[j] is not None:
                        reach[j] = [x * 1e200 for x in reach[j]]
                here = reach[i]
                shift -= 200 * math.log(10)
            for j in range(i + 1, min(size, i + self.longest) + 1):
                chance = get(text[i:j])
                if chance is None:
                    if j > i + 1:
                        continue
                    chance = (UNKNOWN,) * width
                there = reach[j]
                reach[j] = [a * p for a, p in zip(here, chance)] if there is None else [b + a * p for a, p, b in zip(here, chance, there)]
        return tuple(math.log(max(x, 1e-300)) + shift for x in reach[size])


def learn(documents: DataFrame, model: bytes) -> Languages:
    """Count the vocabulary's pieces in about ``TRAINING_DOCUMENTS`` documents of each ``lang``.

    A hash of the id draws them, so every task decides for its own rows.  Documents
    without an id, a ``lang`` or a text are not learned from; rows that repeat an id are
    drawn together.
    """
    usable = documents.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("_documents"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) * F.col("_documents") < TRAINING_DOCUMENTS * (1 << 32)
    # One row per language, which the learned model holds in any case.
    sample = usable.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")
    counts = sample.mapInArrow(_counted(model), "lang string, piece string, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    return Languages({(r["lang"], r["piece"]): r["n"] for r in counts.collect()})


def _predicted(languages: Languages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[str, int] = {}  # words scored so far and their rows in `scored`
        scored = np.zeros((0, len(languages.names)))
        for rows, texts in slices(batches, "text", 1 << 20):
            found = [_LETTERS.findall(text.decode().lower()) for text in texts]
            if len(place) > _REMEMBERED:
                place, scored = {}, scored[:0]
            new = list({word for words in found for word in words if word not in place})
            place.update(zip(new, range(len(scored), len(scored) + len(new))))
            scored = np.concatenate([scored, languages.score(new)])
            at = np.fromiter((place[word] for words in found for word in words), np.int64)
            ends = np.cumsum([0] + [len(words) for words in found])
            names, scores = [], []
            for begin, end in zip(ends[:-1], ends[1:]):
                if begin < end and languages.names:
                    total = scored[at[begin:end]].sum(axis=0)
                    best = int(total.argmax())
                    names.append(languages.names[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            columns = {k: rows.column(k) for k in rows.schema.names if k != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    return predicted


def identify(documents: DataFrame, languages: Languages) -> DataFrame:
    """``lang_pred`` and its posterior ``score`` for each whole ``text``, with the other columns.

    A text that is null or has no letter is ``und`` with score 0.  Input columns of the
    new names are replaced; languages that fit equally well go by name.
    """
    documents = documents.drop("lang_pred", "score")
    kept = [f for f in documents.schema if f.name != "text"]
    return documents.mapInArrow(_predicted(languages), T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = load_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = Path(os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes()
    languages = learn(docs.where(~held_out).select("doc_id", "lang", "text"), model)
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), languages)
