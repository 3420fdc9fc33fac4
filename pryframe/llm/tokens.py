"""Exact token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Encoding, Tokenizer

from pryframe.llm.words import Words, mix, slices
from pryframe.sources.parquet import load_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512

#: Characters encoded at once, and by how many the next chunk first goes back.
CHUNK = 100_000
OVERLAP = 200
#: A boundary this close to a chunk's end may move once more text follows.
MARGIN = 32

#: How a byte-level vocabulary parts a text before it merges.
_PRE_TOKEN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Tokens of words that a worker keeps before it starts afresh.
REMEMBERED = 8_000_000

_WHITE = b" \t\n\v\f\r"
#: White space outside ASCII, in UTF-8.
_WIDE_WHITE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

_SLICE_BYTES = 4 << 20


@functools.cache
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, built once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
    return Tokenizer.from_str(definition)


def definition(folder: str | None = None) -> str:
    """Text of the vocabulary file in ``folder`` (default: the one TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")


def _boundaries(encoded: Encoding, begin: int) -> dict[int, int]:
    """Text positions where a new pre-token begins, each with the number of its first token."""
    out = {begin: 0}
    last = encoded.word_ids[0] if len(encoded) else None
    for token, (word, offset) in enumerate(zip(encoded.word_ids, encoded.offsets)):
        if word != last or word is None:
            out[begin + offset[0]] = token
        last = word
    return out


def encode_long(tok: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[list[int]]:
    """Token ids of a long text, in stretches, as if it had been encoded at once.

    Byte-level BPE merges only inside pre-tokens, and the pattern that finds them reads
    the text forwards.  So where two overlapping chunks both begin a pre-token, all that
    follows is the same in the second chunk as in the whole text, and the first chunk is
    right up to there.  The ids are spliced at such a boundary.  If the overlap holds
    none, it is doubled; once it reaches back to the last splice, the chunk is lengthened.
    """
    at, end = 0, min(len(text), chunk)
    left = tok.encode(text[:end], add_special_tokens=False)
    first = 0  # number of the first token in `left` that is still to be given out
    begin = 0  # where `left` begins
    back = overlap
    while end < len(text):
        known = _boundaries(left, begin)
        start = max(at, end - back)
        stop = min(len(text), end + chunk)
        right = tok.encode(text[start:stop], add_special_tokens=False)
        met = [p for p in _boundaries(right, start) if p in known and at < p <= end - MARGIN and (p > start or p == at)]
        if met:
            at = met[0]
            yield left.ids[first : known[at]]
            first = _boundaries(right, start)[at]
            left, begin, end, back = right, start, stop, overlap
        elif start == at:
            left, begin, first, end, back = right, start, 0, stop, back
        else:
            back *= 2
    yield left.ids[first:]


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1 ones for themselves."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def _byte_pairs(definition: str) -> tiktoken.Encoding | None:
    """The same vocabulary in a faster encoder, or None if it would not give the same ids.

    That encoder always merges the pair with the smallest id first, and takes a pre-token
    that is in the vocabulary whole.  Both agree with the definition when the ids of
    merged tokens rise in the order of the merges and every token comes from a merge.
    """
    parts = json.loads(definition)
    model, before = parts["model"], parts["pre_tokenizer"] or {}
    vocabulary, added = model.get("vocab"), parts["added_tokens"]
    special = {t["content"]: t["id"] for t in added}
    plain = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback"))
    plain &= before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not parts["normalizer"]
    plain &= not any(t[k] for t in added for k in ("lstrip", "rstrip", "single_word"))
    if not plain:
        return None
    merged = [vocabulary.get("".join(m if isinstance(m, list) else m.split(" ")), -1) for m in model["merges"]]
    names = _byte_names()
    tokens = {token: i for token, i in vocabulary.items() if token not in special}
    if merged != sorted(set(merged)) or len(merged) + len(names) != len(tokens):
        return None
    ranks = {bytes(names[c] for c in token): i for token, i in tokens.items()}
    return tiktoken.Encoding("byte pairs", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes many texts, each different word only once.

    A pre-token never runs from a visible character into white space, so a word with the
    white space before it has the same ids in every text.  Words are told apart by 64-bit
    hashes and lengths.  Texts with white space beyond ASCII, which can join the white
    space beside it to one pre-token, and very long texts are encoded on their own.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = tokenizer(vocabulary)
        self.fast = _byte_pairs(vocabulary)
        if self.fast:
            self.token_bytes = np.zeros(self.fast.n_vocab, np.int64)
            for i in [*range(self.fast.n_vocab)]:
                self.token_bytes[i] = len(self.fast.decode_single_token_bytes(i))
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted, with the place of each word's ids in `ids`
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def whole(self, text: str) -> Iterator[bytes]:
        """The ids of one text as little-endian 32-bit numbers, in stretches."""
        if len(text) > CHUNK or self.fast is None:
            for ids in encode_long(self.tokenizer, text):
                yield np.array(ids, "<u4").tobytes()
        else:
            yield self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Encode new words end to end and cut the ids apart by the bytes they stand for.

        A word without white space before it gets a line feed, which is a token of its own.
        """
        bare = np.array([not w[:1].isspace() for w in words])
        ids = self.fast.encode_to_numpy(b"".join(b"\n" + w if b else w for w, b in zip(words, bare)).decode(), allowed_special="all")
        ends = np.cumsum(self.token_bytes[ids])
        wanted = np.cumsum([len(w) for w in words] + bare)
        stops = np.searchsorted(ends, wanted) + 1
        if (ends[stops - 1] != wanted).any():
            raise ValueError("a token runs over the edge of a word")
        starts = np.concatenate([[0], stops[:-1]]) + bare
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])[order]
        self.counts = np.concatenate([self.counts, stops - starts])[order]
        self.keys, self.ids = keys[order], np.concatenate([self.ids, ids])

    def _together(self, texts: list[bytes]) -> list[bytes]:
        words = Words(texts)
        first = words.first[:-1][np.diff(words.first) > 0]
        begins = np.concatenate([[0], words.ends[:-1]]) if len(words) else words.starts
        begins[first] = words.bounds[words.text[first]]
        words.starts = begins  # from here on, a word takes the white space before it along
        keys, where, which = np.unique(mix(words.hashes() + (words.ends - begins).astype(np.uint64)), return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            data = words.data.tobytes()
            self._learn(keys[new], [data[words.starts[i] : words.ends[i]] for i in where[new]])
            at = np.searchsorted(self.keys, keys)
        counts = self.counts[at][which]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[at][which] - total[:-1], counts) + np.arange(total[-1])].astype("<u4", copy=False).tobytes()
        edges = (4 * total[words.first]).tolist()
        out = [ids[i:j] for i, j in zip(edges, edges[1:])]
        for i, text in enumerate(texts):
            if text[-1:].isspace():  # white space at the end belongs to no word
                tail = text[len(text.rstrip(_WHITE)) :].decode()
                out[i] += b"".join(self.whole(tail))
        return out

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text, as little-endian 32-bit numbers."""
        plain = [self.fast is not None and len(t) <= CHUNK and not _WIDE_WHITE.search(t) for t in texts]
        known = iter(self._together([t for t, p in zip(texts, plain) if p]) if any(plain) else [])
        for text, p in zip(texts, plain):
            yield next(known) if p else b"".join(self.whole(text.decode()))


@functools.cache
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    return Encoder(vocabulary)


def _counted(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for rows, raw in slices(batches, "text", _SLICE_BYTES):
            n = [len(ids) // 4 for ids in known.encode(raw)]
            columns = {k: rows.column(k) for k in rows.schema.names if k != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"n_bytes": pa.array([len(t) for t in raw], pa.int64()), "n_tokens": pa.array(n, pa.int64())})

    return counted


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``n_bytes`` and ``n_tokens`` of each whole ``text`` (a null is empty), with the other columns.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer; it travels with the
    job, so the workers need no file of it.  Input columns of the new names are replaced.
    """
    documents = documents.drop("n_bytes", "n_tokens")
    kept = [f for f in documents.schema if f.name != "text"]
    schema = T.StructType([*kept, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return documents.mapInArrow(_counted(vocabulary), schema)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, definition()).withColumn("over_limit", F.col("n_tokens") > LIMIT)
