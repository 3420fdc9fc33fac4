"""Words of many texts at once, as NumPy arrays of hashes.

A word is a run of UTF-8 bytes other than the six ASCII white-space characters
(0x20 and 0x09 to 0x0D).  Texts are laid end to end with a line feed after each, so
a word never crosses from one text into the next.  Hashes are 64 bits wide and
depend on the bytes alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text hashed in one go; larger inputs are cut between words, which bounds the working memory.
BLOCK_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_WINDOW_FACTORS = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


class Words:
    """The words of a list of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; ``text`` is each word's text
    number, ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        white = _WHITE[self.data]
        edge = np.flatnonzero(white[1:] != white[:-1]) + 1
        if not white[0]:
            edge = np.concatenate([[0], edge])
        self.starts, self.ends = edge[::2], edge[1::2]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.bounds = bounds
        self.first = np.searchsorted(self.starts, bounds)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One hash per word; ``lower`` folds A to Z first."""
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        out = np.empty(len(self), np.uint64)
        at = 0
        while at < len(self):
            begin = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, begin + BLOCK_BYTES, "right")))
            size = int(self.ends[stop - 1] - begin)
            up, down = (_UP, _DOWN) if size <= BLOCK_BYTES else (_powers(_BASE, size + 1), _powers(pow(_BASE, -1, 2**64), size + 1))
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(values[self.data[begin : begin + size]] * up[:size], out=total[1:])
            s, e = self.starts[at:stop] - begin, self.ends[at:stop] - begin
            out[at:stop] = (total[e] - total[s]) * down[s]
            at = stop
        return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by the position of its first word."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _WINDOW_FACTORS[k]
    return mix(total)


def inside(text: np.ndarray, size: int) -> np.ndarray:
    """Whether the run of ``size`` words that starts at each position stays within one text."""
    n = max(0, len(text) - size + 1)
    return text[:n] == text[size - 1 : size - 1 + n]


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, a null as no bytes."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches so that one slice holds about ``most`` bytes of text, or a single row."""
    for batch in batches:
        texts = utf8(batch.column(column))
        total = np.cumsum([0] + [len(t) for t in texts])
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(total, total[at] + most, "right")) - 1)
            yield batch.slice(at, stop - at), texts[at:stop]
            at = stop
