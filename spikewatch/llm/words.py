"""Words of Arrow text columns as NumPy arrays: byte spans and 64-bit codes, with no Python loop over words.

Word classes are sets of ASCII separators, so a UTF-8 text can be cut on its
bytes: every byte of a character outside ASCII belongs to a word.  A word's
code is a polynomial of its bytes modulo 2**64, taken from one running sum per
chunk, then mixed; runs of words get codes in the same way from the words'
codes.  Equal words always have equal codes; different ones differ but for a
chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut into words at once; one text is never split.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def separators(*spans: tuple[int, int]) -> np.ndarray:
    """Table over the 256 byte values that is True for the bytes of words: all but ``spans`` (inclusive)."""
    table = np.ones(256, dtype=bool)
    for low, high in spans:
        table[low : high + 1] = False
    return table


#: Everything but white space (blank, tab to carriage return).
SPACED = separators((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and everything outside ASCII; upper case is lowered first.
ALNUM = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Lowers A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser); one-to-one."""
    x = codes ^ (codes >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=None)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.ones(1, dtype=np.uint64)
        while len(p) < 1 << bits:
            p = np.concatenate([p, p * np.uint64(pow(base, len(p), 1 << 64))])
        out.append(p)
    return out[0], out[1]


def _runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mixed codes of ``values[start:end]`` for each pair of bounds."""
    up, down = _powers(max(18, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of consecutive texts."""

    data: np.ndarray  #: bytes of the texts, one after the other, lowered if asked for
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    code: np.ndarray  #: 64-bit code of each word
    first: np.ndarray  #: first word of each text, and the number of words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """Text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def codes_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Codes of other byte spans of the same texts."""
        return _runs(_byte_values()[self.data], start, end)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Codes of the runs of words between each pair of bounds."""
        return _runs(self.code, start, end)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and code of every run of ``n`` words within one text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))
        at = np.flatnonzero(left >= n)
        return at, _runs(self.code, at, at + n)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's bounds in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    data, bounds = text_buffer(texts)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, _runs(_byte_values()[data], start, end), np.searchsorted(start, bounds))


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
