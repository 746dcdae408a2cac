"""Words and word shingles of whole texts, hashed with numpy.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return, after lower-casing A-Z. Words are found and hashed for
many documents at a time, straight from the UTF-8 bytes of an Arrow column, so
no Python object is made per word. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about so many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the murmur finaliser)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Words:
    """The words of consecutive documents: one hash each, with byte bounds in ``raw``.

    Document ``i`` owns words ``first[i]`` to ``first[i + 1]`` and bytes
    ``offsets[i]`` to ``offsets[i + 1]``.
    """

    raw: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    """Find and hash the words of every text in ``column``."""
    raw, offsets = text_bytes(column)
    none = np.zeros(0, dtype=np.int64)
    if not len(raw):
        return Words(raw, offsets, none.astype(np.uint64), none, none, np.zeros(len(column) + 1, dtype=np.int64))
    inside = _IN_WORD[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]  # a word never runs from one text into the next
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = _powers(1 << max(20, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(raw, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def pieces(column: pa.Array) -> Iterator[tuple[int, Words]]:
    """Split a column's texts into words piece by piece, each with its first row's number."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
        yield row, split_words(column.slice(row, stop - row))
        row = stop


def grams(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    return mix(out + np.uint64(width))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of one text as sorted hashes."""
    return np.unique(grams(words, width))
