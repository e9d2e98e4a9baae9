"""Vectorised word kernels over Arrow text columns, for use inside Spark tasks.

A text column is a byte buffer with offsets, so words are found, hashed and combined
into n-grams with NumPy for many documents at a time; no per-word Python code runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1_000_000
# Words longer than this are hashed one by one.
LONG_WORD = 48

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM_STEP = np.uint64(0xD6E8FEB86659FD93)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

# Words between white space, unchanged.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

# Words of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = True
ALPHANUMERIC[97:123] = True
ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``[first, last)`` of about ``limit`` bytes with their bytes and offsets from 0."""
    if not len(column):
        return
    data, offsets = buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        low, high = offsets[first], offsets[last]
        yield first, last, data[low:high], offsets[first : last + 1] - low
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the words and their lengths in bytes; a word is a run of bytes in
    ``letters`` and never crosses from one row to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = letters[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    begins = begins[:-1]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1] | begins[1:]
    starts = np.flatnonzero(fresh)
    over = inside
    over[:-1] &= ~inside[1:] | begins[1:]
    return starts, np.flatnonzero(over) + 1 - starts


def words_per_row(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """n + 1 word offsets: row i has the words ``[result[i], result[i + 1])``."""
    return np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.full(len(starts), 0x243F6A8885A308D3, dtype=np.uint64)
    left = np.flatnonzero(lengths <= LONG_WORD)
    at = 0
    while len(left):
        out[left] = (out[left] ^ _BYTE_CODES[data[starts[left] + at]]) * _WORD_STEP
        out[left] ^= out[left] >> np.uint64(29)
        at += 1
        left = left[lengths[left] > at]
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = data[starts[i] : starts[i] + lengths[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``length`` consecutive words, row borders ignored:
    the result's i-th value covers words i to i + length - 1."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, length):
        total *= _GRAM_STEP
        total += words[i : i + n]
    return mix(total)


def inside_rows(word_offsets: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first ``n`` windows of ``length`` words lie inside one row."""
    keep = np.ones(n + length, dtype=bool)
    for back in range(1, length):
        at = word_offsets[1:] - back
        keep[at[at >= 0]] = False
    return keep[:n]
