"""Words, word hashes and shingles of whole Arrow text columns.

A word is a maximal run of bytes other than space and the controls 9-13; A-Z
count as a-z.  All functions work on the column's UTF-8 bytes at once, a few
megabytes at a time, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

CHUNK = 1 << 20          # bytes hashed at once
SLICE = 6 << 20          # bytes of text per slice of a record batch

_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64) -> np.ndarray:
    """base ** 0, 1, ... CHUNK modulo 2 ** 64, made once per process."""
    if str(base) not in _powers:
        p = np.full(CHUNK + 1, base, dtype=np.uint64)
        p[0] = 1
        _powers[str(base)] = np.multiply.accumulate(p)
    return _powers[str(base)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes of text (one row at least)."""
    _, at = text_bytes(batch.column(column))
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end
    pa.default_memory_pool().release_unused()      # several workers share the memory of one executor


@dataclass
class Words:
    """Words of several texts: text i has the words first[i] to first[i + 1] - 1."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word."""
    inside = ~SPACE[raw]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[edges]            # words don't run on into the next text
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """64-bit hashes of the byte runs from ``starts`` to ``ends`` (in order, not overlapping)."""
    hashes = np.empty(len(starts), np.uint64)
    up, down, values = _power(_STEP), _power(_INVERSE), _BYTE[fold]
    k = 0
    while k < len(starts):
        a = starts[k]
        n = int(np.searchsorted(ends, a + CHUNK, side="right"))
        if n <= k:                            # one run longer than a chunk
            digest = hashlib.blake2b(fold[raw[a:ends[k]]].tobytes(), digest_size=8).digest()
            hashes[k], k = np.frombuffer(digest, np.uint64)[0], k + 1
            continue
        part = values[raw[a:ends[n - 1]]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=total[1:])
        s, e = starts[k:n] - a, ends[k:n] - a
        hashes[k:n] = mix((total[e] - total[s]) * down[s])
        k = n
    return hashes


def hash_words(column: pa.Array) -> Words:
    """64-bit hashes of all words of a text column."""
    raw, offsets = text_bytes(column)
    starts, ends, first = word_spans(raw, offsets)
    return Words(hash_spans(raw, starts, ends), first, starts, ends)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): each text's k-word shingles in order.

    A text with fewer than k words, but at least one, has its whole sequence
    as its only shingle.
    """
    h, n = words.hashes, words.counts()
    size = np.where(n == 0, 0, np.maximum(n - k + 1, 1))
    first = np.concatenate([[0], np.cumsum(size)])
    if not len(h):
        return np.zeros(0, np.uint64), first
    long = max(len(h) - k + 1, 0)
    rolled = np.zeros(len(h), np.uint64)
    for j in range(k):
        rolled[:long] = rolled[:long] * _STEP + h[j:j + long]
    short = np.flatnonzero((n > 0) & (n < k))
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], size)
    out = mix(rolled[at])
    for i in short:
        whole = np.uint64(n[i])
        with np.errstate(over="ignore"):
            for x in h[words.first[i]:words.first[i + 1]]:
                whole = whole * _INVERSE + x
        out[first[i]] = mix(np.array([whole], np.uint64))[0]
    return out, first
