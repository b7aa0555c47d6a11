"""Texts of an Arrow batch as one byte array, and hashes of their words and word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text and rows that are worked on at once, whatever the size of Spark's batches.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A random number for each byte; capital letters A-Z have that of their small letter.
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the offset of each text (one more than texts); NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of batches with bounded text; a longer text has a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + BLOCK_BYTES, "right"))
            stop = min(max(stop, start + 1), start + BLOCK_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= BLOCK_BYTES:
            _powers[int(base)] = known
    return known[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each text's words begin among them.

    Words are runs of bytes above the space; the case of A-Z makes no difference.
    """
    inside = data > 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    terms = _BYTE[data] * _power(_MULTIPLIER, len(data))
    total = np.cumsum(terms, dtype=np.uint64)
    hashes = (total[end] - total[start] + terms[start]) * _power(_INVERSE, len(data))[start]
    return mix(hashes), np.searchsorted(start, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the hash of every run of `words` words, in order.

    A text with fewer words, but one at least, has a single shingle of them all.
    """
    hashes, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    n_shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), n_shingles)
    before = np.cumsum(n_shingles) - n_shingles
    start = np.arange(len(text)) - before[text] + bounds[:-1][text]
    out = np.zeros(len(text), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        word = padded[start + k]
        if k:
            word = np.where(start + k < bounds[1:][text], word, np.uint64(0))
        out = out * _MULTIPLIER + word
    return text, mix(out)
