"""Vectorised kernels over Arrow string columns: words, word hashes and shingles.

Words are maximal runs of bytes other than space and the control characters
9 to 13, which in UTF-8 is the same as runs of characters other than those.
Nothing here loops over words in Python.  Texts are processed in slices of
bounded size, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
#: Bytes or shingles hashed at once.
PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_RNG_SEED = 20240607


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code per byte; A to Z share the code of a to z when folding."""
    codes = np.random.default_rng(_RNG_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(PIECE, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into them); null texts are empty."""
    raw = texts.fill_null("").cast(pa.large_binary())
    if not len(raw):
        return
    offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = raw.buffers()[2]
    body = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(raw):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(raw))
        yield row, end, body[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


#: For each byte, whether it belongs to a word.
WORD_BYTES = ~np.isin(np.arange(256), [32, *range(9, 14)])


def word_spans(body: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(byte start of each word, byte end, index of the first word of each row plus the total)."""
    if not len(body):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = word_bytes[body]
    before = np.empty(len(body), bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(body))]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(body), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes: a polynomial in them, summed piece by piece of ``body``."""
    codes, powers, inverse = _byte_codes(fold_case), _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    sums = (ends - starts).astype(np.uint64)
    for at in range(0, len(body), PIECE):
        coded = codes[body[at:at + PIECE]]
        coded *= powers[:len(coded)]
        before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(coded)))
        first, end = np.searchsorted(ends, at, side="right"), np.searchsorted(starts, at + len(coded))
        if first == end:
            continue
        start = np.maximum(starts[first:end] - at, 0)
        part = (before[np.minimum(ends[first:end] - at, len(coded))] - before[start]) * inverse[start]
        if starts[first] < at:
            part[:1] *= np.uint64(pow(_BASE, int(at - starts[first]), 1 << 64))
        sums[first:end] += part
    return mix64(sums)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles and where each row's begin.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    counts = np.diff(first)
    out_counts = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_first = np.concatenate(([0], np.cumsum(out_counts)))
    multipliers = np.random.default_rng(_RNG_SEED + 1).integers(1, 1 << 63, width, dtype=np.uint64) | np.uint64(1)
    total = np.zeros(out_first[-1], np.uint64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    for low in range(0, len(total), PIECE):
        number = np.arange(low, min(low + PIECE, len(total)))
        rows = np.searchsorted(out_first, number, side="right") - 1
        at, held, sums = first[rows] + number - out_first[rows], counts[rows], np.zeros(len(rows), np.uint64)
        for k in range(width):
            piece = padded[at + k] * multipliers[k]
            piece[held <= k] = k
            sums += piece
        total[low:low + PIECE] = mix64(sums)
    return total, out_first


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, end, body, offsets in text_slices(texts):
        starts, ends, at = word_spans(body, offsets)
        shingles, begin = shingle_hashes(word_hashes(body, starts, ends), at, width)
        for row in range(end - first):
            yield np.unique(shingles[begin[row]:begin[row + 1]])
