"""Words and word shingles of text columns as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return, with
A-Z taken as a-z.  A text is never turned into Python strings: each byte gets a random 64-bit value, a word's
hash is the polynomial of its bytes' values, read from one running sum over the buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row in them; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_ranges(offsets: np.ndarray, most: int = 2 * WINDOW) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes each, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def _hash_range(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start positions and ending hashes of the words of ``data``; ``breaks`` are inner row starts."""
    word = ~SPACE[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    starts[breaks] = word[breaks]
    ends[breaks - 1] = word[breaks - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverse = _powers(max(WINDOW, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    before = np.maximum(last - 2, first)
    return mix((sums[last] - sums[first]) * inverse[first]), first, mix((sums[last] - sums[before]) * inverse[before])


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive rows in order, and the number of words of each row."""
    return hash_words_and_endings(data, offsets)[:2]


def hash_words_and_endings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``hash_words``, with a hash of the last two bytes of each word as well.

    Buffers are read in windows that end between two words, so memory does not grow with a row's length.
    """
    at, end = int(offsets[0]), int(offsets[-1])
    hashes, starts, endings = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    while at < end:
        to = min(at + WINDOW, end)
        if to < end:
            gaps = np.flatnonzero(SPACE[data[at:to]])
            row = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            cut = max(row, at + int(gaps[-1]) + 1 if len(gaps) else at)
            if cut == at:  # one word longer than a window: go on to its end
                rest = np.flatnonzero(SPACE[data[to:end]])
                after = int(offsets[np.searchsorted(offsets, to, "right")])
                cut = min(after, to + int(rest[0]) if len(rest) else end)
            to = cut
        inner = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, to, "left")] - at
        found, first, ending = _hash_range(data[at:to], np.unique(inner))
        hashes.append(found)
        endings.append(ending)
        starts.append(first + at)
        at = to
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), offsets)), np.concatenate(endings)


def hash_shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words; a shorter non-empty row counts as one run."""
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.uint64(0xD6E8FEB86659FD93)
    whole = max(0, len(words) - size + 1)
    sums = np.full(whole, size, np.uint64)
    for k in range(size):
        sums = sums * step + words[k:k + whole]
    same = row[:whole] == row[size - 1:size - 1 + whole]
    rows, out = [row[:whole][same]], [sums[same]]
    begin = np.cumsum(counts) - counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        sums = np.full(len(short), n, np.uint64)
        for k in range(n):
            sums = sums * step + words[begin[short] + k]
        rows.append(short)
        out.append(sums)
    return np.concatenate(rows), mix(np.concatenate(out))
