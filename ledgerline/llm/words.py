"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of bytes other than ASCII white space. All words of a batch
are hashed at once: a polynomial over the UTF-8 bytes is summed up along the
buffer, and each word's hash is the difference of two sums, shifted back to
position zero. Texts of any length are handled; temporary arrays cover at
most ``CHUNK`` bytes (or one word, where that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 18
SLICE = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
U64 = np.uint64
GOLDEN = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(GOLDEN))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
_powers = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK + 1)
        for i, base in enumerate((GOLDEN, pow(GOLDEN, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """Words of a run of texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins and ends (NULL counts as empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = utf8(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``fold`` makes A-Z equal a-z. Spans must be in order."""
    table = FOLDED_VALUES if fold else BYTE_VALUES
    out = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK, "right")))
        base = starts[at]
        part = data[base : ends[to - 1]]
        power, inverse = powers(len(part) + 1)
        total = np.zeros(len(part) + 1, U64)
        np.cumsum(table[part] * power[:-1], out=total[1:])
        first = starts[at:to] - base
        out[at:to] = (total[ends[at:to] - base] - total[first]) * inverse[first]
        at = to
    return mix(out)


def words(data: np.ndarray, bounds: np.ndarray, fold: bool = True) -> Words:
    """Find and hash the words of texts given as by :func:`utf8`."""
    gap = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= gap[:-1]
    closes[:-1] |= gap[1:]
    starts = np.flatnonzero(~gap & opens)
    ends = np.flatnonzero(~gap & closes) + 1
    return Words(span_hashes(data, starts, ends, fold), starts, ends, np.searchsorted(starts, bounds))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words, and their bounds by text.

    A text with fewer words has one shingle, the whole sequence; a text
    without words has none.
    """
    words_in = np.diff(bounds)
    count = np.where(words_in >= size, words_in - size + 1, np.minimum(words_in, 1))
    out = np.concatenate(([0], np.cumsum(count)))
    first = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], count)
    factors = mix(np.arange(7, 7 + size, dtype=U64) * U64(GOLDEN)) | U64(1)
    padded = np.concatenate((hashes, np.zeros(size, U64)))
    total = np.zeros(len(first), U64)
    for i in range(size):
        total += padded[first + i] * factors[i]
    for text in np.flatnonzero((words_in > 0) & (words_in < size)):
        part = hashes[bounds[text] : bounds[text + 1]]
        total[out[text]] = (part * factors[: len(part)]).sum(dtype=U64) + U64(len(part))
    return mix(total), out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
