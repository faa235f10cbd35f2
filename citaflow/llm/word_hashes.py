"""Words of whole text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than space and tab to carriage return.  All
work is on UTF-8 bytes, where these separators never occur inside a
character, so any text is cut exactly as a regular expression over characters
would cut it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; only a longer single text takes more.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once, whatever the length of a text.
HASH_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Words of several texts: bytes, word bounds, word hashes, words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) of consecutive texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Cut the texts of one slice into words and hash each word to 64 bits."""
    if lower:
        data = LOWER[data]
    space = IS_SPACE[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before = np.ones(len(data), dtype=bool)
    before[1:] = space[:-1]
    before[edges] = True
    starts = np.flatnonzero(before & ~space)
    after = np.ones(len(data), dtype=bool)
    after[:-1] = space[1:]
    after[edges - 1] = True
    ends = np.flatnonzero(after & ~space) + 1
    counts = np.diff(np.searchsorted(starts, bounds))
    return Words(data, starts, ends, _hash_words(data, starts, ends), counts)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), dtype=np.uint64)
    lengths = ends - starts
    filled = np.concatenate([[0], np.cumsum(lengths)])
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, _BASE, dtype=np.uint64))
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(filled, filled[first] + HASH_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(starts))
        size = lengths[first:last]
        begins = filled[first:last] - filled[first]
        place = np.arange(filled[last] - filled[first]) - np.repeat(begins, size)
        codes = _BYTE_CODES[data[place + np.repeat(starts[first:last], size)]]
        hashes[first:last] = np.add.reduceat(codes * powers[place], begins)
        first = last
    return mix(hashes)


def windows(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words that stays within one text.

    Returns the hashes and the number of runs in each text, in order.
    """
    runs = np.maximum(counts - width + 1, 0)
    total = max(len(hashes) - width + 1, 0)
    combined = np.zeros(total, dtype=np.uint64)
    factor = 1
    for place in range(width):
        factor = factor * _BASE % 2**64
        combined += hashes[place : place + total] * np.uint64(factor)
    firsts = np.cumsum(counts) - counts
    kept = np.arange(runs.sum()) + np.repeat(firsts - (np.cumsum(runs) - runs), runs)
    return mix(combined[kept] + np.uint64(width)), runs
