"""Fast similarity sketches of sets: rounds of hashed bin placement.

A sketch has ``size`` coordinates.  In each of the first ``size`` rounds every
element falls into one hashed bin with a hashed value; in each of the last
``size`` rounds all elements fall into the round's own bin, so every
coordinate fills.  A coordinate keeps its smallest value, earlier rounds
first, and a set stops as soon as all its coordinates are filled.  Two sets
agree in a coordinate with a probability equal to their Jaccard similarity,
and the share of agreeing coordinates is concentrated as for independent
samples.
"""

from __future__ import annotations

import numpy as np

from citaflow.llm.word_hashes import mix

EMPTY = np.uint64(2**64 - 1)


def sketch_sets(elements: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Sketch several sets at once.

    ``elements`` are the hashed members, set after set, and ``counts`` the
    members of each set.  Returns one row of ``size`` coordinates per set; the
    row of an empty set holds only ``EMPTY``.
    """
    sketch = np.full(len(counts) * size, EMPTY, dtype=np.uint64)
    rows = sketch.reshape(-1, size)
    owner = np.repeat(np.arange(len(counts)), counts)
    for turn in range(2 * size):
        if not len(elements):
            break
        hashed = mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < size:
            low = hashed & np.uint64(0xFFFFFFFF)
            bins = ((low * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
        else:
            bins = turn - size
        value = np.uint64(turn << 32) | (hashed >> np.uint64(32))
        np.minimum.at(sketch, owner * size + bins, value)
        open_rows = (rows == EMPTY).any(axis=1)
        left = open_rows[owner]
        if not left.all():
            elements, owner = elements[left], owner[left]
    return rows


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of consecutive coordinates to one 64-bit bucket key."""
    width = rows.shape[1] // bands
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(rows), 1))
    for place in range(width):
        keys = mix(keys * np.uint64(0xD1342543DE82EF95) + rows[:, place::width][:, :bands])
    return keys
