"""Numpy fingerprints of runs of bytes and words, for use inside Spark tasks.

A run of values v[0..n) has the fingerprint sum(v[k] * BASE**k) mod 2**64,
mixed once more. Prefix sums give the fingerprint of any run in constant
time, because BASE is odd and so has an inverse. Byte and word values are
mixed to 64 random-looking bits first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    out = values.astype(np.uint64) + np.uint64(BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    return out ^ (out >> np.uint64(31))


BYTE_VALUES = mix(np.arange(256))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) mod 2**64."""
    if len(_powers[base]) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:count]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def run_fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs [start, end) of the values behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def window_fingerprints(values: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of each run of ``width`` values, by start."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values)
    return mix((sums[width:] - sums[:-width]) * powers(INVERSE, count))


def second_values(values: np.ndarray) -> np.ndarray:
    """The values, mixed anew: fingerprints of runs of these are independent
    of those of the values themselves."""
    return mix(values ^ np.uint64(0xA54FF53A5F1D36F1))


class Texts:
    """Texts laid end to end: ``data`` holds their UTF-8 bytes, and text i
    covers ``data[bounds[i]:bounds[i + 1]]``. Null texts are empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[ends[0]:ends[-1]]
        self.bounds = ends - ends[0]

    def words(self) -> "Words":
        return Words(self)


class Words:
    """Runs of non-space bytes of each text.

    ``starts`` and ``ends`` are byte positions, ``bounds`` the word ranges
    of the texts, and ``hashes`` the fingerprints of the words.
    """

    def __init__(self, texts: Texts):
        inside = ~_IS_SPACE[texts.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:]
        # A text may begin or end in the middle of a run of non-space bytes.
        filled = np.flatnonzero(np.diff(texts.bounds))
        firsts, lasts = texts.bounds[filled], texts.bounds[filled + 1] - 1
        begins[firsts] = inside[firsts]
        finishes[lasts] = inside[lasts]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.hashes = run_fingerprints(prefix_sums(BYTE_VALUES[texts.data]), self.starts, self.ends)


def whole_windows(bounds: np.ndarray, total: int, width: int) -> np.ndarray:
    """Whether the window of ``width`` values at each start stays inside one text."""
    inside = np.ones(max(0, total - width + 1), bool)
    edges = bounds[1:-1]
    for back in range(1, width):
        at = edges - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def covered(flags: np.ndarray, total: int, width: int) -> np.ndarray:
    """Values lying in at least one flagged window of ``width`` values."""
    steps = np.zeros(total + 1, np.int32)
    at = np.flatnonzero(flags)
    steps[at] += 1
    steps[at + width] -= 1
    return np.cumsum(steps[:-1]) > 0


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece stay near
    ``most_bytes``; a longer text forms its own piece."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[text].cast(pa.large_binary())).fill_null(0))
        if not len(sizes):
            continue
        piece = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
