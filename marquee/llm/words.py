"""Hashes of all words of a batch of texts, computed on whole byte buffers with numpy.

A word is a maximal run of bytes other than ASCII white space, with A-Z
lower-cased.  Its hash is a polynomial over its bytes, taken as the difference
of two running sums, so no string object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_white = np.zeros(256, bool)
_white[[9, 10, 11, 12, 13, 32]] = True
_codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_codes[65:91] = _codes[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of pairs of hashes."""
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + second)


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about CHUNK_BYTES; a longer text makes a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word offsets by row, word hashes) over ranges of rows.

    Words of row ``first + i`` are ``hashes[offsets[i]:offsets[i + 1]]``.  Nulls
    and blank texts have no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if texts.offset:
        texts = pa.concat_arrays([texts, pa.array([], pa.large_binary())])
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for first, stop in _chunks(offsets):
        raw = data[offsets[first]:offsets[stop]]
        rows = offsets[first:stop + 1] - offsets[first]
        n = len(raw)
        if not n:
            yield first, np.zeros(stop - first + 1, np.int64), np.zeros(0, np.uint64)
            continue
        solid = ~_white[raw]
        edge = np.zeros(n + 1, bool)
        edge[rows] = True
        begins = solid.copy()
        begins[1:] &= ~solid[:-1] | edge[1:n]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:] | edge[1:n]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_codes[raw] * _power(BASE, n), out=total[1:])
        hashes = mix((total[stops] - total[starts]) * _power(INVERSE, n)[starts])
        yield first, np.searchsorted(starts, rows), hashes
