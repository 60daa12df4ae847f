"""Arrow text columns as numpy arrays, and hashes of all their words or byte ranges at once.

Hashes are polynomial: with prefix sums of ``symbol[b] * base**i`` the hash of any
byte range is one subtraction and one product, modulo 2**64. Every byte value has a
random 64-bit symbol, and results pass through :func:`mix` before their bits are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_rng = np.random.default_rng(20240229)
SYMBOLS = _rng.integers(1, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Space and the ASCII controls tab to carriage return separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: All ASCII but letters; bytes of other characters count as letters.
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; lengths are rounded up so that few are kept."""
    return _powers(base, 1 << max(20, int(n).bit_length()))[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`range_hash` takes the hash of any range of ``data``."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(SYMBOLS[data] * powers(BASE, len(data)), dtype=np.uint64, out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``[start, end)``; equal bytes give equal hashes wherever they stand."""
    return (prefix[end] - prefix[start]) * powers(BASE_INVERSE, len(prefix))[start]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows (one more than rows); null is empty."""
    a = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(a.buffers()[1], dtype=np.int64)[a.offset : a.offset + len(a) + 1]
    data = np.frombuffer(a.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``size`` bytes each, so that temporary arrays stay small."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        yield lo, hi
        lo = hi


def word_ranges(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word and the byte after it; ``between`` marks the bytes that separate words.

    A word never spans two rows.
    """
    inside = np.concatenate([~between[data], [False]])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last = inside[:-1] & ~(inside[1:] & ~np.append(first[1:], False))
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all rows, A to Z lower-cased: their hashes, first bytes, and row bounds.

    Row ``r`` has the words ``bounds[r]`` to ``bounds[r + 1]``.
    """
    starts, ends = word_ranges(data, offsets)
    hashes = mix(range_hash(prefix_hash(LOWER[data]), starts, ends))
    return hashes, starts, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words; a shorter text gives one for its whole sequence, an empty one none."""
    n = len(hashes)
    if n < width:
        width = n
    if not n:
        return hashes
    total = np.zeros(n - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * BASE + hashes[k : n - width + 1 + k]
    return mix(total + np.uint64(width))
