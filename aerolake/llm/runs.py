"""Texts as code-point arrays: character classes, runs of one class, and run hashes.

The text models score whole texts with array operations. A batch of texts
becomes one array of code points, each text followed by a line feed, so no run
spans two texts. Characters beyond the basic plane count as symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, LETTER, DIGIT, SYMBOL = range(4)

#: Bytes of text that a task works on at once; its arrays take up to a hundred times as much.
PART = 1 << 18

# Multipliers of the run hash; odd, so they can be inverted modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


@cache
def classes() -> np.ndarray:
    """The class of each code point of the basic plane."""
    chars = [chr(i) for i in range(1 << 16)]
    table = np.full(1 << 16, SYMBOL, np.uint8)
    table[[c.isalpha() for c in chars]] = LETTER
    table[[c.isdigit() for c in chars]] = DIGIT
    table[[c.isspace() for c in chars]] = SPACE
    return table


@cache
def lower_case() -> np.ndarray:
    """The first code point of each character's lower-case form."""
    return np.fromiter((ord(chr(i).lower()[0]) for i in range(1 << 16)), np.uint32, 1 << 16)


def slices(texts: list[str], chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges of texts holding about ``chars`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text) + 1
        if held >= chars:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def parts(values: pa.Array, size: int = PART) -> Iterator[list]:
    """The strings or bytes of an Arrow array in consecutive lists of about ``size`` bytes, so few are held at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = done = 0
    while start < len(values):
        end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield values.slice(start, end - start).to_pylist()
        start, done = end, ends[end - 1]


def texts(values: pa.Array, size: int = PART) -> Iterator[list[str]]:
    """``parts`` with nulls as empty texts."""
    for part in parts(values, size):
        yield [text or "" for text in part]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points (capped to the basic plane) and the offset of each text, plus the end."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1, out=offsets[1:])
    return np.minimum(points, 0xFFFF), offsets


def runs(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of equal values."""
    cuts = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    return np.concatenate(([0], cuts)), np.concatenate((cuts, [len(kinds)]))


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; the last ones made are kept."""
    held = _powers.get(int(base))
    if held is None or len(held) < n:
        held = np.full(max(n, PART), base, np.uint64)
        held[0] = 1
        held = np.cumprod(held, dtype=np.uint64)
        if len(held) <= 1 << 22:
            _powers[int(base)] = held
    return held[:n]


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each [start, end), the same wherever the run lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(values) + 1)[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))
