"""Vectorised hashing of words and windows over UTF-8 text, shared by the operators on repeated text.

Everything here is a small NumPy helper for one text inside one task. Windows are
hashed with a polynomial modulo 2**64 whose symbols are scrambled 64-bit values, so
the hash of a window depends only on its symbols and can be computed for all
positions with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes between words: space, and tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Bytes up to which a word is hashed with the polynomial.
LONG_WORD = 64

_BLOCK = 1 << 20


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64), keyed by a seed."""
    x = values.astype(np.uint64, copy=True)
    x += np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = np.uint64(0xD6E8FEB86659FD93)
_SYMBOLS = mix(np.arange(256, dtype=np.uint64), 7)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash's base, modulo 2**64."""
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of a string column, without copying; null is empty.

    What earlier batches held goes back to the system first, as workers wait long for their next task.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        if not len(chunk):
            continue
        wide = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
        _, offsets, data = chunk.buffers()
        at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
        at = at[chunk.offset : chunk.offset + len(chunk) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        valid = chunk.is_valid().to_numpy(zero_copy_only=False)
        for i in range(len(chunk)):
            yield raw[at[i] : at[i + 1]] if valid[i] else raw[:0]


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a text."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; long texts are worked through in blocks of words.

    Long words of few letters can be built so that different ones have equal polynomials
    modulo 2**64. So words of more than ``LONG_WORD`` bytes are hashed with BLAKE2.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
        low, high = int(starts[first]), int(ends[last - 1])
        begins = starts[first:last] - low
        lengths = ends[first:last] - starts[first:last]
        # The distance of every byte from the start of its word picks its power.
        gaps = np.diff(np.append(begins, high - low))
        offset = np.arange(high - low) - np.repeat(begins, gaps)
        terms = _SYMBOLS[text[low:high]] * powers(int(gaps.max()))[offset]
        terms[offset >= np.repeat(lengths, gaps)] = 0
        out[first:last] = np.add.reduceat(terms, begins)
        first = last
    out = mix(out)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        digest = blake2b(text[starts[i] : ends[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every window of `length` consecutive symbols, by doubling."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    scale = powers(length + 1)
    total, done, power, size = None, 0, symbols, 1
    while True:
        if length & size:
            part = power[done : done + n]
            total = part.copy() if total is None else total + part * scale[done]
            done += size
        if done == length:
            return mix(total)
        power = power[:-size] + power[size:] * scale[size]
        size *= 2


def byte_symbols(text: np.ndarray) -> np.ndarray:
    """One scrambled 64-bit value for each byte."""
    return _SYMBOLS[text]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every window of `width` consecutive values, by doubling."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of `total` positions lie in a window of `length` beginning at one of `starts`."""
    change = np.zeros(total + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0
