"""Word shingles of texts as 64-bit hashes, and sketches of sets of them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from reelrank.llm import text_bytes

_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FOLDED = np.where((np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z")), np.arange(256) + 32, np.arange(256))
_RANDOM = np.random.default_rng(20)
_BYTE_VALUE = _RANDOM.integers(0, 1 << 63, 256, np.uint64)[_FOLDED]
#: Odd, so that it has an inverse among the 64-bit integers.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Words hashed at a time.
_BLOCK_WORDS = 200_000
#: Members of sets hashed at a time, few enough for a processor's cache.
_BLOCK_MEMBERS = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A to Z taken as lower case, and where each text's words begin (with the end last)."""
    data, begin = text_bytes.flat(texts)
    visible = ~_IS_SPACE[data]
    goes_on = np.concatenate([[False], visible])
    goes_on[begin] = False
    starts = np.flatnonzero(visible & ~goes_on[:-1])
    ends_here = np.concatenate([~visible, [True]])
    ends_here[begin] = True
    ends = np.flatnonzero(ends_here)
    ends = ends[np.searchsorted(ends, starts, side="right")]
    hashes = []
    for k in range(0, len(starts), _BLOCK_WORDS):
        first, last = starts[k : k + _BLOCK_WORDS], ends[k : k + _BLOCK_WORDS]
        block = _BYTE_VALUE[data[first[0] : last[-1]]]
        # A word's hash is a polynomial in its bytes: a difference of two sums, moved to the power 0.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block * _powers(_BASE, len(block)), dtype=np.uint64)])
        to_zero = _powers(_INVERSE, len(block))[first - first[0]]
        hashes.append(mix((sums[last - first[0]] - sums[first - first[0]]) * to_zero))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.searchsorted(starts, begin)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct shingles of ``words`` words in each text, sorted.

    A text with fewer words has one shingle, all its words; a text without
    words, or null, has none.
    """
    hashes, begin = word_hashes(texts)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        joined = joined * np.uint64(_BASE) + hashes[k : k + len(joined)]
    joined = mix(joined)
    sets = []
    for a, b in zip(begin.tolist(), begin[1:].tolist(), strict=False):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _windows(values: np.ndarray, n: int) -> np.ndarray:
    """The polynomial of every ``n`` values in a row, put together from those of half as many."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    if n == 1:
        return values
    half = _windows(values, n // 2)
    joined = half[: len(half) - n // 2] * np.uint64(pow(_BASE, n // 2, 1 << 64)) + half[n // 2 :]
    return joined[:-1] * np.uint64(_BASE) + values[n - 1 :] if n % 2 else joined


def character_shingles(texts: list[str], characters: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``characters`` characters of all texts in a row, and where each text's begin (with the end last).

    Capitals count as small letters.  The texts hold no line feed.  One that
    is shorter than a shingle has none.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(codes == 10)
    joined = _windows(codes.astype(np.uint64), characters)
    # A shingle belongs to a text if no end lies inside it.
    inside = np.ones(len(codes), bool)
    for k in range(characters):
        inside[np.maximum(ends - k, 0)] = False
    inside = inside[: len(joined)]
    counts = np.maximum(np.diff(ends, prepend=-1) - characters, 0)
    return mix(joined[inside]), np.concatenate([[0], np.cumsum(counts)])


class Sketcher:
    """Bucket keys such that two similar sets almost surely have one in common.

    A key stands for the smallest members of a set in ``ROWS`` random orders.
    Two sets of Jaccard similarity s have all of them in common with the
    probability s ** ROWS; there are so many keys that a pair at the threshold
    misses every bucket with the probability ``miss`` at most.
    """

    ROWS = 5

    def __init__(self, similarity: float, miss: float = 1e-9):
        self.bands = math.ceil(math.log(miss) / math.log(1 - similarity**self.ROWS))
        orders = np.random.default_rng(21)
        self._factors = orders.integers(0, 1 << 31, self.bands * self.ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
        self._shifts = orders.integers(0, 1 << 32, self.bands * self.ROWS, np.uint32)

    def keys(self, members: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """A row of keys for each set.

        ``members`` has all sets in a row, repeated members allowed, and
        ``begin`` says where each begins.  No set may be empty.
        """
        keys = np.zeros((len(begin), self.bands), np.uint64)
        if not len(begin):
            return keys.view(np.int64)
        members = (members >> np.uint64(32)).astype(np.uint32)
        smallest = np.empty((len(self._factors), len(begin)), np.uint32)
        first = 0
        while first < len(begin):
            after = max(first + 1, int(np.searchsorted(begin, begin[first] + _BLOCK_MEMBERS)))
            block = members[begin[first] : begin[after] if after < len(begin) else None]
            starts, hashed = begin[first:after] - begin[first], np.empty_like(block)
            for k, (factor, shift) in enumerate(zip(self._factors, self._shifts, strict=True)):
                np.multiply(block, factor, out=hashed)
                np.add(hashed, shift, out=hashed)
                np.minimum.reduceat(hashed, starts, out=smallest[k, first:after])
            first = after
        for k, least in enumerate(smallest):
            band = k // self.ROWS
            keys[:, band] = mix(keys[:, band] * np.uint64(_BASE) + least + np.uint64(k))
        return keys.view(np.int64)
