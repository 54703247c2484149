"""Prefix polynomial hashes of code point sequences.

With ``prefix[i]`` the hash of the first i code points, the hash of any span
follows from two of its entries, so spans are compared without reading them.
"""

from __future__ import annotations

import numpy as np

PRIME = np.uint64((1 << 31) - 1)
BASES = (911_382_323, 972_663_749)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo the prime for i below ``n``."""
    known = _powers.get(base)
    if known is None:
        known = np.array([1, base % int(PRIME)], np.uint64)
    while len(known) < n:
        step = np.uint64(int(known[-1]) * base % int(PRIME))
        known = np.r_[known, known * step % PRIME]
    _powers[base] = known
    return known[:n]


def codes(text: str) -> np.ndarray:
    """Code points, counted from 1 so that none vanishes in a sum."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


def prefix(points: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Hashes of all prefixes, from the empty one to the whole."""
    return np.r_[np.uint64(0), np.cumsum(points * powers(base, len(points)) % PRIME)] % PRIME


def span(prefixes: np.ndarray, start, stop, base: int = BASES[0]):
    """Hashes of spans, the same for equal texts wherever they stand."""
    start, stop = np.asarray(start), np.asarray(stop)
    own = (prefixes[stop] + PRIME - prefixes[start]) % PRIME
    return own * powers(pow(base, -1, int(PRIME)), len(prefixes))[start] % PRIME


def common_extension(a: list[np.ndarray], b: list[np.ndarray], i: int = 0, j: int = 0) -> int:
    """Length of the longest common text from place i of one and j of the other,
    by binary search; ``a`` and ``b`` hold the prefix hashes for each base."""
    low, high = 0, min(len(a[0]) - 1 - i, len(b[0]) - 1 - j)
    while low < high:
        middle = (low + high + 1) // 2
        if all(span(x, i, i + middle, base) == span(y, j, j + middle, base)
               for x, y, base in zip(a, b, BASES)):
            low = middle
        else:
            high = middle - 1
    return low
