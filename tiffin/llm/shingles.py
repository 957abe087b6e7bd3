"""Word shingles of whole texts and their MinHash minima, vectorised over a slice of texts.

A word is a run of characters other than space, tab and the line breaks
``\\n \\v \\f \\r``, with A to Z lower-cased. A text's shingles are its windows of
``size`` words; a text with fewer words has one shingle, all of them, and a
text without words has none.
"""

from __future__ import annotations

import numpy as np

from tiffin.llm.textbatch import SubstringHash, constants, mix

WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.zeros(256, bool)
_BETWEEN[[32, *range(9, 14)]] = True
_HASH = SubstringHash(41)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles, text by text, and each text's bounds in them."""
    inside = ~_BETWEEN[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[offsets] = True
    at = np.flatnonzero(edges)
    if len(at) < 2:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    words = inside[at[:-1]]
    starts, ends = at[:-1][words], at[1:][words]
    codes = _HASH.of(_HASH.sums(_LOWER[data]), starts, ends)
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    out = codes.copy()
    full = max(0, len(codes) - size + 1)
    for j in range(1, size):
        out[:full] = out[:full] * _STEP + codes[j:j + full]
    short = np.flatnonzero((count > 0) & (count < size))
    first = bounds[:-1][short]
    whole = codes[first]
    for j in range(1, size - 1):
        more = count[short] > j
        whole[more] = whole[more] * _STEP + codes[first[more] + j]
    out[first] = whole + mix(count[short].astype(np.uint64))
    last = np.repeat(bounds[1:], count)
    keep = np.arange(len(codes)) + size <= last
    keep[first] = True
    shingles = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    return mix(out[keep]), np.concatenate(([0], np.cumsum(shingles)))


def minima(hashes: np.ndarray, bounds: np.ndarray, permutations: int, seed: int = 3) -> np.ndarray:
    """Per text and permutation the smallest permuted shingle hash, as 32 bits; all ones for no shingles.

    Each permutation is multiply-add-shift hashing, a universal family.
    """
    factors, addends = constants(permutations, seed) | np.uint64(1), constants(permutations, seed + 99)
    out = np.full((permutations, len(bounds) - 1), 0xFFFFFFFF, np.uint32)
    filled = bounds[1:] > bounds[:-1]
    starts = bounds[:-1][filled]
    if len(starts):
        moved = np.empty_like(hashes)
        for k in range(permutations):
            np.multiply(hashes, factors[k], out=moved)
            moved += addends[k]
            out[k, filled] = np.minimum.reduceat(moved, starts) >> np.uint64(32)
    return out.T.copy()
