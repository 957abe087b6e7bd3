"""Canonical length-limited Huffman codes for token ids, written and read many ids at a time.

Code lengths come from package-merge, so no code of at most ``limit`` bits is
shorter on average. Codes are canonical: the lengths alone define them, and a
table of ``2 ** limit`` entries turns the next bits into an id. A block keeps the
bit offset of every ``STRIDE``-th id, from which its stretches are decoded side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ids between two bit-offset checkpoints.
STRIDE = 256
#: The longest code; a window of 32 bits holds any code at any bit of a byte.
LONGEST = 25


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """The best code length of each id, at most ``limit`` bits; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    row, single = weights, [np.ones(len(weights), bool)]
    for _ in range(limit - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(1)
        row = np.concatenate((weights, pairs))
        place = np.argsort(row, kind="stable")
        row = row[place]
        single.append(place < len(weights))
    take, depth = 2 * len(weights) - 2, np.zeros(len(weights), np.uint8)
    for row_single in reversed(single):
        own = int(row_single[:take].sum())  # single ids come in the order of their weights
        depth[:own] += 1
        take = 2 * (take - own)
    lengths[order] = depth
    return lengths


@dataclass
class Codes:
    """Codes of all ids, from their lengths."""

    lengths: np.ndarray

    def __post_init__(self):
        used = np.flatnonzero(self.lengths)
        self.limit = int(self.lengths.max(initial=1))
        order = used[np.argsort(self.lengths[used], kind="stable")]
        spans = 1 << (self.limit - self.lengths[order].astype(np.int64))
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = ((np.cumsum(spans) - spans) // spans).astype(np.uint64)
        self.ids = np.zeros(1 << self.limit, np.uint32)
        self.ids[:spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, and the bit offset of every ``STRIDE``-th."""
        if not len(ids):
            return b"", np.empty(0, np.uint64)
        size = self.lengths[ids].astype(np.int64)
        end = np.cumsum(size)
        start = end - size
        words = np.zeros(int(end[-1] + 63) // 64, np.uint64)
        code, room = self.codes[ids], 64 - (start & 63) - size  # free bits after the code in its word
        inside = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(start >> 6, prepend=-1))  # every word holds the start of a code
        words[:len(first)] = np.bitwise_or.reduceat(inside, first)
        over = np.flatnonzero(room < 0)
        words[(start[over] >> 6) + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[:int(end[-1] + 7) // 8], start[::STRIDE].astype(np.uint64)

    def decode(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids; the stretches after all checkpoints advance together, one table look-up at a time."""
        padded = np.frombuffer(data + b"\0" * 8, np.uint8).astype(np.uint32)
        windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        at = checkpoints.astype(np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        last = len(data) * 8
        for step in range(min(STRIDE, count)):
            window = windows[at >> 3] << (at & 7).astype(np.uint32)
            out[step] = self.ids[window >> np.uint32(32 - self.limit)]
            at = np.minimum(at + self.lengths[out[step]], last)
        return out.T.ravel()[:count]
