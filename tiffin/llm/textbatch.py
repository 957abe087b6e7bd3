"""Texts of an Arrow batch as one byte buffer, and vectorised hashes of its substrings.

Python workers receive batches of whole texts. The helpers here cut a batch
into slices of bounded size without copying, so that working memory follows
the longest single text rather than the batch, and hash any number of
substrings of a slice at once from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, offsets, bytes) for runs of whole rows of at most ``max_bytes`` of text.

    ``offsets`` has one entry more than there are rows and starts at 0. A null
    text counts as empty; a text longer than ``max_bytes`` gets its own slice.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = pc.fill_null(texts, pa.scalar(b"", pa.binary()).cast(texts.type))
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    if len(texts) == 0:
        return
    kind = np.dtype(np.int64 if wide else np.int32)
    offsets = np.frombuffer(ends, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        yield batch.slice(low, high - low), offsets[low:high + 1] - offsets[low], everything[offsets[low]:offsets[high]]
        low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit values, the same on every machine."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


class SubstringHash:
    """64-bit hashes of many substrings of one sequence, each in constant time.

    Items are mapped to random 64-bit codes and summed with powers of an odd
    base, so a substring's hash is a difference of two running sums shifted
    back to position 0 with the base's inverse modulo 2**64.
    """

    def __init__(self, seed: int):
        self.codes = constants(256, seed)
        self.base = int(constants(1, seed + 1)[0]) | 5
        self.inverse = pow(self.base, -1, 1 << 64)
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            factors = np.full(size, self.base, np.uint64)
            factors[0] = 1
            self._powers = np.cumprod(factors, dtype=np.uint64)
            factors[1:] = self.inverse
            self._inverses = np.cumprod(factors, dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums of a byte sequence, to pass to :meth:`of`."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self._powers[:len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end)."""
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])

    def of_every(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by start."""
        count = max(0, len(sums) - length)
        return mix((sums[length:] - sums[:count]) * self._inverses[:count])
