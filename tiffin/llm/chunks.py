"""Token ids of whole texts from the ids of their distinct chunks.

A tokenizer's rules allow cuts at places that no token crosses. The texts of a
slice are cut there all at once, each distinct chunk is tokenized once per
worker, and every text's ids are gathered from those. The result equals
tokenizing the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct chunks a worker remembers before it starts afresh.
REMEMBERED = 400_000


class ChunkTokens:
    """Ids of chunks, remembered across the batches of a worker."""

    def __init__(self, tokenize: Callable[[list[str]], list[list[int]]]):
        self._tokenize = tokenize
        self._clear()

    def _clear(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def of_texts(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts and each text's bounds in them.

        ``cuts`` marks the bytes before which a chunk may start; each text
        starts one anyway.
        """
        cuts = cuts.copy()
        cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cuts)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts, len(data)).astype(np.int32)
        chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        if len(self._known) > REMEMBERED:
            self._clear()
        place = pc.index_in(chunks.dictionary, self._known)
        if place.null_count:
            new = chunks.dictionary.filter(place.is_null())
            ids = self._tokenize(new.to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(sizes)))
            self._ids = np.concatenate((self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))))
            self._known = pa.concat_arrays([self._known, new])
            place = pc.index_in(chunks.dictionary, self._known)
        place = place.to_numpy()[chunks.indices.to_numpy()]
        first = self._ends[place]
        size = self._ends[place + 1] - first
        after = np.cumsum(size)
        index = np.repeat((first - after + size).astype(np.int32), size)
        index += np.arange(after[-1], dtype=np.int32)
        bounds = np.concatenate(([0], after))[np.searchsorted(starts, offsets)]
        return self._ids[index], bounds
