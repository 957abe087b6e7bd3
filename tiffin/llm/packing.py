"""Texts as token sequences of a fixed length with almost no padding.

Every text is tokenized and closed with an end id. Whole stretches of
``max_tokens`` become sequences of their own; the remainders are packed by
vector bin packing. A sequence has three limits: tokens, segments and
loss-bearing tokens (those after a text's prompt). The next piece is the one
with the largest dot product between what it needs and what the sequence has
left, both as shares of the limits. When nothing fits whole, the best piece is cut.
Each task packs its own rows, so nothing is shuffled and no group is gathered.
What remains at a task's end closes in sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.chunks import ChunkTokens
from tiffin.llm.frames import local_file
from tiffin.llm.textbatch import text_slices

MAX_TOKENS, MAX_SEGMENTS = 4096, 256
END_ID = 2
#: Remainders that wait for a place at one time.
WAITING = 1024
SLICE = 4 << 20


# Byte-level vocabularies spell a byte that is no visible Latin-1 character as the next free one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_FREE = (chr(n) for n in range(256, 512))
_BYTE_SIGNS = [chr(b) if b in _VISIBLE else next(_FREE) for b in range(256)]


class WordTokens:
    """Ids by a `tokenizers` file that lower-cases, drops white space and splits words from signs."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        kind = np.zeros(256, np.uint8)
        kind[[32, 10]] = 1
        kind[[44, 46]] = 2
        kind[[*range(65, 91), *range(97, 123)]] = 3
        # A token never crosses into white space, nor between a letter and a comma or full stop.
        self.cut = np.zeros((256, 256), bool)
        self.cut[:, kind == 1] = True
        self.cut[np.ix_(kind == 2, kind == 3)] = self.cut[np.ix_(kind == 3, kind == 2)] = True
        self.chunks = ChunkTokens(self.tokenized)

    def tokenized(self, chunks: list[str]) -> list[list[int]]:
        """Words of letters alone go straight to the merge model; all others through the whole tokenizer."""
        out: list[list[int]] = [[]] * len(chunks)
        rest = []
        for i, chunk in enumerate(chunks):
            word = chunk.strip(" \n").lower()
            if word.isascii() and word.isalpha():
                out[i] = [t.id for t in self.model.tokenize(word)]
            elif word.isalpha() and "\u03a3" not in chunk and is_normalized("NFC", chunk):
                out[i] = [t.id for t in self.model.tokenize("".join(map(_BYTE_SIGNS.__getitem__, word.encode())))]
            else:
                rest.append(i)
        found = self.tokenizer.encode_batch_fast([chunks[i] for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, found):
            out[i] = encoding.ids
        return out

    def of_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.zeros(len(data), bool)
        cuts[1:] = self.cut[data[:-1], data[1:]]
        return self.chunks.of_texts(data, offsets, cuts)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


@dataclass
class Limits:
    tokens: int = MAX_TOKENS
    segments: int = MAX_SEGMENTS
    loss: int = MAX_TOKENS


class Packer:
    """Places pieces (row, start, length) of one task's texts in sequences."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.scale = 1 / np.array([limits.tokens, limits.segments, limits.loss], float)
        self.rows: list[int] = []
        self.starts: list[int] = []
        self.needs = np.zeros((0, 3), np.int64)  # tokens, segments, loss-bearing tokens
        self.placed: list[tuple[int, int, int, int, int]] = []  # row, start, length, sequence, offset

    def add(self, row: int, length: int, prompt: int) -> None:
        """Take a text of ``length`` tokens whose first ``prompt`` tokens bear no loss."""
        start, size = 0, min(self.limits.tokens, self.limits.loss)
        while length - start >= self.limits.tokens:
            self.placed.append((row, start, size, self.sequence, 0))
            self.sequence += 1
            start += size
        if length > start:
            self.rows.append(row)
            self.starts.append(start)
            self.needs = np.vstack((self.needs, [length - start, 1, length - max(start, prompt) if length > prompt else 0]))

    def _take(self, i: int, length: int, offset: int) -> None:
        """Place the first ``length`` tokens of waiting piece ``i``; the rest stays."""
        self.placed.append((self.rows[i], self.starts[i], length, self.sequence, offset))
        bare = self.needs[i, 0] - self.needs[i, 2]
        self.starts[i] += length
        self.needs[i, 0] -= length
        self.needs[i, 2] -= max(0, length - bare)
        if not self.needs[i, 0]:
            self.needs[i] = 0

    def _fill(self, tokens: int) -> None:
        """One sequence of up to ``tokens`` tokens from the waiting pieces.

        Where another limit closes it early, it is cut back to a power of two, which needs no padding.
        """
        left = np.array([tokens, self.limits.segments, self.limits.loss])
        chosen: list[tuple[int, int]] = []
        waiting = self.needs[:, 0] > 0
        while left[0] and left[1] and waiting.any():
            value = self.needs * self.scale @ (left * self.scale)
            fits = waiting & (self.needs <= left).all(1)
            i = int(np.argmax(np.where(fits if fits.any() else waiting, value, -1)))
            bare = int(self.needs[i, 0] - self.needs[i, 2])
            length = int(min(self.needs[i, 0], left[0], bare + left[2]))
            if not length:
                break
            chosen.append((i, length))
            waiting[i] = False
            left -= [length, 1, max(0, length - bare)]
        filled = tokens - int(left[0])
        size = tokens if filled == tokens else 1 << (filled.bit_length() - 1)
        offset = 0
        for i, length in chosen:
            if offset < size:
                self._take(i, min(length, size - offset), offset)
                offset += length
        self.sequence += 1

    def fill(self, last: bool) -> None:
        """Pack waiting pieces into full sequences; with ``last`` none stays behind."""
        if not last and self.needs[:, 0].sum() < self.limits.tokens:
            return
        while self.needs[:, 0].sum() >= self.limits.tokens:
            self._fill(self.limits.tokens)
        while last and (rest := int(self.needs[:, 0].sum())):
            self._fill(1 << (rest.bit_length() - 1))
        waiting = np.flatnonzero(self.needs[:, 0])
        self.rows = [self.rows[i] for i in waiting]
        self.starts = [self.starts[i] for i in waiting]
        self.needs = self.needs[waiting]


def _pack(tokenizer: Callable[[], str], limits: Limits, end_id: int
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer())
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        kept: dict[int, tuple[pa.RecordBatch, int, np.ndarray]] = {}
        row = 0

        def placed() -> pa.RecordBatch:
            pieces, packer.placed = packer.placed, []
            found = [kept[r] for r, *_ in pieces]
            waiting = set(packer.rows)
            for r in {r for r, *_ in pieces} - waiting:
                del kept[r]
            own = pa.Table.from_batches([b.slice(i, 1) for b, i, _ in found]).combine_chunks()
            columns = list(zip(*pieces))
            return pa.RecordBatch.from_arrays(
                [*(c.chunk(0) for c in own.columns), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.array([ids[s:s + n].tobytes() for (_, _, ids), (_, s, n, _, _) in zip(found, pieces)], pa.binary()),
                 pa.array([len(ids) for _, _, ids in found], pa.int64()), pa.array(columns[3], pa.int64()),
                 pa.array(columns[4], pa.int64())],
                [*own.schema.names, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for rows, offsets, data in text_slices(batch, "_text", SLICE):
                ids, bounds = words.of_slice(data, offsets)
                prompts = [words.of_slice(d, o) for _, o, d in text_slices(rows, "_prompt", 1 << 62)][0][1]
                rest = rows.select([n for n in rows.schema.names if n not in ("_text", "_prompt")])
                for i in range(rows.num_rows):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], end_id).astype("<u4")
                    kept[row] = rest, i, own
                    packer.add(row, len(own), int(prompts[i + 1] - prompts[i]))
                    row += 1
                    if len(packer.rows) >= WAITING:
                        packer.fill(last=False)
                        if packer.placed:
                            yield placed()
        packer.fill(last=True)
        if packer.placed:
            yield placed()
    return run


def pack(docs: DataFrame, tokenizer_path: str, text_column: str = "text", prompt_column: str | None = None,
         keep: tuple[str, ...] = ("doc_id",), limits: Limits = Limits(), end_id: int = END_ID) -> DataFrame:
    """Pieces of token sequences, each id of every text in exactly one.

    Returns the ``keep`` columns, ``start`` and ``length`` of the piece in its
    text, its ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (the text's
    ids with the end id), ``sequence_id`` and ``offset`` there. The text may
    begin with the tokens of ``prompt_column``, which bear no loss. A null text
    counts as empty and is one end id; repeated rows are packed like any others;
    an empty table gives no pieces.
    """
    prompt = F.col(f"`{prompt_column}`") if prompt_column else F.lit(None).cast("string")
    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text_column}`").alias("_text"), prompt.alias("_prompt"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-2]]
    added = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return source.mapInArrow(_pack(local_file(docs.sparkSession, tokenizer_path), limits, end_id),
                             ", ".join([*fields, added]))


def packed_documents(spark, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
