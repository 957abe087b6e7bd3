"""SentencePiece encoding and decoding for merge-type vocabularies.

A text starts as single characters. An agenda holds the adjacent pairs whose
union is in the vocabulary, ordered by the union's score and then from left to
right; the best pair merges, its new neighbours join the agenda, and entries
whose symbols have changed since are skipped. Characters without a piece become
bytes. Merges never cross two characters that no piece holds side by side, so
texts are cut there and each distinct chunk goes through the agenda once. The
sentencepiece library checks every distinct chunk in the same Arrow batch, and
decodes the ids.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.chunks import ChunkTokens
from tiffin.llm.frames import local_file
from tiffin.llm.textbatch import text_slices

SPACE = "▁"
SLICE = 4 << 20


class MergePieces:
    """Encoder for one model file of the merge (BPE) type with bytes as fallback and no text normalisation."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=model_path)
        ordinary = [i for i in range(sp.get_piece_size())
                    if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        pieces = {sp.id_to_piece(i): i for i in ordinary}
        self.ids = pieces
        self.scores = {piece: sp.get_score(i) for piece, i in pieces.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        # Pairs of ASCII characters that some piece holds side by side; all other pairs of them can be cut.
        self.cut = np.zeros((256, 256), bool)
        self.cut[:128, :128] = True
        self.cut[128:, 32] = self.cut[128:, 10] = True
        self.cut[SPACE.encode()[-1], 32] = False  # a literal space mark merges with spaces after it
        for piece in pieces:
            text = piece.replace(SPACE, " ").encode()
            for a, b in zip(text, text[1:]):
                self.cut[a, b] = False
        self.chunks = ChunkTokens(self.checked)

    def merged(self, text: str) -> list[int]:
        """Ids of a chunk in which spaces are already marked."""
        symbols, scores = list(text), self.scores
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                union = symbols[left] + symbols[right]
                if (score := scores.get(union)) is not None:
                    heapq.heappush(agenda, (-score, left, right, union))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, union = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != union:
                continue
            symbols[left], symbols[right] = union, ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        out: list[int] = []
        for symbol in filter(None, symbols):
            found = self.ids.get(symbol)
            out += [found] if found is not None else [self.bytes[b] for b in symbol.encode()]
        return out

    def checked(self, chunks: list[str]) -> list[list[int]]:
        """Ids of chunks, after comparing them with the library's.

        The library puts a space before every text. A line break, which never
        merges, keeps it away from the chunk.
        """
        ids = [self.merged(chunk.replace(" ", SPACE)) for chunk in chunks]
        lead = self.library.encode("\n")
        theirs = self.library.encode(["\n" + chunk for chunk in chunks], num_threads=1)
        for chunk, own, other in zip(chunks, ids, theirs):
            if lead + own != other:
                raise ValueError(f"sentencepiece encodes {chunk!r} as {other[len(lead):]}, not {own}")
        return ids

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Ids of each text of a slice with begin and end ids."""
        # Every text gets a leading space, as the library gives it.
        filled = np.diff(offsets) > 0
        at = offsets[:-1][filled]
        data = np.insert(data, at, 32)
        offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
        cuts = np.zeros(len(data), bool)
        cuts[1:] = self.cut[data[:-1], data[1:]]
        ids, bounds = self.chunks.of_texts(data, offsets, cuts)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.concatenate(([self.begin], ids[a:b], [self.end])).astype("<u4")


@lru_cache(maxsize=2)
def encoder(model_path: str) -> MergePieces:
    return MergePieces(model_path)


def _encode(model: Callable[[], str], decode: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model())
        for batch in batches:
            for rows, offsets, data in text_slices(batch, "_text", SLICE):
                ids = list(pieces.encode_slice(data, offsets))
                texts = [pieces.library.decode(own.tolist()) for own in ids] if decode else [None] * len(ids)
                rest = rows.select([n for n in rows.schema.names if n != "_text"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array([own.tobytes() for own in ids], pa.binary()), pa.array(texts, pa.string())],
                    [*rest.schema.names, "ids", "decoded"])
    return run


def encode(docs: DataFrame, model_path: str, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",),
           decode: bool = False) -> DataFrame:
    """The ``keep`` columns, ``ids`` and ``decoded`` of every text.

    ``ids`` holds little-endian unsigned 32-bit integers with begin and end ids,
    exactly those of the sentencepiece library. ``decoded`` is the library's text
    for them, or null unless ``decode`` is set. A null text counts as empty and
    gives the begin and end ids alone; repeated rows repeat; an empty table
    gives an empty result.
    """
    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text_column}`").alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(_encode(local_file(docs.sparkSession, model_path), decode),
                             ", ".join([*fields, "ids binary", "decoded string"]))


def encoded_digests(spark, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document's number of ids, and digests of the ids and of the text they decode to."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(spark.read.parquet(f"{folder}/documents.parquet"), model_path, decode=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
