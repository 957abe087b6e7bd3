"""Token ids of all documents in compressed binary files, in the order of their documents.

The ids of the whole corpus are counted first, and give one code table of
canonical length-limited Huffman codes. Documents are then sorted across files
by id, and each task writes one file:

    head     "TOKENS1\\n", the number of ids as unsigned 32-bit, the code length of each in a byte
    blocks   whole documents, about ``BLOCK`` ids, each readable on its own:
             documents, ids, checkpoints and bytes of code as unsigned 64-bit; then per document
             whether it has an id (a byte), its id (64-bit) and its number of ids (64-bit);
             then the bit offsets (64-bit) and the code

All numbers are little-endian. A file's name is unique to the attempt that wrote
it and only the index of finished tasks is kept, so a lost task leaves nothing twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.byte_pieces import byte_pieces
from tiffin.llm.frames import local_file, staged
from tiffin.llm.textbatch import text_slices
from tiffin.llm.token_codes import LONGEST, STRIDE, Codes, code_lengths
from tiffin.session import fresh_run_dir

BLOCK = 1 << 20
SLICE = 4 << 20
MAGIC = b"TOKENS1\n"
INDEX = "part int, file string, position bigint, size bigint, before bigint, n_ids bigint"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a URI in Hadoop's spelling."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def id_type(tokenizer_path: str) -> str:
    """The narrowest little-endian type that holds all ids of a vocabulary."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


def _encode(tokenizer: Callable[[], str], end_id: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = byte_pieces(tokenizer())
        for batch in batches:
            for rows, offsets, data in text_slices(batch, "text", SLICE):
                ids, bounds = pieces.of_slice(data, offsets)
                own = [np.append(ids[a:b], end_id).astype(kind).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(own, pa.binary())], ["id", "ids"])
    return run


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) of every text, closed with ``end_id``; a null text has that id alone. See :func:`id_type` for ``ids``."""
    source = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return source.mapInArrow(_encode(local_file(docs.sparkSession, tokenizer_path), end_id, id_type(tokenizer_path)), "id bigint, ids binary")


def _count(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])
    return run


def corpus_codes(tokens: DataFrame, kind: str, limit: int | None = None) -> np.ndarray:
    """Code lengths from the counts of all ids. The driver gets one number for each id of the vocabulary."""
    counts = tokens.select("ids").mapInArrow(_count(kind), "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    every = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.int64)
    every[counts["token"]] = counts["n"]
    return code_lengths(every, limit or min(LONGEST, max(16, len(counts).bit_length())))


def _block(codes: Codes, docs: list[tuple[int | None, np.ndarray]]) -> tuple[bytes, int]:
    """One block and its number of ids."""
    ids = np.concatenate([own for _, own in docs])
    code, checkpoints = codes.encode(ids)
    head = np.array([len(docs), len(ids), len(checkpoints), len(code)], "<u8")
    known = np.array([doc is not None for doc, _ in docs], np.uint8)
    names = np.array([doc or 0 for doc, _ in docs], "<i8")
    sizes = np.array([len(own) for _, own in docs], "<u8")
    return b"".join(a.tobytes() for a in (head, known, names, sizes, checkpoints.astype("<u8"))) + code, len(ids)


def read_block(codes: Codes, block: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, ids) of each document of a block."""
    n_docs, n_ids, n_checkpoints, n_code = np.frombuffer(block, "<u8", 4).tolist()
    at = 32 + n_docs
    known = np.frombuffer(block, np.uint8, n_docs, 32)
    names, sizes = np.frombuffer(block, "<i8", n_docs, at), np.frombuffer(block, "<u8", n_docs, at + 8 * n_docs)
    at += 16 * n_docs
    checkpoints = np.frombuffer(block, "<u8", n_checkpoints, at)
    at += 8 * n_checkpoints
    ids = codes.decode(block[at:at + n_code], checkpoints, n_ids)
    ends = np.cumsum(sizes.astype(np.int64))
    for doc, has_id, size, end in zip(names.tolist(), known.tolist(), sizes.tolist(), ends.tolist()):
        yield doc if has_id else None, ids[end - size:end]


def _write(folder: str, lengths: bytes, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(np.frombuffer(lengths, np.uint8))
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
        store, place = _located(path)
        file, index, before = None, [], 0
        waiting: list[tuple[int | None, np.ndarray]] = []
        size = 0

        def close_block() -> None:
            nonlocal file, before, size
            if file is None:
                store.create_dir(place.rsplit("/", 1)[0], recursive=True)
                file = store.open_output_stream(place, compression=None)
                file.write(MAGIC + np.array([len(lengths)], "<u4").tobytes() + lengths)
            block, n_ids = _block(codes, waiting)
            index.append((part, path, file.tell(), len(block), before, n_ids))
            file.write(block)
            before += n_ids
            size = 0
            waiting.clear()

        for batch in batches:
            for doc, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                waiting.append((doc, np.frombuffer(ids, kind)))
                size += len(waiting[-1][1])
                if size >= BLOCK:
                    close_block()
        if waiting:
            close_block()
        if file:
            file.close()
            types = (pa.int32(), pa.string(), *(pa.int64(),) * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)],
                                             ["part", "file", "position", "size", "before", "n_ids"])
    return run


def write_tokens(tokens: DataFrame, kind: str, folder: str | None = None, limit: int | None = None) -> DataFrame:
    """Write (id, ids) in ascending order of id and return the stored index, a row per block.

    ``kind`` is the type of the numbers in ``ids``, such as ``<u4``.
    The index has file, position and size of the block, its number of ids, and
    ``start``, the number of ids of all documents before it. Documents without
    an id come first; of rows that share one the order is open. An empty table
    writes no file. ``folder`` must be reachable by every executor.
    """
    folder = folder or fresh_run_dir(tokens.sparkSession, "token-files")
    lengths = corpus_codes(tokens, kind, limit).tobytes()
    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id")
    blocks = staged(ordered.mapInArrow(_write(folder, lengths, kind), INDEX), "token-index")
    # One row per file: the running total is over a bounded number of rows.
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("all"))
    earlier = F.coalesce(F.sum("all").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(totals.select("part", earlier.alias("earlier")), "part").select(
        "file", "position", "size", "n_ids", (F.col("earlier") + F.col("before")).alias("start"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, Codes] = {}
    for batch in batches:
        for path, position, size, start in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "size", "start"))):
            store, place = _located(path)
            with store.open_input_file(place) as file:
                if file.read_at(len(MAGIC), 0) != MAGIC:
                    raise ValueError(f"{path} holds no tokens")
                lengths = file.read_at(int(np.frombuffer(file.read_at(4, len(MAGIC)), "<u4")[0]), len(MAGIC) + 4)
                block = file.read_at(size, position)
            if lengths not in known:
                known = {lengths: Codes(np.frombuffer(lengths, np.uint8))}
            docs, ids = zip(*read_block(known[lengths], block))
            sizes = np.array([len(own) for own in ids])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array([own.astype("<u4").tobytes() for own in ids], pa.binary())], ["id", "start", "n_tokens", "ids"])


def read_tokens(index: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids) of every document in the blocks that ``index`` names.

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` the ids of all documents before.
    """
    return index.repartition("file", "position").mapInArrow(_read, "id bigint, start bigint, n_tokens bigint, ids binary")


def stored_tokens(spark, folder: str, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Tokenize all documents, write them as token files, and report what the files hold."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = staged(tokenized(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path, end_id), "token-ids")
    return read_tokens(write_tokens(tokens, id_type(tokenizer_path))).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
