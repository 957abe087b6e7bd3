"""Repeated passages: every byte covered by a window that also starts elsewhere.

The suffixes of all texts are ordered only through their first ``length``
bytes, by a most-significant-digit radix sort whose passes compare ever longer
digits and drop what has become unique:

1. Each window of ``length`` bytes is filed under an *anchor*, the substring of
   ``ANCHOR`` bytes with the smallest hash inside it. Equal windows hold their
   anchor at the same place, so only one suffix per anchor (about one in fifty
   positions) takes part. Neighbouring windows with one anchor form a run.
   Digit one is the anchor, digit two the whole stretch of text under the run:
   runs that agree in both are repeated as a whole.
2. Runs that share the anchor but not the stretch, as at the edges of a
   repeated passage, are cut into parts of ``PART`` windows, counted from the
   anchor. Digit one is the text common to all windows of a part, digit two the
   part's whole stretch.
3. What is still open is compared window by window.

After the last pass the equal groups are exactly the repeated windows. Groups
are only counted, never collected, so one passage in a third of all documents
costs no more than its rows. Digits are compared by 64-bit hashes, two
independent ones for each run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.frames import join_null_safe, staged
from tiffin.llm.textbatch import SubstringHash, mix, text_slices

ANCHOR = 64
PART = 8
SLICE = 256 << 10

_ANCHORS, _STRETCHES = SubstringHash(11), SubstringHash(23)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, in about log2(width) vector steps."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int
                ) -> tuple[np.ndarray, ...]:
    """(first window start, number of windows, distance to the anchor, anchor hash, stretch hash) of each run."""
    nothing = (np.empty(0, np.int64),) * 5
    if len(data) < length:
        return nothing
    hashes = _ANCHORS.of_every(_ANCHORS.sums(data), anchor)
    ordered = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (sliding_minimum(ordered, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    crossing = np.zeros(len(data) + 1, np.int32)  # windows that start in one text and end in the next
    filled = offsets[1:] > offsets[:-1]
    np.add.at(crossing, np.maximum(offsets[:-1], offsets[1:] - length + 1)[filled], 1)
    np.add.at(crossing, offsets[1:][filled], -1)
    starts = np.flatnonzero(np.cumsum(crossing[:len(chosen)]) == 0)
    if not len(starts):
        return nothing
    anchors = chosen[starts]
    breaks = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1)) + 1
    first = starts[np.concatenate(([0], breaks))]
    last = starts[np.concatenate((breaks, [len(starts)])) - 1]
    at = chosen[first]
    stretch = _STRETCHES.of(_STRETCHES.sums(data), first, last + length)
    return first, last - first + 1, at - first, hashes[at], stretch ^ mix((at - first).astype(np.uint64))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _runs(length: int, anchor: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in text_slices(batch, "text", SLICE):
                first, count, shift, digit, stretch = window_runs(data, offsets, length, anchor)
                if len(first):
                    row = np.searchsorted(offsets, first, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [_signed(digit), _signed(stretch), rows.column("id").take(pa.array(row)),
                         rows.column("key").take(pa.array(row)), pa.array((first - offsets[row]).astype(np.int32)),
                         pa.array(count.astype(np.int32)), pa.array(shift.astype(np.int32))],
                        ["digit", "stretch", "id", "key", "first", "count", "shift"])
    return run


def _stretches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text under each open run of a document, as rows of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column("text")[i].as_buffer().to_pybytes()
                found = batch.column("runs")[i].values
                first, count, shift = (found.field(k).to_numpy() for k in range(3))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array([i] * len(first))),
                     batch.column("key").take(pa.array([i] * len(first))), pa.array(first), pa.array(count),
                     pa.array(shift), pa.array([data[a:a + n - 1 + length] for a, n in zip(first.tolist(), count.tolist())],
                                                pa.binary())],
                    ["id", "key", "run", "count", "shift", "bytes"])
    return run


def _parts(length: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parts of at most ``size`` windows, counted from the anchor, inside [low, high) of each stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in text_slices(batch, "bytes", SLICE):
                low, high, shift = (rows.column(c).to_numpy().astype(np.int64) for c in ("low", "high", "shift"))
                lowest = (low - shift) // size
                parts = (high - 1 - shift) // size - lowest + 1
                row = np.repeat(np.arange(len(parts)), parts)
                part = lowest[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                full = part * size + shift[row]
                first = np.maximum(low[row], full)
                count = np.minimum(high[row], full + size) - first
                start = offsets[row]
                common = _ANCHORS.of(_ANCHORS.sums(data), start + full + size - 1, start + full + length)
                whole = _STRETCHES.of(_STRETCHES.sums(data), start + first, start + first + count - 1 + length)
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [_signed(common ^ mix(part.astype(np.uint64))),
                     _signed(whole ^ mix(((first - full) * size + count).astype(np.uint64))),
                     rows.column("id").take(at), rows.column("key").take(at), rows.column("run").take(at),
                     pa.array((rows.column("run").to_numpy()[row] + first).astype(np.int32)),
                     pa.array(count.astype(np.int32))],
                    ["digit", "stretch", "id", "key", "run", "first", "count"])
    return run


def _pass(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """One radix pass: the runs repeated as a whole, and one run of each stretch left open.

    Runs whose digit is unique drop out. A run is decided when its stretch
    occurs twice. It stays open, as a witness for its stretch, when other
    stretches share its digit.
    """
    groups = (rows.groupBy("digit")
              .agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
              .where("n > 1").select("digit", (F.col("low") == F.col("high")).alias("alike")))
    tied = staged(rows.join(groups, "digit"), label)
    mixed = tied.where("not alike")
    place = F.struct("id", "key", "first")
    wholes = mixed.groupBy("digit", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("witness"))
    mixed = staged(mixed.join(wholes, ["digit", "stretch"])
                   .withColumn("open", place.eqNullSafe(F.col("witness"))).where("open or n > 1")
                   .drop("witness"), label)
    span = ["id", "key", "first", "count"]
    return tied.where("alike").select(span).unionByName(mixed.where("n > 1").select(span)), mixed.where("open")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per document of (id, key, text): ``spans``, the (first, count) runs of windows that occur elsewhere.

    Documents without any are left out. Windows of ``length`` bytes never
    cross documents, and equal windows inside one document count.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    place = f"id {id_type}, key bigint"
    docs = docs.select("id", "key", "text")
    anchor = min(ANCHOR, length)
    runs = docs.where(F.octet_length("text") >= length).mapInArrow(
        _runs(length, anchor), f"digit bigint, stretch bigint, {place}, first int, count int, shift int")
    whole, opened = _pass(runs, "repeats-runs")

    lists = opened.groupBy("id", "key").agg(F.collect_list(F.struct("first", "count", "shift")).alias("runs"))
    stretches = staged(join_null_safe(docs, lists, ["id", "key"]).mapInArrow(
        _stretches(length), f"{place}, run int, count int, shift int, bytes binary"), "repeats-stretches")
    parts = stretches.select("id", "key", "run", "shift", "bytes", F.lit(0).alias("low"), F.col("count").alias("high"))
    schema = f"digit bigint, stretch bigint, {place}, run int, first int, count int"
    partly, opened = _pass(parts.mapInArrow(_parts(length, PART), schema), "repeats-parts")

    opened = opened.select("id", "key", "run", (F.col("first") - F.col("run")).alias("low"),
                           (F.col("first") - F.col("run") + F.col("count")).alias("high")).distinct()
    windows = join_null_safe(opened, stretches.select("id", "key", "run", "shift", "bytes").dropDuplicates(["id", "key", "run"]),
                             ["id", "key", "run"]).mapInArrow(_parts(length, 1), schema)
    single, _ = _pass(windows, "repeats-windows")
    return (whole.unionByName(partly).unionByName(single).groupBy("id", "key")
            .agg(F.collect_list(F.struct("first", "count")).alias("spans")))


def merged(first: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal byte ranges [start, end) that runs of windows cover."""
    order = np.argsort(first, kind="stable")
    start = first[order].astype(np.int64)
    end = np.maximum.accumulate(start + count[order] - 1 + length)
    new = np.concatenate(([True], start[1:] > end[:-1]))
    return start[new], end[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(end) - 1]))]


def _whole_characters(data: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges widened to the borders of UTF-8 characters."""
    inside = np.append((np.frombuffer(data, np.uint8) & 0xC0) == 0x80, False)
    for _ in range(3):
        start, end = start - (inside[start] & (start > 0)), end + inside[end]
    return start, end


def _cut(length: int, whole_characters: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("_text"), batch.column("_spans")
            kept, removed, cuts = [], [], []
            for i in range(len(texts)):
                data = texts[i].as_buffer().to_pybytes() if texts[i].is_valid else b""
                if not spans[i].is_valid:
                    kept.append(data)
                    removed.append(0)
                    cuts.append(0)
                    continue
                found = spans[i].values
                start, end = merged(found.field(0).to_numpy(), found.field(1).to_numpy(), length)
                if whole_characters:
                    start, end = _whole_characters(data, start, end)
                whole = memoryview(data)
                kept.append(b"".join(whole[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(whole)])))
                removed.append(len(data) - len(kept[-1]))
                cuts.append(len(start))
            rest = batch.select([n for n in batch.schema.names if n not in ("_text", "_spans")])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(cuts, pa.int64())],
                [*rest.schema.names, "kept_bytes", "n_removed", "n_spans"])
    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200,
                   keep: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Returns per row of ``docs`` the id, the columns named in ``keep``,
    ``kept_bytes`` (what is left, joined), ``n_removed`` and ``n_spans`` (maximal
    removed ranges). All copies of a passage go, since each starts elsewhere
    too. A null text counts as empty; texts shorter than ``length`` stay whole;
    repeated rows, also those of one id, are copies of each other; an empty
    table gives an empty result. What is left can begin or end inside a UTF-8
    character, unless ``whole_characters`` removes the rest of a cut one too.
    """
    names = list(dict.fromkeys([id_column, *keep]))
    keyed = docs.select(*(F.col(f"`{n}`") for n in names), F.col(f"`{text_column}`").alias("_text"),
                        F.xxhash64(F.col(f"`{text_column}`")).alias("_key"))
    source = keyed.select(F.col(f"`{id_column}`").alias("id"), F.col("_key").alias("key"), F.col("_text").alias("text"))
    spans = repeated_spans(source, length).select(
        F.col("id").alias("_id"), F.col("key").alias("_span_key"), F.col("spans").alias("_spans"))
    joined = keyed.join(spans, keyed[id_column].eqNullSafe(spans["_id"]) & (keyed["_key"] == spans["_span_key"]), "left")
    out = T.StructType([keyed.schema[n] for n in names] + [
        T.StructField("kept_bytes", T.BinaryType()), T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType())])
    return joined.select(*(keyed[n] for n in names), "_text", "_spans").mapInArrow(_cut(length, whole_characters), out)


def repeats_removed(spark, folder: str) -> DataFrame:
    """Every document after removal of its repeated 200-byte passages, as counts and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id", (F.octet_length("kept_bytes") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
        "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
