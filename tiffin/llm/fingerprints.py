"""MinHash fingerprints of documents, and searches for documents that resemble given ones.

A fingerprint holds the smallest value of a text's five-word shingles under
each of ``PERMUTATIONS`` universal hash functions. The share of equal values in
two fingerprints estimates the Jaccard similarity of the texts. Searches join
bands of the fingerprints in Spark and verify every candidate on full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.shingles import minima, shingle_hashes
from tiffin.llm.textbatch import constants, mix, text_slices

PERMUTATIONS = 128
#: 32 bands of 4 values miss a pair of similarity 0.8 once in ten million times.
ROWS = 4
SLICE = 256 << 10


def _minima(rows: pa.RecordBatch, column: str) -> np.ndarray:
    return np.concatenate([minima(*shingle_hashes(data, offsets), PERMUTATIONS)
                           for _, offsets, data in text_slices(rows, column, SLICE)])


def _fingerprints(columns: Mapping[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                prints = [[row.tobytes() for row in _minima(batch, c).astype(">u2")] for c in columns]
                rest = batch.select([n for n in batch.schema.names if n not in columns])
                yield pa.RecordBatch.from_arrays([*rest.columns, *(pa.array(p, pa.binary()) for p in prints)],
                                                 [*rest.schema.names, *columns.values()])
    return run


def with_fingerprints(docs: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace each text column by a binary fingerprint column; ``columns`` maps one name to the other.

    Equal texts have equal fingerprints. Null and empty texts and those
    without words share one, which resembles no other.
    """
    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in columns]
    return docs.mapInArrow(_fingerprints(columns), ", ".join([*rest, *(f"`{c}` binary" for c in columns.values())]))


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal values in two binary fingerprints, from 0 to 1; null if either is null."""
    known = (a.notna() & b.notna()).to_numpy()
    out = np.full(len(a), np.nan)
    if known.any():
        x, y = (np.frombuffer(b"".join(s[known]), ">u2").reshape(-1, PERMUTATIONS) for s in (a, b))
        out[known] = (x == y).mean(1)
    return pd.Series(out).astype(object).where(known, None).astype("Float64")


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = constants(PERMUTATIONS // ROWS, 71)
    for batch in batches:
        for rows, offsets, data in text_slices(batch, "text", SLICE):
            hashes, bounds = shingle_hashes(data, offsets)
            least = minima(hashes, bounds, PERMUTATIONS)
            bands = np.repeat(salts[None, :], len(least), 0)
            for r in range(ROWS):
                bands = mix(bands ^ least[:, r::ROWS])
            filled = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(np.repeat(filled, len(salts)))), pa.array(bands[filled].ravel().view(np.int64))],
                ["id", "band"])


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            a, b = ([np.unique(shingle_hashes(d, o)[0]) for _, o, d in text_slices(batch.slice(i, 1), c)][0]
                    for c in ("query_text", "text"))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(shared / max(1, len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("id"), pa.array(found, pa.float64())],
                                         ["query_id", "id", "similarity"])


def similar_documents(queries: DataFrame, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least: float = 0.8) -> DataFrame:
    """(query_id, id, similarity) of all documents at least ``least`` similar to a query, itself left out.

    Both tables have the same id and text columns. Texts without words resemble
    nothing. Ids are taken as unique; rows with a null id are left out.
    """
    sides = [d.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).where("id is not null")
             for d in (queries, docs)]
    id_type = sides[0].schema["id"].dataType.simpleString()
    asked, stored = (s.mapInArrow(_bands, f"id {id_type}, band bigint") for s in sides)
    pairs = (asked.withColumnRenamed("id", "query_id").join(stored, "band").where("query_id != id")
             .select("query_id", "id").distinct())
    texts = (pairs.join(sides[0].select(F.col("id").alias("query_id"), F.col("text").alias("query_text")), "query_id")
             .join(sides[1], "id").select("query_id", "query_text", "id", "text"))
    return (texts.mapInArrow(_similarity, f"query_id {id_type}, id {id_type}, similarity double")
            .where(F.col("similarity") >= least))
