"""Where the tokens of two tokenizers end together, and which tokens stand for each other.

Both tokenizers cover the same bytes. Offsets at which a token of either ends
cut a text into groups, the smallest stretches that both spell on their own.

Long texts are dealt out as byte ranges, each tokenizer cut where its own rules
allow. A range gives a *fragment*: an open head up to the first common end, closed
groups, and an open tail after the last one. Fragments compose associatively: the
left one's tail and the right one's head are aligned together, and all that is
closed stays as it is. So ranges are tokenized by any tasks and composed as a tree.

Tokens that end together are linked. Pairs of linked ids are counted over the corpus,
and every document learns how common its links are. The most common pairs, a fixed
number, go to every task; the rest meets its counts in a join.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.byte_pieces import byte_pieces
from tiffin.llm.chunks import ChunkTokens
from tiffin.llm.frames import local_file, staged
from tiffin.llm.merge_pieces import SPACE, encoder
from tiffin.llm.textbatch import text_slices

SLICE = 2 << 20
#: Longer texts are dealt out in ranges of so many bytes.
RANGE = 64 << 10
#: Fragments that one task composes at a time.
FAN = 16
#: Pairs whose counts every task gets, the most common ones.
COMMON_PAIRS = 1 << 18

_NONE = np.empty(0, np.int64)


class Spelling:
    """A tokenizer's ids as bytes."""

    def __init__(self, spelled: list[bytes]):
        self.size = np.array([len(s) for s in spelled], np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of ``ids``."""
        size = self.size[ids]
        index = np.repeat((self.first[ids] - np.cumsum(size) + size).astype(np.int64), size)
        index += np.arange(len(index))
        return self.bytes[index]


class TokenPair:
    """Both tokenizers: a byte-level file of the `tokenizers` library (a) and a merge-type SentencePiece model (b)."""

    def __init__(self, a_path: str, b_path: str):
        self.a = byte_pieces(a_path, plain_specials=True)
        pieces = encoder(b_path)
        library = pieces.library
        lead = len(library.encode("\n"))  # a line break keeps the library's own space away from a chunk

        def encode(chunks: list[str]) -> list[list[int]]:
            return [ids[lead:] for ids in library.encode(["\n" + chunk for chunk in chunks], num_threads=1)]

        self.b_cut, self.b_chunks = pieces.cut, ChunkTokens(encode)
        self.a_spelling = Spelling(self.a.spelled())
        byte_ids = {i: bytes([b]) for b, i in enumerate(pieces.bytes)}
        self.b_spelling = Spelling([byte_ids.get(i) or library.id_to_piece(i).replace(SPACE, " ").encode()
                                    for i in range(library.get_piece_size())])
        numbers = [str(i) for i in range(max(len(self.a_spelling.size), len(self.b_spelling.size)))]
        self.signs = len(numbers)
        self.numbers = pa.array([n + sign for sign in ",|;" for n in numbers])

    def b_cuts(self, data: np.ndarray) -> np.ndarray:
        cuts = np.zeros(len(data), bool)
        cuts[1:] = self.b_cut[data[:-1], data[1:]]
        return cuts

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """(ids, bounds) of a slice's texts, of either tokenizer."""
        return self.a.of_slice(data, offsets), self.b_chunks.of_texts(data, offsets, self.b_cuts(data))

    def written(self, a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Groups as text, ``a1,a2|b1;a3|b2;``, and where each token ends in it, group by group and a before b.

        ``a_last`` and ``b_last`` mark the last token of each group.
        """
        a_end, b_end = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        order = np.empty(len(a) + len(b), np.int64)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order[np.arange(len(a)) + np.concatenate(([0], b_end))[a_group]] = a + a_last * self.signs
        order[np.arange(len(b)) + a_end[b_group]] = b + b_last * (2 * self.signs)
        text = self.numbers.take(pa.array(order))
        ends = np.frombuffer(text.buffers()[1], np.int32, len(order) + 1).astype(np.int64)
        return text.buffers()[2].to_pybytes()[:ends[-1]] if len(order) else b"", ends


@lru_cache(maxsize=2)
def token_pair(a_path: str, b_path: str) -> TokenPair:
    return TokenPair(a_path, b_path)


@dataclass
class Tokens:
    """Ids of both tokenizers and the offsets at which they end, over one stretch of a text."""

    a: np.ndarray = field(default_factory=lambda: _NONE)
    a_ends: np.ndarray = field(default_factory=lambda: _NONE)
    b: np.ndarray = field(default_factory=lambda: _NONE)
    b_ends: np.ndarray = field(default_factory=lambda: _NONE)

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(p) for p in zip(self.arrays(), other.arrays())))

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_ends, self.b, self.b_ends

    def between(self, a: slice, b: slice) -> Tokens:
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])


@dataclass
class Fragment:
    """A stretch of a text: tokens up to the first common end, closed groups, tokens after the last common end.

    ``groups`` is None as long as no common end is known; all tokens are then in ``head``.
    """

    head: Tokens
    groups: bytes | None = None
    links: np.ndarray = field(default_factory=lambda: _NONE)
    tail: Tokens = field(default_factory=Tokens)


def closed_groups(pair: TokenPair, tokens: Tokens) -> tuple[bytes, np.ndarray, Tokens]:
    """The groups of a stretch that begins at a common end, as text and links, and the tokens left open."""
    shared = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(shared):
        return b"", _NONE, tokens
    a_last, b_last = np.isin(tokens.a_ends, shared), np.isin(tokens.b_ends, shared)
    a, b = np.flatnonzero(a_last)[-1] + 1, np.flatnonzero(b_last)[-1] + 1
    text, _ = pair.written(tokens.a[:a], a_last[:a], tokens.b[:b], b_last[:b])
    links = tokens.a[a_last].astype(np.int64) << 32 | tokens.b[b_last]
    return text, links, tokens.between(slice(a, None), slice(b, None))


def fragment(pair: TokenPair, tokens: Tokens) -> Fragment:
    """A stretch that may begin anywhere."""
    shared = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(shared):
        return Fragment(tokens)
    a, b = np.searchsorted(tokens.a_ends, shared[0]) + 1, np.searchsorted(tokens.b_ends, shared[0]) + 1
    groups, links, tail = closed_groups(pair, tokens.between(slice(a, None), slice(b, None)))
    return Fragment(tokens.between(slice(a), slice(b)), groups, links, tail)


def composed(pair: TokenPair, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches. Composing is associative; a fragment without tokens changes nothing."""
    if left.groups is None:
        first = fragment(pair, left.head + right.head)
        if right.groups is None:
            return first
        return Fragment(first.head, first.groups + right.groups, np.concatenate((first.links, right.links)), right.tail)
    groups, links, tail = closed_groups(pair, left.tail + right.head)
    return Fragment(left.head, left.groups + groups + (right.groups or b""), np.concatenate((left.links, links, right.links)),
                    tail if right.groups is None else right.tail)


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a slice with a space before each that isn't empty."""
    filled = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][filled], 32), offsets + np.concatenate(([0], np.cumsum(filled)))


def _spells(spelling: Spelling, ids: np.ndarray, bounds: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's ids spell exactly its bytes."""
    ends = np.concatenate(([0], np.cumsum(spelling.size[ids])))[bounds]
    right = np.diff(ends) == np.diff(offsets)
    joined = spelling.of(ids)
    if right.all() and np.array_equal(joined, data):
        return right
    return np.array([ok and np.array_equal(joined[ends[i]:ends[i + 1]], data[offsets[i]:offsets[i + 1]]) for i, ok in enumerate(right)])


COLUMNS = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "links", "times"]


def _counted(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(links, return_counts=True)


def _result(rows: list[tuple], ids: pa.Array) -> pa.RecordBatch:
    """Rows of (n_a, n_b, n_groups, digest, groups, links, times)."""
    types = (*(pa.int64(),) * 3, pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*rows), types))], COLUMNS)


_NOTHING = (0, 0, 0, "", b"", _NONE, _NONE)


def _align_whole(a_file: Callable[[], str], b_file: Callable[[], str], keep_groups: bool
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts that one task aligns at once, all texts of a slice together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(a_file(), b_file())
        for batch in batches:
            for rows, offsets, data in text_slices(batch, "text", SLICE):
                data, offsets = _spaced(data, offsets)
                (a, a_bounds), (b, b_bounds) = pair.tokens(data, offsets)
                right = (_spells(pair.a_spelling, a, a_bounds, data, offsets) & _spells(pair.b_spelling, b, b_bounds, data, offsets)
                         & (np.diff(offsets) > 0))
                a, a_bounds, a_ends = _placed(pair.a_spelling, a, a_bounds, offsets, right)
                b, b_bounds, b_ends = _placed(pair.b_spelling, b, b_bounds, offsets, right)
                ends = np.zeros((2, len(data) + 1), bool)
                ends[0, a_ends] = ends[1, b_ends] = True
                a_last, b_last = ends[1, a_ends], ends[0, b_ends]
                text, written = pair.written(a, a_last, b, b_last)
                links = a[a_last].astype(np.int64) << 32 | b[b_last]
                groups = np.concatenate(([0], np.cumsum(a_last)))[a_bounds]
                out, whole = [], memoryview(text)
                for i, ok in enumerate(right.tolist()):
                    if not ok:
                        out.append(_NOTHING)
                        continue
                    own = whole[written[a_bounds[i] + b_bounds[i]]:written[a_bounds[i + 1] + b_bounds[i + 1]] - 1]
                    out.append((a_bounds[i + 1] - a_bounds[i], b_bounds[i + 1] - b_bounds[i], groups[i + 1] - groups[i],
                                hashlib.sha256(own).hexdigest(), bytes(own) if keep_groups else None,
                                *_counted(links[groups[i]:groups[i + 1]])))
                yield _result(out, rows.column("id"))
    return run


def _placed(spelling: Spelling, ids: np.ndarray, bounds: np.ndarray, offsets: np.ndarray, right: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the texts marked ``right``, their bounds, and where each id ends in the slice."""
    counts = np.diff(bounds)
    if not right.all():
        ids, counts = ids[np.repeat(right, counts)], counts * right
    bounds = np.concatenate(([0], np.cumsum(counts)))
    ends = np.concatenate(([0], np.cumsum(spelling.size[ids])))
    return ids, bounds, ends[1:] + np.repeat(offsets[:-1] - ends[bounds[:-1]], counts)


def _ranges(a_file: Callable[[], str], b_file: Callable[[], str], size: int
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Long texts as ranges, each tokenizer's own cut being the last it allows before a multiple of ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(a_file(), b_file())
        for batch in batches:
            for rows, offsets, data in text_slices(batch, "text", 1):
                data, _ = _spaced(data, offsets)
                marks = np.arange(size, len(data), size)

                def cut_at(cuts: np.ndarray) -> np.ndarray:
                    allowed = np.concatenate(([0], np.flatnonzero(cuts)))
                    return np.concatenate(([0], allowed[np.searchsorted(allowed, marks, "right") - 1], [len(data)]))
                a, b = cut_at(pair.a.cuts(data)), cut_at(pair.b_cuts(data))
                low, high, whole = np.minimum(a, b)[:-1], np.maximum(a, b)[1:], data.tobytes()
                count = len(low)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(pa.array([0] * count)) for c in ("id", "row")), pa.array(np.arange(count)), pa.array(low),
                     *(pa.array(x) for x in (a[:-1], a[1:], b[:-1], b[1:])),
                     pa.array([whole[x:y] for x, y in zip(low.tolist(), high.tolist())], pa.binary())],
                    ["id", "row", "place", "low", "a_from", "a_to", "b_from", "b_to", "bytes"])
    return run


FRAGMENT = ("id bigint, row bigint, place bigint, right boolean, n_a bigint, n_b bigint, head array<binary>, groups binary, "
            "links binary, tail array<binary>")


def _packed(id_: int | None, row: int, place: int, right: bool, n_a: int, n_b: int, part: Fragment) -> dict:
    tokens = lambda t: [x.astype("<i8").tobytes() for x in t.arrays()]
    return {"id": id_, "row": row, "place": place, "right": right, "n_a": n_a, "n_b": n_b, "head": tokens(part.head),
            "groups": part.groups, "links": part.links.astype("<i8").tobytes(), "tail": tokens(part.tail)}


def _unpacked(row: dict) -> Fragment:
    tokens = lambda t: Tokens(*(np.frombuffer(x, "<i8") for x in t))
    return Fragment(tokens(row["head"]), row["groups"], np.frombuffer(row["links"], "<i8"), tokens(row["tail"]))


_FRAGMENT_TYPE = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("place", pa.int64()), ("right", pa.bool_()), ("n_a", pa.int64()),
                            ("n_b", pa.int64()), ("head", pa.list_(pa.binary())), ("groups", pa.binary()), ("links", pa.binary()),
                            ("tail", pa.list_(pa.binary()))])


def _fragments(a_file: Callable[[], str], b_file: Callable[[], str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each range's tokens as one fragment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(a_file(), b_file())
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["bytes"], np.uint8)
                found, right = [], True
                for side, encode, spelling in (("a", pair.a.of_slice, pair.a_spelling),
                                               ("b", lambda d, o: pair.b_chunks.of_texts(d, o, pair.b_cuts(d)), pair.b_spelling)):
                    own = data[row[f"{side}_from"] - row["low"]:row[f"{side}_to"] - row["low"]]
                    ids, _ = encode(own, np.array([0, len(own)]))
                    right &= np.array_equal(spelling.of(ids), own)
                    found += [ids.astype(np.int64), np.cumsum(spelling.size[ids]) + row[f"{side}_from"]]
                part = fragment(pair, Tokens(*found)) if right else Fragment(Tokens())
                yield pa.RecordBatch.from_pylist([_packed(row["id"], row["row"], row["place"], right, len(found[0]), len(found[2]), part)],
                                                 _FRAGMENT_TYPE)
    return run


def _compose(a_file: Callable[[], str], b_file: Callable[[], str]) -> Callable[[pa.Table], pa.Table]:
    """Neighbouring fragments of one text as one."""
    def run(group: pa.Table) -> pa.Table:
        pair = token_pair(a_file(), b_file())
        rows = sorted(group.to_pylist(), key=lambda r: r["place"])
        right, part = all(r["right"] for r in rows), Fragment(Tokens())
        for row in rows if right else []:
            part = composed(pair, part, _unpacked(row))
        first = rows[0]
        return pa.Table.from_pylist([_packed(first["id"], first["row"], first["place"] // FAN, right, sum(r["n_a"] for r in rows),
                                             sum(r["n_b"] for r in rows), part)], _FRAGMENT_TYPE)
    return run


def _finish(a_file: Callable[[], str], b_file: Callable[[], str], keep_groups: bool
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whole texts: a text begins at a common end, so its head is a group like the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(a_file(), b_file())
        for batch in batches:
            for row in batch.to_pylist():
                out = _NOTHING
                if row["right"]:
                    part = _unpacked(row)
                    head, links, _ = closed_groups(pair, part.head)
                    groups, links = (head + part.groups)[:-1], np.concatenate((links, part.links))
                    out = (row["n_a"], row["n_b"], len(links), hashlib.sha256(groups).hexdigest(), groups if keep_groups else None,
                           *_counted(links))
                yield _result([out], pa.array([row["id"]], pa.int64()))
    return run


def align(docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text_column: str = "text", keep_groups: bool = False,
          range_bytes: int = RANGE) -> DataFrame:
    """Align the tokens of a space and the text by both tokenizers.

    Returns per row id, ``n_a``, ``n_b``, ``n_groups``, ``groups`` as text (``a1,a2|b1;a3|b2,b3``; null unless
    ``keep_groups``) and its SHA-256, and the linked id pairs: ``links`` (a << 32 | b) with ``times``, how often each
    occurs. Null and empty texts, and those that a tokenizer doesn't spell exactly, have no tokens. Repeated rows repeat.
    """
    files = local_file(docs.sparkSession, a_path), local_file(docs.sparkSession, b_path)
    schema = ("id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, groups binary, links array<bigint>, "
              "times array<bigint>")
    source = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.col(f"`{text_column}`").alias("text"))
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > range_bytes
    whole = source.where(~long).mapInArrow(_align_whole(*files, keep_groups), schema)
    ranges = staged(source.where(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _ranges(*files, range_bytes), "id bigint, row bigint, place bigint, low bigint, a_from bigint, a_to bigint, b_from bigint, "
                                      "b_to bigint, bytes binary"), "alignment-ranges")
    most = ranges.agg(F.max("place")).first()[0]
    if most is None:
        return whole
    parts = ranges.repartition("row", "place").mapInArrow(_fragments(*files), FRAGMENT)
    while True:
        parts = parts.groupBy("row", F.expr(f"place div {FAN}").alias("above")).applyInArrow(_compose(*files), FRAGMENT)
        most //= FAN
        if not most:
            return whole.unionByName(parts.mapInArrow(_finish(*files, keep_groups), schema))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links counted within each batch."""
    for batch in batches:
        links, place = np.unique(batch.column("links").flatten().to_numpy(), return_inverse=True)
        times = np.bincount(place, batch.column("times").flatten().to_numpy(), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(times)], ["link", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often each id pair is linked in the corpus, and whether its b id has no more frequent one."""
    counts = staged(aligned.select("links", "times").mapInArrow(_pairs, "link bigint, n bigint")
                    .groupBy("link").agg(F.sum("n").alias("n")), "link-counts")
    # One row for each b id of the vocabulary.
    highest = counts.groupBy(F.expr("link & 4294967295").alias("b")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(highest), F.expr("link & 4294967295") == F.col("b")).select(
        "link", "n", (F.col("n") == F.col("most")).alias("best"))


def _weigh(links: np.ndarray, n: np.ndarray, best: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over a document's common links, and the rest of its links. ``links`` ascend."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, times = (batch.column(c).flatten().to_numpy() for c in ("links", "times"))
            row = np.repeat(np.arange(batch.num_rows), batch.column("links").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(links, own), max(0, len(links) - 1))
            known = links[at] == own if len(links) else np.zeros(len(own), bool)
            total, high = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(total, row[known], times[known] * n[at[known]])
            np.add.at(high, row[known], times[known] * best[at[known]])
            rest = np.concatenate(([0], np.cumsum(np.bincount(row[~known], minlength=batch.num_rows)))).astype(np.int32)
            kept = batch.select(["row", "id", "n_a", "n_b", "n_groups", "groups_sha256"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(total), pa.array(high), pa.ListArray.from_arrays(rest, own[~known]),
                 pa.ListArray.from_arrays(rest, times[~known])], [*kept.schema.names, "count_sum", "n_best", "links", "times"])
    return run


def weighed_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Each document's counts and digest with ``n_best``, its links that are their b id's most frequent, and ``count_sum``.

    ``aligned`` is a stored result of :func:`align`. ``count_sum`` adds up, over a document's links, how often the
    corpus links the same ids.
    """
    counts = staged(link_counts(aligned), "links-weighed")
    common = counts.orderBy(F.desc("n"), "link").limit(common_pairs).toPandas().sort_values("link")
    rows = staged(aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _weigh(*(common[c].to_numpy() for c in ("link", "n", "best"))),
        "row bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, count_sum bigint, n_best bigint, "
        "links array<bigint>, times array<bigint>"), "documents-weighed")
    rest = rows.select("row", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times")))).join(counts, "link")
    rest = rest.groupBy("row").agg(F.sum(F.expr("times * n")).alias("more"), F.sum(F.expr("if(best, times, 0)")).alias("more_best"))
    zero = F.lit(0).cast("long")
    return rows.join(rest, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", zero)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark, folder: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Align the tokens of all documents by both vocabularies, and weigh each document's links by the corpus."""
    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = staged(align(spark.read.parquet(f"{folder}/documents.parquet"), a_path, b_path).drop("groups"), "alignment")
    return weighed_links(aligned).select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best",
                                         "count_sum", "groups_sha256")
