"""Near-duplicate documents by b-bit MinHash.

Each distinct set of word shingles gets ``PERMUTATIONS`` minima. Bands of full
minima find candidates; of each minimum only the lowest ``BITS`` bits are kept,
packed into 64-bit words, and a pair's similarity is estimated from the count
of equal positions, corrected for those that agree by chance. Pairs whose
estimate is within reach of the threshold are confirmed on their full sets.

Only components are asked for, so a bucket never emits all its pairs. Its
members are first compared with one hub, each member with the likeliest of its
hubs. Buckets that still hold more than one component are then compared in cells
of bounded size inside tasks. Rows with an estimate near the threshold to another
component get their full sets, and each cell returns only confirmed links that
join two components, fewer than it has rows. No pair of a bucket goes untested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.frames import join_null_safe, staged
from tiffin.llm.shingles import minima, shingle_hashes
from tiffin.llm.textbatch import constants, mix, text_slices

PERMUTATIONS, BITS = 256, 2
BANDS, ROWS = 36, 7
HUB_ROUNDS = 1
#: A cell compares two blocks of about so many rows, or of so many shingles if that is less.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
#: Standard errors by which a true pair's estimate may fall short; beyond them lie 3 in a million.
SLACK = 4.5
SLICE = 256 << 10


def _packed(minimum: np.ndarray) -> np.ndarray:
    """The lowest bits of each text's minima, one 64-bit word per 64 permutations, plane by plane."""
    planes = [np.packbits((minimum >> b & 1).astype(bool), axis=1).view(np.int64) for b in range(BITS)]
    return np.concatenate(planes, axis=1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _name(distinct: np.ndarray) -> np.uint64:
    """One hash for a whole set, whatever its order."""
    return mix(distinct ^ np.uint64(len(distinct))).sum(dtype=np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = constants(BANDS, 17)
    for batch in batches:
        for rows, offsets, data in text_slices(batch, "text", SLICE):
            hashes, bounds = shingle_hashes(data, offsets)
            count, name = np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1, np.uint64)
            for i in np.flatnonzero(np.diff(bounds)):
                distinct = np.unique(hashes[bounds[i]:bounds[i + 1]])
                count[i], name[i] = len(distinct), _name(distinct)
            minimum = minima(hashes, bounds, PERMUTATIONS)
            bands = np.repeat(salts[None, :], len(name), 0)
            for r in range(ROWS):
                bands = mix(bands ^ minimum[:, r:BANDS * ROWS:ROWS])
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("key"), pa.array(count), pa.array(mix(name).view(np.int64), mask=count == 0),
                 _lists(_packed(minimum)), _lists(bands.view(np.int64))], ["id", "key", "n_shingles", "node", "bits", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, offsets, data in text_slices(batch, "text", SLICE):
            hashes, bounds = shingle_hashes(data, offsets)
            found = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            ends = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("node"), pa.ListArray.from_arrays(ends, np.concatenate(found))], ["node", "shingles"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two packed signatures, corrected for low bits that agree by chance."""
    words = PERMUTATIONS // 64
    differ = sum((F.bit_count(_any_plane(a, b, w, words)) for w in range(words)), F.lit(0))
    chance = 2.0 ** -BITS
    return (1 - differ / PERMUTATIONS - chance) / (1 - chance)


def _any_plane(a: Column, b: Column, word: int, words: int) -> Column:
    out = a[word].bitwiseXOR(b[word])
    for plane in range(1, BITS):
        out = out.bitwiseOR(a[plane * words + word].bitwiseXOR(b[plane * words + word]))
    return out


def least_estimate(threshold: float) -> float:
    """The estimate below which a pair cannot reasonably reach ``threshold``."""
    chance = 2.0 ** -BITS
    equal = chance + (1 - chance) * threshold
    return threshold - SLACK * (equal * (1 - equal) / PERMUTATIONS) ** 0.5 / (1 - chance)


def _alike(bits: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of row ``i`` to each of ``others``; see ``estimated_similarity``."""
    words, chance = PERMUTATIONS // 64, 2.0 ** -BITS
    differ = bits[others] ^ bits[i]
    planes = differ[:, :words]
    for plane in range(1, BITS):
        planes = planes | differ[:, plane * words:(plane + 1) * words]
    return (1 - np.bitwise_count(planes.view(np.uint64)).sum(1) / PERMUTATIONS - chance) / (1 - chance)


def _undecided(least: float) -> Callable[[pa.Table], pa.Table]:
    """The rows of one cell whose estimate reaches ``least`` with a row of another component."""
    def run(cell: pa.Table) -> pa.Table:
        part, left, right = (cell.column(c).to_numpy() for c in ("component", "left", "right"))
        bits = np.stack(cell.column("bits").to_numpy())
        others, found = np.flatnonzero(right), np.zeros(len(part), bool)
        for i in np.flatnonzero(left):
            hits = others[(_alike(bits, i, others) >= least) & (part[others] != part[i])]
            found[hits] = True
            found[i] |= len(hits) > 0
        return cell.filter(pa.array(found))
    return run


def _joining_links(least: float, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs of one cell confirmed on their full sets, each joining two components that no earlier pair joined."""
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        node, part, left, right = (cell.column(c).to_numpy() for c in ("node", "component", "left", "right"))
        bits, part = np.stack(cell.column("bits").to_numpy()), part.copy()
        sets = cell.column("shingles").chunk(0)
        starts, size = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py(), sets.value_lengths().to_numpy()
        codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        others, marked, found = np.flatnonzero(right), np.zeros(len(codes), bool), []
        for i in np.flatnonzero(left):
            hits = others[(_alike(bits, i, others) >= least) & (part[others] != part[i])]
            if not len(hits):
                continue
            own = codes[starts[i]:starts[i] + size[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)[hits]
            marked[own] = False
            for j in hits[100 * shared >= percent * (size[i] + size[hits] - shared)]:
                if part[j] != part[i]:
                    found.append((node[i], node[j]))
                    part[part == part[j]] = part[i]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def _named(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a ``node``; a node without links is its own."""
    return (nodes.join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _mixed(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Rows of the buckets that hold more than one component."""
    buckets = _named(buckets, components)
    several = (buckets.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("bucket"))
    return buckets.join(several, "bucket")


def _with(components: DataFrame, links: DataFrame) -> DataFrame:
    """New links, and one link for each node of a known component."""
    return components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of five-word shingles of at least ``percent``.

    Returns per row the id, ``n_shingles`` (distinct), ``component_id`` (the
    smallest id that links reach) and ``kept`` (the row with that id). Documents
    with equal sets are linked; one without words (null, empty) is linked with
    nothing. Rows that share an id all carry it, so they share ``kept`` too. A
    null id never names a component unless the component has no other.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"),
                         F.xxhash64(F.col(f"`{text_column}`")).alias("key"))
    id_type = source.schema["id"].dataType.simpleString()
    signed = staged(source.mapInArrow(
        _signatures, f"id {id_type}, key bigint, n_shingles bigint, node bigint, bits array<bigint>, bands array<bigint>"),
        "near-signatures")
    classes = signed.where("node is not null").groupBy("node").agg(F.min(F.struct(F.isnull("id"), "id", "key")).alias("at")) \
        .select("node", "at.id", "at.key")
    signatures = staged(signed.where("node is not null").select("node", "n_shingles", "bits", "bands").dropDuplicates(["node"]),
                        "near-classes")
    bits = signatures.select("node", "bits")
    buckets = signatures.select("node", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = staged(buckets.join(crowded, "bucket"), "near-buckets")

    # Full sets only of documents that share a bucket with another set.
    involved = classes.join(buckets.select("node").distinct(), "node", "left_semi")
    sets = staged(join_null_safe(source, involved, ["id", "key"]).mapInArrow(_sets, "node bigint, shingles array<bigint>"),
                  "near-sets")
    least = least_estimate(percent / 100)

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))
        shared = F.size(F.array_intersect("sa", "sb"))
        return (both.withColumn("shared", shared)
                .where(100 * F.col("shared") >= percent * (F.size("sa") + F.size("sb") - F.col("shared")))
                .select("a", "b"))

    components = signatures.sparkSession.createDataFrame([], "node bigint, component bigint")
    for turn in range(HUB_ROUNDS):
        open_rows = staged(_mixed(buckets, components), "near-open")
        order = F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), "node", "component")
        hubs = open_rows.groupBy("bucket").agg(F.min(order).alias("hub"))
        pairs = (open_rows.join(hubs, "bucket").where("component != hub.component")
                 .select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct())
        pairs = (pairs.join(bits.select(F.col("node").alias("a"), F.col("bits").alias("x")), "a")
                 .join(bits.select(F.col("node").alias("b"), F.col("bits").alias("y")), "b")
                 .withColumn("alike", estimated_similarity(F.col("x"), F.col("y"))).where(F.col("alike") >= least))
        best = pairs.groupBy("b").agg(F.max(F.struct("alike", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
        components = connected_components(_with(components, confirmed(best)))

    open_rows = staged(_mixed(buckets, components).join(signatures.select("node", "n_shingles", "bits"), "node"), "near-open")
    blocks = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = open_rows.groupBy("bucket").agg(F.ceil(blocks).cast("int").alias("cells"))
    cell = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    placed = (open_rows.join(sizes, "bucket").withColumn("own", cell)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
              .select("bucket", "node", "component", "bits", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j"), "own"))
    placed = placed.select("bucket", "i", "j", "node", "component", "bits", (F.col("own") == F.col("i")).alias("left"),
                           (F.col("own") == F.col("j")).alias("right"))
    undecided = placed.groupBy("bucket", "i", "j").applyInArrow(_undecided(least), placed.schema)
    links = (undecided.join(sets, "node").groupBy("bucket", "i", "j")
             .applyInArrow(_joining_links(least, percent), "a bigint, b bigint"))
    components = connected_components(_with(components, links))

    named = _named(classes, components)
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = named.join(smallest, "component").select("node", "component_id")
    return (signed.select("id", "n_shingles", "node").join(found, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def document_groups(spark, folder: str) -> DataFrame:
    """Every document with its near-duplicate group at 85 percent similarity, and whether it is the one kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
