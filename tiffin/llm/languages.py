"""Language identification of words and documents by a linear-chain conditional random field.

Each word gets a score per language from its affixes, its three-byte n-grams
and the word itself (a learned lexicon), all hashed into one weight table.
Learned transitions tie neighbours together, and the forward-backward
algorithm gives each word's probabilities within its text, so a text that
switches languages is labelled part by part. Training sequences are made from
labelled documents by changing to another language every few words. A
document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.textbatch import SubstringHash, mix, text_slices

#: Labelled documents of each language that a model is fitted on at most.
SAMPLE_ROWS = 100
BUCKETS = 1 << 16
SEQUENCE, SPAN = 64, 16
ROUNDS = 20
#: Words per block of the forward and backward passes.
BLOCK = 64
SLICE = 1 << 20
UNKNOWN = "und"

_HASH = SubstringHash(61)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)  # ASCII letters and every byte of other scripts
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def words_and_features(data: np.ndarray, offsets: np.ndarray
                       ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters in a slice: each text's bounds, each word's number among the distinct ones, and
    the distinct words' feature buckets with their bounds."""
    letter = np.append(_LETTER[data], False)
    edges = np.zeros(len(data) + 1, bool)
    edges[1:] = letter[1:] != letter[:-1]
    edges[offsets] = True
    at = np.flatnonzero(edges)
    inside = letter[at[:-1]]
    start, end = at[:-1][inside], at[1:][inside]
    sums = _HASH.sums(_LOWER[data])
    names, first, number = np.unique(_HASH.of(sums, start, end), return_index=True, return_inverse=True)
    start, end = start[first], end[first]
    size = end - start
    features = [names]
    for n in (1, 2, 3):
        short = np.minimum(size, n)
        features += [_HASH.of(sums, start, start + short) + np.uint64(n), _HASH.of(sums, end - short, end) + np.uint64(n + 3)]
    grams = np.maximum(size - 2, 0)
    word = np.repeat(np.arange(len(size)), grams)
    place = start[word] + np.arange(len(word)) - np.repeat(np.cumsum(grams) - grams, grams)
    owner = np.concatenate([np.arange(len(size))] * len(features) + [word])
    values = np.concatenate([*features, _HASH.of(sums, place, place + 3) + np.uint64(9)])
    order = np.argsort(owner, kind="stable")
    buckets = (mix(values[order]) % np.uint64(BUCKETS)).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(grams + len(features))))
    return np.searchsorted(at[:-1][inside], offsets), number, buckets, bounds


@dataclass
class Model:
    """Languages, weights per feature bucket and language, and transition scores."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores of distinct words, as the mean over their features times a fixed scale."""
        if len(bounds) < 2:
            return np.zeros((0, len(self.languages)))
        return np.add.reduceat(self.weights[buckets], bounds[:-1], axis=0) / np.diff(bounds)[:, None] * 4


def _scaled(values: np.ndarray) -> np.ndarray:
    return values / values.sum(-1, keepdims=True)


def _forward(local: np.ndarray, bounds: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Each word's label weights given the words up to it, scaled to sum to one.

    Texts are cut into blocks. All blocks first reduce to one transfer matrix
    each, side by side; the matrices are chained per text; then all blocks run
    again from their true beginnings. So a long text takes few steps.
    """
    labels = len(step)
    parts = -(-np.diff(bounds) // BLOCK)
    texts = np.concatenate(([0], np.cumsum(parts)))
    text = np.repeat(np.arange(len(parts)), parts)
    nth = np.arange(len(text)) - texts[:-1][text]
    opening = nth == 0
    word = bounds[:-1][text] + nth * BLOCK + np.arange(BLOCK)[:, None]  # (place in block, block)
    inside = word < bounds[1:][text]
    at = local[np.where(inside, word, 0)]
    enter = np.full((len(text), labels), 1 / labels)
    if parts.max(initial=0) > 1:
        transfer = np.tile(np.eye(labels), (len(text), 1, 1))
        for t in range(BLOCK):
            transfer = (transfer.reshape(-1, labels) @ step).reshape(-1, labels, labels)
            if t == 0:
                transfer[opening] = 1
            transfer *= at[t][:, None, :]
            if t % 8 == 7:
                transfer /= transfer.sum((1, 2), keepdims=True)
        for k in range(int(parts.max()) - 1):  # from the k-th block of each text to the next
            block = texts[:-1][parts > k + 1] + k
            enter[block + 1] = _scaled((enter[block, None, :] @ transfer[block])[:, 0])
    out = np.empty_like(at)
    value = enter @ step
    value[opening] = 1
    for t in range(BLOCK):
        out[t] = _scaled(value * at[t])
        value = out[t] @ step
    result = np.empty_like(local)
    result[word[inside]] = out[inside]
    return result


def marginals(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of each word's labels within its text, for all texts side by side."""
    local = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf))
    step = np.exp(transitions - transitions.max())
    ahead = _forward(local, bounds, step)
    back = _forward(local[::-1], len(local) - bounds[::-1], step.T)[::-1]
    return _scaled(ahead * back / local)


def fit(texts: list[str], labels: list[str], seed: int = 1) -> Model:
    """Maximise the likelihood of code-switched sequences made from whole labelled texts."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    rows = pa.record_batch({"text": pa.array(texts, pa.string())})
    (_, offsets, data), = text_slices(rows, "text", 1 << 62) if texts else [(rows, np.zeros(1, np.int64), np.empty(0, np.uint8))]
    bounds, number, buckets, ends = words_and_features(data, offsets)
    label = np.repeat([languages.index(x) for x in labels], np.diff(bounds))
    model = Model(languages, np.zeros((BUCKETS, len(languages))), np.zeros((len(languages),) * 2))
    spans = [np.arange(a, min(a + SPAN, high)) for low, high in zip(bounds[:-1], bounds[1:]) for a in range(low, high, SPAN)]
    sequence = np.concatenate([spans[i] for i in rng.permutation(len(spans))]) if spans else np.empty(0, np.int64)
    sequence = sequence[:len(sequence) // SEQUENCE * SEQUENCE] if len(sequence) >= SEQUENCE else sequence
    if len(languages) < 2 or not len(sequence):
        return model
    number, label = number[sequence], label[sequence]
    cuts = np.unique(np.append(np.arange(0, len(sequence), SEQUENCE), len(sequence)))
    truth = np.eye(len(languages))[label]
    inner = np.setdiff1d(np.arange(1, len(sequence)), cuts)
    seen_steps = truth[inner - 1].T @ truth[inner]
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    share = 4 / np.diff(ends)
    moments = [np.zeros_like(model.weights), np.zeros_like(model.weights)]
    for turn in range(1, ROUNDS + 1):
        likely = marginals(model.emissions(buckets, ends)[number], cuts, model.transitions)
        wrong = truth - likely
        per_word = np.stack([np.bincount(number, wrong[:, k], len(ends) - 1) for k in range(len(languages))], 1) * share[:, None]
        slope = np.stack([np.bincount(buckets, per_word[owner, k], BUCKETS) for k in range(len(languages))], 1)
        slope -= 0.1 * model.weights
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.05 * (slope ** 2 - moments[1])
        model.weights += 0.2 * (moments[0] / (1 - 0.9 ** turn)) / (np.sqrt(moments[1] / (1 - 0.95 ** turn)) + 1e-3)
        # Expected steps under the current marginals; the fit alternates with the transitions' closed form.
        model.transitions = np.log(seen_steps + 1) - np.log((seen_steps + 1).sum(1, keepdims=True)) \
            - np.log((truth.sum(0) + 1) / (len(truth) + len(languages)))
    model.weights = model.weights.astype(np.float32)
    return model


def _predict(model: Model, words: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in text_slices(batch, "_text", SLICE):
                bounds, number, buckets, ends = words_and_features(data, offsets)
                size = np.diff(bounds)
                best, share = np.full(len(size), -1), np.zeros(len(size))
                labels = np.full(bounds[-1], -1)
                if len(number) and model.languages:
                    likely = marginals(model.emissions(buckets, ends)[number], bounds, model.transitions)
                    labels = likely.argmax(1)
                    filled = size > 0
                    mean = np.add.reduceat(likely, bounds[:-1][filled]) / size[filled][:, None]
                    best[filled], share[filled] = mean.argmax(1), np.clip(mean.max(1), 0, 1)
                listed = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(names[labels].tolist(), pa.string())) \
                    if words else pa.nulls(len(size), pa.list_(pa.string()))
                rest = rows.select([n for n in rows.schema.names if n != "_text"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(names[best].tolist(), pa.string()), pa.array(share), listed],
                    [*rest.schema.names, "lang_pred", "score", "word_langs"])
    return run


def labelled_sample(docs: DataFrame, text_column: str, label_column: str, rows: int) -> tuple[list[str], list[str]]:
    """Different texts and their labels, at most ``rows`` of each label, in the order of the texts' hashes.

    So a label's texts come from the whole table, however it is sorted, and
    neither frequent labels nor repeated texts crowd out others.
    """
    known = docs.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{label_column}`").alias("label")).where(
        "text is not null and label is not null").withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    chosen = known.select("label", "hash").distinct().withColumn("place", place).where(F.col("place") <= rows).drop("place")
    found = known.join(F.broadcast(chosen), ["label", "hash"]).dropDuplicates(["label", "hash"]).collect()
    found.sort(key=lambda r: (r.label, r.hash))
    return [r.text for r in found], [r.label for r in found]


def identify(docs: DataFrame, model: Model, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",),
             words: bool = False) -> DataFrame:
    """The ``keep`` columns, ``lang_pred``, ``score`` (mean probability of that language) and ``word_langs``.

    ``word_langs`` lists each run of letters' language if ``words`` is set, else
    it is null. Null texts and those without a letter get ``und`` with score 0,
    and so do all texts if the model learned no language.
    """
    text = F.col(f"`{text_column}`")
    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.when(text.rlike(r"\p{L}"), text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(_predict(model, words),
                             ", ".join([*fields, "lang_pred string, score double, word_langs array<string>"]))


def document_languages(spark, folder: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out of the training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(*labelled_sample(docs.where(~held_out), "text", "lang", sample_rows))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
