"""Token files: exact round trips, best code lengths, and ids like the library's."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pytest

from tiffin.llm import token_files
from tiffin.llm.token_codes import STRIDE, Codes, code_lengths

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the vocabulary file")


def best_total(weights: list[int], limit: int) -> int:
    """The least total of weight times depth of any code tree of bounded depth, by trying every way to fill it."""
    weights = sorted(weights, reverse=True)
    states = {(1, 0): 0}  # (free nodes of this depth, ids placed) to the cost so far
    for depth in range(limit + 1):
        following: dict[tuple[int, int], int] = {}
        for (free, placed), cost in states.items():
            for leaves in range(min(free, len(weights) - placed) + 1):
                own = cost + depth * sum(weights[placed:placed + leaves])
                key = (min(2 * (free - leaves), len(weights)), placed + leaves)
                following[key] = min(own, following.get(key, own))
        states = following
    return min(cost for (_, placed), cost in states.items() if placed == len(weights))


@pytest.mark.parametrize("limit", [3, 4, 5, 12])
def test_code_lengths_are_the_best_within_the_limit(limit):
    rng = random.Random(limit)
    for _ in range(30):
        counts = np.array([rng.choice([0, 1, 1, 5, 2 ** rng.randint(0, 20)]) for _ in range(8)])
        lengths = code_lengths(counts, limit).astype(int)
        used = counts[counts > 0]
        assert (lengths > 0).tolist() == (counts > 0).tolist() and lengths.max() <= limit
        if len(used) > 1:
            assert sum(0.5 ** n for n in lengths if n) == 1
            assert (counts * lengths).sum() == best_total(used.tolist(), limit)
    with pytest.raises(ValueError):
        code_lengths(np.ones(9), 3)


def test_unlimited_lengths_equal_plain_huffman_coding():
    counts = np.random.default_rng(1).zipf(1.3, 500).clip(max=10 ** 6)
    heap, total = [int(c) for c in counts], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    assert (counts * code_lengths(counts, 25).astype(int)).sum() == total


@pytest.mark.parametrize("size", [0, 1, STRIDE, STRIDE + 1, 10_000])
def test_codes_round_trip(size):
    rng = np.random.default_rng(size)
    ids = (rng.pareto(0.5, size) * 3).clip(max=2000).astype(np.uint32)
    codes = Codes(code_lengths(np.bincount(ids, minlength=5), 14))
    data, checkpoints = codes.encode(ids)
    assert codes.decode(data, checkpoints, size).tolist() == ids.tolist()
    assert "".join(f"{int(codes.codes[i]):0{codes.lengths[i]}b}" for i in ids) == "".join(f"{b:08b}" for b in data)[:int(codes.lengths[ids].sum())]


@needs_file
def test_files_hold_the_library_ids_in_order(spark, sf0001, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK", 5000)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(4)
    signs = "abcdeEF éß́ 　  \n\n\t  ..,'s 12"
    texts: list[str | None] = [None, "", " ", "\n", "a\n\nb\n c  d  x", "<|endoftext|>, it's <|endoftext|>.", "word " * 9000]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randint(1, 300))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows = [(i * 7 - 90, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rng.sample(rows, len(rows))], "doc_id long, text string, ids int").repartition(5)
    index = token_files.write_tokens(token_files.tokenized(docs, TOKENIZER, 0), "<u2")
    assert index.count() > 5
    got = {r.id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(index).collect()}
    start = 0
    for doc, text in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[doc] == (start, expected), text
        start += len(expected)
    assert len(got) == len(rows)


@needs_file
def test_missing_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one"), (3, "two"), (3, "two"), (None, None)], "doc_id long, text string")
    tokens = token_files.tokenized(docs, TOKENIZER, 0)
    rows = sorted(token_files.read_tokens(token_files.write_tokens(tokens, "<u2")).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [None, None, 3, 3]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert token_files.read_tokens(token_files.write_tokens(tokens.limit(0), "<u2")).collect() == []
