"""Packing: every id once, gapless sequences within their limits, and exact token ids."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tiffin.llm.packing import END_ID, Limits, Packer, pack

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_file = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the vocabulary file")


def made_up_texts() -> list[str | None]:
    """Invented texts with signs, accents, control strings, combining marks and very long ones."""
    rng = random.Random(8)
    odd = ["", None, " ", "It's don't I'LL", "a.b,c. ,x", "<|endoftext|> <|startoftext|>.", "é .́a ,́ ́b",
           "İSTANBUL ΣΑΣ", "日本 12345", "x1y2", "\x1c\x85  q", "word " * 9000]
    letters = "abcdefghijklmnopqrstuvwxyzABCéèßñ0123456789      ..,,'\"-_()\n"
    return odd + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 900))) for _ in range(200)]


@needs_file
def test_ids_and_sequences(spark, sf0001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = made_up_texts() + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = pack(docs.repartition(3), TOKENIZER).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        own = sorted(pieces[i])
        assert [t for _, ids, _ in own for t in ids] == expected, text
        assert [s for s, _, _ in own] == np.cumsum([0, *(len(ids) for _, ids, _ in own)])[:-1].tolist()
        assert {n for _, _, n in own} == {len(expected)}
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end == 4096 or end & (end - 1) == 0
    assert pack(docs.limit(0), TOKENIZER).collect() == []


@needs_file
def test_many_short_texts_in_one_task(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "CASE WHEN id % 2 = 0 THEN '' END AS text").coalesce(1)
    rows = pack(docs, TOKENIZER).collect()
    assert sorted((r.doc_id, r.start, r.length, r.doc_tokens) for r in rows) == [(i, 0, 1, 1) for i in range(2000)]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 9, 20])
def test_sequences_of_short_texts_need_no_padding(size):
    packer = Packer(Limits(), 0)
    for row in range(3000):
        packer.add(row, size, 0)
        packer.fill(last=False)
    packer.fill(last=True)
    lengths = defaultdict(int)
    for _, _, length, sequence, offset in packer.placed:
        assert offset == lengths[sequence]
        lengths[sequence] += length
    assert sum(lengths.values()) == 3000 * size
    assert all(n == 4096 or n & (n - 1) == 0 for n in lengths.values())


@pytest.mark.parametrize("limits", [Limits(64, 4, 64), Limits(64, 9, 20), Limits(100, 1, 100)])
def test_all_limits_hold_together(limits):
    rng = random.Random(limits.segments)
    packer, texts = Packer(limits, 0), []
    for row in range(300):
        length = rng.choice([1, 3, 30, 63, 64, 65, 400])
        texts.append((length, rng.randint(0, length)))
        packer.add(row, *texts[-1])
        if row % 50 == 49:
            packer.fill(last=False)
    packer.fill(last=True)
    used, seen = defaultdict(lambda: [0, 0, 0]), defaultdict(list)
    for row, start, length, sequence, _ in packer.placed:
        prompt = texts[row][1]
        for k, n in enumerate((length, 1, max(0, start + length - max(start, prompt)))):
            used[sequence][k] += n
        seen[row].append((start, length))
    assert all(t <= limits.tokens and s <= limits.segments and n <= limits.loss for t, s, n in used.values())
    for row, (length, _) in enumerate(texts):
        end = 0
        for start, size in sorted(seen[row]):
            assert start == end
            end += size
        assert end == length
