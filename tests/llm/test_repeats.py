"""Repeated passages against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tiffin.llm.repeats import remove_repeats


def brute_force(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), spans))
    return out


def made_up_texts(length: int) -> list[str | None]:
    """Invented texts with copies, shared passages at odd places, accents, runs of one letter, nulls."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (8, 40, 60, 200)]
    texts: list[str | None] = [None, "", "short", prose(300)]
    texts += [prose(rng.randint(0, 90)) + rng.choice(passages) + prose(rng.randint(0, 90)) for _ in range(60)]
    texts += [texts[3], texts[7], texts[7], "a" * (length * 3), "a" * (length + 1), "b" * length]
    edited = list(texts[3])
    for i in range(0, len(edited), length + 37):
        edited[i] = "#"
    inner = passages[3]
    cut = len(inner) // 3
    return texts + ["".join(edited), inner[cut:], "x" + inner[:cut + length], inner[5:length // 2]]


@pytest.mark.parametrize("length", [200, 90, 20])
def test_equals_brute_force(spark, length):
    texts = made_up_texts(length)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in remove_repeats(docs, length=length).collect()}
    assert got == dict(enumerate(brute_force(texts, length)))


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(150)) + "0123456789" * 9
    docs = spark.createDataFrame([(1, text, 9, "x"), (1, text, 9, "x"), (None, text, 8, "y"), (2, "z" * 150, 7, "z")],
                                 "doc_id long, text string, spans int, kept string")
    rows = remove_repeats(docs, keep=("spans",)).collect()
    assert sorted((r.doc_id or 0, r.spans, r.n_removed) for r in rows) == [(0, 8, 240), (1, 9, 240), (1, 9, 240), (2, 7, 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_cut_characters_go_and_others_stay(spark):
    shared = "0123456789" * 20
    docs = spark.createDataFrame([(1, "aé" + shared), (2, "bé" + shared + "é\ufffd"), (3, "ũ" + shared[:-1]), (4, "caf\ufffd is open")],
                                 "doc_id long, text string")
    rows = remove_repeats(docs, whole_characters=True).select("doc_id", F.col("kept_bytes").cast("string").alias("text")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "a", 2: "bé\ufffd", 3: "", 4: "caf\ufffd is open"}
