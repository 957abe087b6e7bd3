"""Repeated line runs against a plain search of every window of lines."""

from __future__ import annotations

import random

import pytest

from tiffin.llm.line_runs import remove_repeated_lines


def brute_force(texts: list[str | None], size: int, words: int = 50) -> list[tuple]:
    lines = [None if t is None else t.split("\n") for t in texts]
    places: dict[tuple, list[tuple[int, int]]] = {}
    for i, own in enumerate(lines):
        for n in range(1, size + 1):
            for j in range(len(own or []) - n + 1):
                if n == size or len(" ".join(own[j:j + n]).split()) >= words:
                    places.setdefault(tuple(own[j:j + n]), []).append((i, j))
    first, later, long = set(), set(), set()
    for run, found in places.items():
        for n, (i, j) in enumerate(found if len(found) > 1 else []):
            (later if n else first).update((i, j + k) for k in range(len(run)))
            if n and len(" ".join(run).split()) >= words:
                long.update((i, j + k) for k in range(len(run)))
    gone = later - first | long
    out = []
    for i, own in enumerate(lines):
        kept = None if own is None else "\n".join(line for j, line in enumerate(own) if (i, j) not in gone)
        out.append((len(own or []), sum(1 for g in gone if g[0] == i), kept))
    return out


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_equals_brute_force(spark, size):
    rng = random.Random(size)
    runs = [[f"line {rng.randint(0, 9)}" for _ in range(rng.randint(1, 12))] for _ in range(8)]
    texts: list[str | None] = [None, "", "\n\n\n\n", "same\n" * 9]
    for _ in range(40):
        own = [line for _ in range(3) for line in ([f"only {rng.random()}"] * rng.randint(0, 2) + rng.choice(runs))]
        texts.append("\n".join(own))
    texts += texts[5:9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string")
    rows = remove_repeated_lines(docs.repartition(3), min_lines=size, least_words=0).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in rows} == dict(enumerate(brute_force(texts, size)))


@pytest.mark.parametrize("size", [3, 5])
def test_short_runs_of_many_words(spark, size):
    rng = random.Random(size)
    lines = [" ".join(f"w{n}" for _ in range(rng.choice([1, 4, 8, 12]))) for n in range(12)]
    texts = ["\n".join(rng.choice(lines) if rng.random() < 0.8 else f"only {rng.random()}" for _ in range(9)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = remove_repeated_lines(docs.repartition(3), min_lines=size, min_words=12).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in rows} == dict(enumerate(brute_force(texts, size, 12)))


def test_one_long_line_in_documents_that_differ(spark):
    spaced, unspaced = " ".join(f"word{n}" for n in range(50)), "".join(chr(0x4E00 + n) for n in range(100))
    docs = spark.createDataFrame([(1, f"a\n{spaced}\nb"), (2, f"c\n{spaced}"), (3, unspaced), (4, f"d\n{unspaced}\ne"),
                                  (5, spaced[7:]), (6, f"f\n{spaced[7:]}")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert texts == {1: f"a\n{spaced}\nb", 2: "c", 3: unspaced, 4: "d\ne", 5: spaced[7:], 6: f"f\n{spaced[7:]}"}


def test_short_ends_of_different_programs_stay(spark):
    ending = "    }\n  }\n}\n"
    docs = spark.createDataFrame([(1, "int one() {\n" + ending, "x"), (2, "\n\n\n\nint two() {\n" + ending, "y")],
                                 "doc_id long, text string, _id string")
    assert [tuple(r)[:3] for r in remove_repeated_lines(docs).orderBy("doc_id").collect()] == [tuple(r) for r in docs.collect()]


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a\nb\nc\nd"
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (1, "b\nc\nd"), (4, text)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs, least_words=0).collect())
    assert rows == [(0, ""), (1, "b\nc\nd"), (2, "a\nb\nc"), (2, "a\nb\nc"), (4, "")]
    assert remove_repeated_lines(docs.limit(0)).collect() == []
