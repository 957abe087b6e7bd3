"""Fingerprints against the true similarity of word sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.test_near_duplicates import made_up_texts, shingles
from tiffin.llm.fingerprints import likeness, similar_documents, with_fingerprints


def similarity(a: str | None, b: str | None) -> float:
    x, y = shingles(a), shingles(b)
    return len(x & y) / max(1, len(x | y))


def test_likeness_estimates_similarity(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        cut = rng.randint(0, 400)
        rows.append((i, " ".join(words), " ".join(words[:cut] + [f"x{rng.random()}" for _ in range(400 - cut)])))
    rows += [(100, None, ""), (101, "One  two", "one two"), (102, "", "some words"), (103, "a b c d", "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    got = {r.doc_id: r.like for r in with_fingerprints(docs, {"text": "a", "other": "b"})
           .select("doc_id", likeness("a", "b").alias("like")).collect()}
    errors = [abs(got[i] - similarity(a, b)) for i, a, b in rows[:60]]
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.05
    assert (got[100], got[101]) == (1.0, 1.0) and got[102] < 0.1 and got[103] < 0.1
    assert with_fingerprints(docs.limit(0), {"text": "a"}).collect() == []


def test_search_equals_all_pairs(spark):
    texts = made_up_texts(9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    queries = docs.where(F.col("doc_id") % 5 == 0)
    got = {(r.query_id, r.id): round(r.similarity, 9) for r in similar_documents(queries, docs).collect()}
    expected = {(i, j): round(s, 9) for i in range(0, len(texts), 5) for j in range(len(texts))
                if i != j and (s := similarity(texts[i], texts[j])) >= 0.8}
    assert got == expected
