"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from tiffin.llm import near_duplicates as near
from tiffin.llm.components import connected_components


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def brute_force(texts: list[str | None], percent: int):
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    label = smallest_reachable(links, range(len(sets)))
    return [(len(s), label[i]) for i, s in enumerate(sets)]


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts: chains of ever more edited copies, exact copies, short and odd ones."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(4000)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three four", "one two three four five",
                               "a\xa0b c", "a b c"]
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([12, 80, 300]))
        for _ in range(12):
            texts.append(" ".join(text))
            if rng.random() < 0.8:
                text = list(text)
                for _ in range(max(1, len(text) // 90)):
                    text[rng.randrange(len(text))] = rng.choice(words)
    texts += texts[20:25] + [(texts[30] or "").upper().replace(" ", "\t")]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, block", [(80, 512), (85, 4)])
def test_equals_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(near, "BLOCK", block)
    texts = made_up_texts(percent)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs, percent=percent).collect()}
    assert got == dict(enumerate(brute_force(texts, percent)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join("w%d" % i for i in range(50))
    docs = spark.createDataFrame([(2, text, 1), (2, text, 1), (None, text, 2), (3, None, 3), (1, "other words", 4)],
                                 "doc_id long, text string, node int")
    rows = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near.near_duplicates(docs).collect())
    assert rows == [(0, 2, False), (1, 1, True), (2, 2, True), (2, 2, True), (3, 3, True)]
    assert near.near_duplicates(docs.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    names = rng.sample(range(10**6), 300)
    links = list(zip(names[:80], names[1:80])) + [(names[100], n) for n in names[101:180]] + [(names[5], names[5])]
    frame = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    expected = smallest_reachable(links, {n for link in links for n in link})
    assert got == expected
