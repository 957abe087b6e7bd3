"""Language identification: held-out accuracy, and word labels where a text changes language."""

from __future__ import annotations

import numpy as np
import pytest

from tiffin.llm import languages


def test_held_out_accuracy_and_switches(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = languages.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and len(held_out) > 100
    assert np.mean([r.lang_pred == r.lang for r in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)

    model = languages.fit(*languages.labelled_sample(docs, "text", "lang", 300))
    parts = {lang: next(r.text for r in docs.where(f"lang = '{lang}' and n_chars > 1500").take(1))[:600] for lang in ("en", "fr")}
    mixed = spark.createDataFrame([(1, parts["en"] + " " + parts["fr"], "x"), (2, None, "x"), (3, "123 !?", "x")],
                                  "doc_id long, text string, score string")
    found = {r.doc_id: r for r in languages.identify(mixed, model, words=True).collect()}
    labels, half = found[1].word_langs, len(found[1].word_langs) // 2
    assert labels[:half - 25].count("en") > 0.9 * (half - 25) and labels[half + 25:].count("fr") > 0.9 * (half - 25)
    assert [(found[i].lang_pred, found[i].score) for i in (2, 3)] == [("und", 0.0)] * 2
    assert languages.identify(mixed.limit(0), model).collect() == []


def test_sample_holds_every_language_and_no_copies(spark):
    """A table sorted by language, with one text copied over and over and a rare language at its end."""
    rows = [(f"text {i}", "aa") for i in range(3000)] + [("copy", "bb")] * 1000 + [(f"other {i}", "bb") for i in range(50)] + [("rare", "zz")]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    texts, labels = languages.labelled_sample(docs, "text", "lang", 60)
    assert [labels.count(lang) for lang in ("aa", "bb", "zz")] == [60, 51, 1]
    assert len(set(texts)) == len(texts)
    assert max(int(t.split()[1]) for t, lang in zip(texts, labels) if lang == "aa") > 2000


@pytest.mark.parametrize("block", [1, 2, 3, 64])
def test_marginals_equal_enumeration(monkeypatch, block):
    """Forward-backward against the sum over all label sequences."""
    from itertools import product

    monkeypatch.setattr(languages, "BLOCK", block)
    rng = np.random.default_rng(0)
    scores, steps = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    bounds = np.array([0, 4, 4, 5, 7])
    got = languages.marginals(scores, bounds, steps)
    for low, high in zip(bounds[:-1], bounds[1:]):
        total = np.zeros((high - low, 3))
        for path in product(range(3), repeat=high - low):
            weight = np.exp(sum(scores[low + t, k] for t, k in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
            for t, k in enumerate(path):
                total[t, k] += weight
        np.testing.assert_allclose(got[low:high], total / total.sum(1, keepdims=True).clip(1e-300))


def test_without_labels_every_language_is_unknown(spark):
    from tiffin.llm import languages

    docs = spark.createDataFrame([(1, "some words here"), (2, None)], "doc_id long, text string")
    rows = languages.identify(docs, languages.fit([], []), words=True).collect()
    assert {r.doc_id: (r.lang_pred, r.score, r.word_langs) for r in rows} == {1: ("und", 0, ["und"] * 3), 2: ("und", 0, [])}
