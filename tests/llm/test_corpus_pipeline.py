"""The corpus pipeline leaves clean documents alone and drops what its stages are for."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tiffin.llm.packing import word_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Texts made up for this test.
HINDI = ("मानसून की पहली बारिश के साथ ही किसान अपने खेतों में धान की रोपाई शुरू कर देते हैं और गाँव के बच्चे कागज़ की नावें "
         "बनाकर पानी से भरी गलियों में तैराते हैं")
MALAYALAM = ("മഴക്കാലം തുടങ്ങുമ്പോൾ പുഴകൾ നിറഞ്ഞൊഴുകുന്നു കർഷകർ പാടത്ത് വിത്ത് വിതയ്ക്കുന്നു കുട്ടികൾ കടലാസ് തോണികൾ ഉണ്ടാക്കി "
             "വെള്ളത്തിൽ ഒഴുക്കുന്നു അമ്മമാർ ചൂടുള്ള ചായ ഉണ്ടാക്കി എല്ലാവർക്കും നൽകുന്നു വൈകുന്നേരം ഞങ്ങൾ വീട്ടിൽ ഒത്തുകൂടി കഥകൾ പറയുന്നു")
PROGRAMS = ["""int total(const int *values, int count) {
  int sum = 0;
  for (int i = 0; i < count; i++) {
    if (values[i] > 0) {
      sum += values[i];
    }
  }
  return sum;
}
""", """void clear(struct table *rows, int wanted) {
  for (int k = 0; k < rows->size; k++) {
    while (rows->cells[k].owner == wanted) {
      if (!release(&rows->cells[k])) {
        warn("cell is still in use");
      }
    }
  }
}
"""]


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(words))


def run_stages(spark, rows: list[tuple], upto: int) -> list:
    docs = spark.createDataFrame([(i, t, "xx", "made up", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:upto]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    return sorted((r.doc_id or 0, r.text, r.n_chars) for r in docs.collect())


def test_clean_documents_come_out_unharmed(spark):
    clean = [(1, HINDI), (2, MALAYALAM), (3, PROGRAMS[0]), (4, PROGRAMS[1]), (5, "The caf\ufffd is open. " + prose(1)),
             (6, prose(2)), (6, prose(3)), (None, prose(4)), (None, prose(5))]
    assert run_stages(spark, clean, 4) == sorted((i or 0, t, len(t)) for i, t in clean)


def test_copies_junk_and_passages_go(spark):
    passage, text = prose(7, 70), prose(8)
    rows = [(1, text), (2, text), (3, text + " end"), (4, None), (5, "#$% " * 40), (6, prose(9) + passage), (7, prose(10) + passage), (1, text)]
    assert run_stages(spark, rows, 4) == sorted((i, t, len(t)) for i, t in [(1, text), (6, prose(9)), (7, prose(10))])


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the vocabulary file")
def test_last_stage_packs_every_token(spark):
    docs = spark.createDataFrame([(1, HINDI), (2, PROGRAMS[0]), (3, None)], "doc_id long, text string")
    pieces = corpus_pipeline.STAGES[4][1](spark, docs, "").collect()
    expected = {i: len(word_tokens(TOKENIZER).tokenizer.encode(t, add_special_tokens=False).ids) + 1
                for i, t in ((1, HINDI), (2, PROGRAMS[0]), (3, ""))}
    assert {i: sum(p.length for p in pieces if p.doc_id == i) for i in expected} == expected
