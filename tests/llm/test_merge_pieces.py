"""The agenda encoder against the sentencepiece library on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tiffin.llm.merge_pieces import encode

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    """Invented texts with runs of blanks, rare scripts, control strings and long lines."""
    rng = random.Random(4)
    odd = ["", None, " ", "  ", "a", " a", "a ", "\n", "\n\n a", "<s> </s> <unk> <0x41>", "▁x ▁", "▁  x", "a▁   b ▁▁  ▁ c", "▁▂▃  ▁  ▂▁  ", "tab\tnul\x00", "日本語 テキスト",
           "🙂🙃 é", "....,,,,;;;!!!", "x" * 5000, " " * 300, "https://a.b/c?d=e&f=1234567890", "\r\n\x0b\x85 "]
    letters = "abcdefghijklmnopqrstuvwxyzABCéèßñ0123456789      ..,,'\"-_()\n"
    return odd + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 900))) for _ in range(200)]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the vocabulary file")
def test_equals_the_library(spark, sf0001):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    real = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts = made_up_texts() + real
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = encode(docs.repartition(4), MODEL, decode=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.decoded == library.decode(expected)
    assert encode(docs.limit(0), MODEL).collect() == []
