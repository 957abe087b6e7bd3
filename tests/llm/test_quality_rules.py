"""Quality rules against a plain Python count."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tiffin.llm.quality_rules import RULES, cascade_order, base_counts, judged


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= set(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 20 or 100 * len(covered) > 30 * n)


def made_up_texts() -> list[str | None]:
    """Invented texts with repeats at every distance, odd blanks and symbols."""
    rng = random.Random(1)
    texts: list[str | None] = [None, "", " \t\n\n ", "one", " lead and trail \x0b\f\r", "a b c d e f g h", "a " * 50,
                               "é\xa0ß 　x\n　\n　", "#*$% & <|>\n\n#*$% & <|>\n"]
    for _ in range(80):
        words = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(5, 120))]
        part = words[3:rng.randint(8, 30)]
        texts.append("".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words + part * rng.randint(0, 3) + words[:9]))
    return texts


def test_base_counts_equal_plain_counts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in base_counts(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_reject_junk_and_keep_prose_in_any_order(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(90))
    junk = ["x1 " + " ".join(str(i) for i in range(60)), prose + " " + "=" * 60,
            " ".join(f"w{i} # |" for i in range(50)), prose[:200] + "\nsame line here" * 3 + "\nend"]
    docs = spark.createDataFrame([(0, prose, 5), (9, None, 5), *((i + 1, t, 5) for i, t in enumerate(junk))],
                                 "doc_id long, body string, n_words int")
    out = {r.doc_id: (r.kept, r.base_failed) for r in judged(docs, "body").collect()}
    assert out[0] == (True, False) and out[9] == (False, True)
    assert all(not out[i + 1][0] for i in range(len(junk)))
    assert judged(docs.limit(0), "body").collect() == []
    rules = {name: rule(F.col("body")) for name, rule in RULES.items()}
    assert sorted(cascade_order(base_counts(docs, "body"), rules)) == sorted(RULES)


def test_length_rulers_and_scripts_reject_no_clean_text(spark):
    """Invented texts: a long one of 2,000 different words, one with a ruler, and lines of Chinese characters."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijkl") for _ in range(6)) for _ in range(2000)]
    long = " ".join(rng.choice(words) for _ in range(30_000))
    han = "\n".join("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(40)) for _ in range(30))
    few = " ".join(rng.choice(words[:60]) for _ in range(30_000))
    docs = spark.createDataFrame([("long", long), ("ruler", long[:3000] + "\n" + "-" * 50 + "\n" + long[3000:6000]), ("han", han),
                                  ("few", few), ("glued", han.translate({n: "x" + chr(97 + n % 26) for n in range(0x4E00, 0x9001)}))],
                                 "name string, text string")
    assert {r.name for r in judged(docs).where("kept").collect()} == {"long", "ruler", "han"}
