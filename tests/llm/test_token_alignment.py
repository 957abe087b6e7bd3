"""Alignment of two tokenizers against a plain loop over whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tiffin.llm import token_alignment
from tiffin.llm.token_alignment import Fragment, Tokens, align, composed, fragment, token_pair, weighed_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(A), reason="needs the vocabulary files")


def plain_groups(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    signs = {}
    for byte in range(256):  # the library spells every byte by one character
        visible = byte in {*range(33, 127), *range(161, 173), *range(174, 256)}
        signs[chr(byte) if visible else chr(256 + sum(k not in {*range(33, 127), *range(161, 173), *range(174, 256)} for k in range(byte)))] = byte
    out = []
    for text in texts:
        whole = b" " + (text or "").encode()
        left = [(i, bytes(signs[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                 for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text or ""))]
        groups, own, ends = [], ([], []), [0, 0]
        if text and b"".join(s for _, s in left) == whole == b"".join(s for _, s in right):
            left, right = left[::-1], right[::-1]
            while left or right:
                side = 0 if ends[0] <= ends[1] and left else 1
                i, spelled = (left, right)[side].pop()
                own[side].append(i)
                ends[side] += len(spelled)
                if ends[0] == ends[1]:
                    groups.append(own)
                    own = ([], [])
        out.append(groups)
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(12)
    signs = ["the", "tion", "Straße", " ", " ", "  ", "\n", "é", "日本", "123", ".", ",", "'s", "<|endoftext|>", "<s>", "x" * 9, "\t", "😀"]
    texts = [None, "", " ", "a", "has ▁ inside", "   lead", "trail   ", "<0x0A>"]
    return texts + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 90))) for _ in range(150)]


@pytest.mark.parametrize("range_bytes", [1 << 20, 40, 7])
def test_equals_plain_loop_also_over_ranges(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(token_alignment, "FAN", 3)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    got = {r.id: r for r in align(docs, A, B, keep_groups=True, range_bytes=range_bytes).collect()}
    for i, groups in enumerate(plain_groups(texts)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert got[i].groups.decode() == text, texts[i]
        assert got[i].groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert (got[i].n_a, got[i].n_b, got[i].n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert dict(zip(got[i].links, got[i].times)) == Counter(a[-1] << 32 | b[-1] for a, b in groups)


def test_composing_is_associative():
    pair, rng = token_pair(A, B), random.Random(3)
    for _ in range(200):
        ends = [np.unique([rng.randint(1, 60) for _ in range(rng.randint(0, 25))] + [60]) for _ in range(2)]
        cuts = [sorted(rng.randint(0, 60) for _ in range(3)) for _ in range(2)]
        parts = []
        for k in range(4):
            own = []
            for side in range(2):
                low, high = ([0, *cuts[side]])[k], ([*cuts[side], 60])[k]
                found = ends[side][(ends[side] > low) & (ends[side] <= high)]
                own += [found % 50, found]
            parts.append(fragment(pair, Tokens(*own)))
        # Cuts may differ between the sides, so a common end can join tokens of different parts only when they are adjacent.
        if all(max(c[k] for c in cuts) <= min(c[k + 1] for c in cuts) for k in range(2)):
            a, b, c, d = parts
            join = lambda x, y: composed(pair, x, y)
            ways = [join(join(join(a, b), c), d), join(a, join(b, join(c, d))), join(join(a, b), join(c, d)),
                    join(join(Fragment(Tokens()), join(a, join(b, c))), d)]
            shown = [(w.groups, w.links.tolist(), [x.tolist() for x in (*w.head.arrays(), *w.tail.arrays())]) for w in ways]
            assert all(w == shown[0] for w in shown)


@pytest.mark.parametrize("common_pairs", [0, 20, 1 << 18])
def test_links_are_weighed_by_the_whole_corpus(spark, common_pairs):
    texts = made_up_texts() * 2
    groups = plain_groups(texts)
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    aligned = align(docs, A, B).drop("groups")
    aligned = spark.createDataFrame(aligned.collect(), aligned.schema)
    got = {r.id: (r.n_best, r.count_sum) for r in weighed_links(aligned, common_pairs).collect()}
    assert got == {i: (sum(counts[a[-1], b[-1]] == best[b[-1]] for a, b in own), sum(counts[a[-1], b[-1]] for a, b in own))
                   for i, own in enumerate(groups)}


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "twice it is"), (1, "twice it is"), (None, "none")], "doc_id long, text string")
    assert sorted((r.id or 0, r.n_groups > 0) for r in align(docs, A, B).collect()) == [(0, True), (1, True), (1, True)]
    assert align(docs.limit(0), A, B).collect() == []
