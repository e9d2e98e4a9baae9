"""Tokenizer alignment against a plain walk over the byte ends of both sides."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from airshed.llm import alignment

BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["The cat sat on the unbelievably soft mat.", "Donaudampfschiffahrt, naïveté; el niño", "日本語のテキスト 🙂🙃 zzz", "a  b\n\n\tc   ", "x = foo(bar[1:2])\n" * 50,
         "</s><s>[INST]<|endoftext|><unk>", "a▁b", "null\0byte", "aaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "", None, " ", "The cat sat on the unbelievably soft mat."]


@pytest.fixture(scope="module")
def brute():
    """Per text: both sides' ids, the groups as text and the linked id pairs."""
    known = alignment.load_tokenizers(*(open(p, "rb").read() for p in (BYTE_BPE, PIECES)))
    plain = tokenizers.Tokenizer.from_file(BYTE_BPE)
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    out = []
    for text in TEXTS:
        sides = [plain.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        tokens = [[names[i] for i in ids] for names, ids in zip((known.bytes_a, known.bytes_b), sides, strict=True)]
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            out.append(([], [], "", []))
            continue
        spans = [[(e - len(t), e) for t, e in zip(side, np.cumsum([len(t) for t in side]).tolist(), strict=True)] for side in tokens]
        groups = []
        for cut in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            done = groups[-1][0] if groups else 0
            groups.append((cut, "|".join(",".join(str(i) for i, (_, e) in zip(ids, where, strict=True) if done < e <= cut)
                                         for ids, where in zip(sides, spans, strict=True))))
        links = [(a, b) for a, (s, e) in zip(sides[0], spans[0], strict=True) for b, (t, f) in zip(sides[1], spans[1], strict=True) if s < f and t < e]
        out.append((*sides, ";".join(g for _, g in groups), links))
    return out


@pytest.mark.parametrize("limit", [1_000_000, 5])
def test_alignment_and_its_support(spark, brute, limit):
    # Ids repeat and may be missing; the text column of another table clashes by name only.
    docs = spark.createDataFrame([(i if i < 11 else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    uses = Counter(link for *_, links in brute for link in links)
    best = {b: max(n for (_, c), n in uses.items() if c == b) for _, b in uses}
    want = []
    for i, (a, b, groups, links) in enumerate(brute):
        support = sum(uses[p] == best[p[1]] for p in links), sum(uses[p] for p in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        want.append((i if i < 11 else None, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), *support, digest))
    got = alignment.supported_alignments(docs, BYTE_BPE, PIECES, limit=limit).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(1 for w in want if w[1]) >= 9


def test_groups_are_given_as_text(spark, brute):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert {r.id: r.groups for r in alignment.aligned_tokens(docs, BYTE_BPE, PIECES).collect()} == {i: b[2] for i, b in enumerate(brute)}
    assert alignment.supported_alignments(docs.limit(0), BYTE_BPE, PIECES).count() == 0


def test_common_ends_match_an_intersection():
    rng = np.random.default_rng(3)
    for chance in (0.05, 0.3, 0.9):
        ends_a, ends_b = (np.flatnonzero(rng.random(4000) < chance) + 1 for _ in range(2))
        borders = np.array([1000, 1001, 4001])
        ends_a, ends_b = np.union1d(ends_a, borders), np.union1d(ends_b, borders)
        last = np.searchsorted(ends_a, borders)
        found = alignment.common_ends(ends_a, ends_b, np.append(0, last[:-1] + 1), last)
        assert ends_a[found].tolist() == np.intersect1d(ends_a, ends_b).tolist()
