"""Spelling variants against brute force, on words made up for the tests."""

import random
import re
import string
import zlib
from collections import Counter

import pytest

from airshed.llm import variants

DOCS = "doc_id long, text string, word string, n int"


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (len(a) == len(b) and a[at + 1 :] == b[at + 1 :] or len(a) + 1 == len(b) and a[at:] == b[at + 1 :])


def _brute_words(rows):
    lower, found = str.maketrans(string.ascii_uppercase, string.ascii_lowercase), Counter()
    for key, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(lower)
            code = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if code % 31 == 0:
                word = word[: code % len(word)] + word[code % len(word) + 1 :]
            if len(word) >= 7:
                found[word] += 1
    return {w: n for w, n in found.items() if n >= 2}


def _brute_groups(words, ratio=10):
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v is not None and words[v] >= ratio * words[w] else None for w, v in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), words[w], len(near[w]), words[form[w]] if form[w] else None) for w in words}


def _rows(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_words_and_slips_of_whole_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices("abcDEé×ÀZ", k=rng.randint(5, 12))) for _ in range(300))) for i in range(40)]
    rows = [*rows, *rows[:5], (None, rows[0][1]), (50, None), (51, ""), (52, "AbĀcdefghi ’abcdefgh1ABCDEFGH abcdefgh"), (53, "xY" * 4000), (54, "xy" * 4000)]
    docs = spark.createDataFrame([(*r, "a clash", 1) for r in rows], DOCS)
    assert {r.word: r.n for r in variants.vocabulary(docs).collect()} == _brute_words(rows)


@pytest.mark.parametrize("words_per_index", [20, 50_000])
def test_groups_match_brute_force(spark, words_per_index):
    rng = random.Random(2)
    words = {"".join(rng.choices("abç", k=rng.randint(7, 10))): 10 ** rng.randint(0, 4) * rng.randint(2, 3) for _ in range(600)}
    # Runs of one letter, chains of forms, ties and a very long word.
    words |= {"x" * 7: 2, "x" * 8: 20, "x" * 9: 200, "x" * 10: 2000, "x" * 300: 5, "x" * 301: 50, "schreiben": 9, "schreibem": 90, "schreibex": 90}
    got = _rows(variants.variant_groups(spark.createDataFrame(list(words.items()), "word string, n long"), words_per_index=words_per_index))
    assert got == _brute_groups(words)
    assert got["x" * 7][:2] == ("x" * 8, "x" * 10) and got["schreiben"][0] == "schreibem"


def test_no_words_at_all(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "short words only", None, None)], DOCS)
    for rows in (docs, docs.limit(0)):
        assert _rows(variants.variant_groups(variants.vocabulary(rows))) == {}
