"""Exact and near duplicates and repeated passages against brute force on small rows."""

import hashlib
import random

import pytest

from airshed.llm import exact_duplicates, near_duplicates, substrings

SCHEMA = "doc_id long, text string, group_id string, bucket int"


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared passages, empty, null and long ones."""
    base, other, passage = _words(1, 120), _words(2, 90), _words(3, 30)
    edited = [*base[:60], "changed", *base[61:]]
    texts = {1: base, 2: edited, 3: [w.upper() for w in base], 4: other, 5: other[:45] + _words(5, 50),
             6: _words(6, 40) + passage + _words(7, 40), 7: passage + _words(8, 500), 8: ["one", "two"], 9: ["one", "two"],
             10: _words(9, 12), 11: ["same"] * 400, 12: _words(10, 20000)}
    made = [(i, " ".join(w), "x", 1) for i, w in texts.items()]
    return [*made, (13, "", None, None), (14, None, None, None), (15, " \n\t", "y", 2), (16, "Ünï \n ünï", None, 3)]


def _grams(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_match_all_pairs(spark, rows):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets, group = {r[0]: _grams(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert {k: r.group_id for k, r in got.items()} == group
    assert got[8].n_links == 1 and got[13].n_links == 0


@pytest.mark.parametrize("block", [1000, 1])
def test_links_match_all_pairs(spark, monkeypatch, block):
    """Made-up copies of one text with one or two words changed, some of them twice."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", 50)
    base, texts = _words(20, 120), []
    for i in range(12):
        edited = list(base)
        for at in range(i % 3):
            edited[7 * i + 30 * at + 3] = f"changed{i}"
        texts.append(" ".join(edited))
    rows = [(i, t, None, None) for i, t in enumerate([*texts, texts[4], " ".join(_words(21, 80))])]
    got = {r.doc_id: r.n_links for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = {r[0]: _grams(r[1]) for r in rows}
    similar = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    want = {a: sum(a != b and similar(a, b) for b in sets) for a in sets}
    assert got == want and 2 < min(want[i] for i in range(13)) < max(want.values())


def test_one_document_of_each_group_stays(spark, rows):
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "group_id", "bucket"]
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {2, 3, 9}


def test_banding_reaches_the_recall():
    bands, size = near_duplicates.banding(0.8, 0.999)
    assert 1 - (1 - 0.8**size) ** bands >= 0.999 and bands * size <= near_duplicates.MOST_HASHES


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_groups(spark, rows, keep, best):
    got = {r.doc_id: r for r in exact_duplicates.duplicate_groups(spark.createDataFrame(rows, SCHEMA), keep=keep).collect()}
    lower = {r[0]: (r[1] or "").encode().lower() for r in rows}
    for i, text in lower.items():
        same = [k for k, t in lower.items() if t == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best(same), len(same), i == best(same))
        assert got[i].text_sha256 == hashlib.sha256(text).hexdigest()


def test_repeated_rows_stay_once(spark):
    rows = [(1, "one text", "x", 1), (1, "one text", "x", 1), (2, "One text", "x", 1), (3, "other", None, None)]
    kept = exact_duplicates.without_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3] and kept.columns == ["doc_id", "text", "group_id", "bucket"]


def test_repeated_passages_match_brute_force(spark, rows):
    got = {r.doc_id: r for r in substrings.remove_repeated(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen = {}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        for w in windows:
            seen.setdefault(w, i)
        # A passage that one document repeats itself is not removed from it.
        gone = {k + j for k, w in enumerate(windows) if seen[w] < i for j in range(13)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), kept)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert exact_duplicates.duplicate_groups(empty).count() == 0
    assert substrings.remove_repeated(empty).count() == 0
