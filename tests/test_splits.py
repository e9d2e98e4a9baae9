import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airshed.operators import splits as S


def ids(spark, n):
    return spark.range(n).withColumnRenamed("id", "row_index")


@pytest.mark.parametrize("n,expected", [(10, (8, 1, 1)), (101, (80, 10, 11)), (1000, (800, 100, 100))])
def test_holdout_sizes(spark, n, expected):
    assert S.holdout_sizes(n) == expected
    got = Counter(r[0] for r in S.holdout_split(ids(spark, n)).select("split").collect())
    assert (got["train"], got["validation"], got["test"]) == expected


def test_holdout_independent_of_partitioning(spark):
    a = {r[0]: r[1] for r in S.holdout_split(ids(spark, 500)).collect()}
    b = {r[0]: r[1] for r in S.holdout_split(ids(spark, 500).repartition(7)).collect()}
    assert a == b


def test_hash_rank_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_BUCKET", 16)
    ranked = S.hash_rank(ids(spark, 1000), 42, "x")
    ranks = sorted(r[0] for r in ranked.select("rank").collect())
    assert ranks == list(range(1, 1001))
    monkeypatch.setattr(S, "ROWS_PER_BUCKET", 2_000_000)
    again = {r[0]: r[1] for r in S.hash_rank(ids(spark, 1000), 42, "x").collect()}
    assert again == {r[0]: r[1] for r in ranked.collect()}


def test_random_fold_sizes(spark):
    got = Counter(r[0] for r in S.random_folds(ids(spark, 23), 10).select("fold").collect())
    assert [got[f] for f in range(1, 11)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_exact_sample(spark):
    df = ids(spark, 300)
    s = [r[0] for r in S.exact_sample(df, 50).collect()]
    assert len(s) == 50 == len(set(s))
    assert S.exact_sample(df, 300).count() == 300
    assert S.exact_sample(df, None).count() == 300


def test_temporal_blocks(spark):
    import datetime as dt
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(23)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "row_index long, reading_date date")
    blocks = {r["reading_date"]: r["fold"] for r in S.date_blocks(df, 10).collect()}
    sizes = Counter(blocks.values())
    assert [sizes[f] for f in range(1, 11)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    ordered = [blocks[d] for d in days]
    assert ordered == sorted(ordered)
    with pytest.raises(ValueError):
        S.date_blocks(df.limit(5), 10)


def one_by_one(sizes, k):
    """The greedy rule on single groups: {(size, number among its size): fold}."""
    load, out = [0] * k, {}
    for size, m in sorted(sizes, reverse=True):
        for g in range(m):
            fold = load.index(min(load))
            load[fold] += size
            out[size, g] = fold + 1
    return out


def test_greedy_turns():
    rng = random.Random(3)
    cases = [([(n, 1) for n in (5, 4, 3, 2, 1)], 2), ([(1000, 1), (7, 300), (2, 50)], 4), ([(3, 10)], 10)]
    cases += [([(n, rng.randint(1, 40)) for n in rng.sample(range(1, 60), 6)], rng.randint(1, 6)) for _ in range(200)]
    for sizes, k in cases:
        turns = S.greedy_turns(sizes, k)
        got = {}
        for size, m in sizes:
            for g in range(m):
                _, first, folds = max((t for t in turns if t[0] == size and t[1] <= g), key=lambda t: t[1])
                got[size, g] = folds[(g - first) % len(folds)]
        assert got == one_by_one(sizes, k)
        assert len(turns) <= k * len(sizes)
    with pytest.raises(ValueError):
        S.greedy_turns([(1, 1)], 2)


def test_spatial_folds_balance_rows(spark):
    """Groups of 5, 4, 3, 2 and 1 rows make folds of 8 and 7."""
    df = spark.createDataFrame([(i, f"g{n}") for n in range(1, 6) for i in range(n)], "row_index long, station_key string")
    assert Counter(r["fold"] for r in S.spatial_folds(df, 2).collect()) == {1: 8, 2: 7}


def test_spatial_folds_keep_groups_whole(spark):
    rows = [(i, f"g{i % 13}") for i in range(200)]
    df = spark.createDataFrame(rows, "row_index long, station_key string")
    out = S.spatial_folds(df, 5).collect()
    per_group = {}
    for r in out:
        per_group.setdefault(r["station_key"], set()).add(r["fold"])
    assert all(len(v) == 1 for v in per_group.values())
    assert {r["fold"] for r in out} == set(range(1, 6))


def test_fold_roles(spark):
    df = spark.createDataFrame([(i, i % 3 + 1) for i in range(9)], "row_index long, fold int")
    roles = S.fold_roles(df, 3).collect()
    assert len(roles) == 27
    assert sum(r["role"] == "validation" for r in roles) == 9
    assert all((r["role"] == "validation") == (r["fold"] == r["held_out"]) for r in roles)
