from collections import Counter

import pytest
from pyspark.sql import functions as F

from airshed.operators.importance import importance_ranking, permutation_importance, permuted_values
from airshed.operators.splits import hash_rank


def table(spark, n=60):
    rows = [(i, float(i % 7), float((i * 13) % 11), float(i % 5), 2.0 * (i % 7) + 1.0) for i in range(n)]
    return spark.createDataFrame(rows, "row_index long, a double, b double, c double, ozone double")


def scorer(df):
    return df.withColumn("predicted", 2.0 * F.col("a") + 1.0 + 0.0 * F.col("c"))


def test_permutation_keeps_values(spark):
    df = table(spark)
    perm = permuted_values(df, ["a", "b"]).collect()
    for f in ("a", "b"):
        got = Counter(r["value"] for r in perm if r["feature"] == f)
        assert got == Counter(r[f] for r in df.collect())
        assert len({r["row_index"] for r in perm if r["feature"] == f}) == 60


def test_ignored_features_give_zero(spark):
    imp = {r["feature"]: r["inc_mse"] for r in permutation_importance(table(spark), ["a", "b", "c"], scorer).collect()}
    assert imp["b"] == 0.0 and imp["c"] == 0.0
    assert imp["a"] > 0


def test_ranking(spark):
    imp = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", 0.0), ("d", 2.5)], "feature string, inc_mse double")
    labels = spark.createDataFrame([("a", "Alpha"), ("d", "Delta")], "feature string, display_name string")
    got = [(r["rank"], r["feature"], r["display_name"]) for r in importance_ranking(imp, labels).orderBy("rank").collect()]
    assert got == [(1, "d", "Delta"), (2, "a", "Alpha"), (3, "b", "b"), (4, "c", "c")]
    assert importance_ranking(imp, labels, top=2).count() == 2


def test_repeatable(spark):
    a = sorted(permuted_values(table(spark), ["a"]).collect())
    b = sorted(permuted_values(table(spark).repartition(5), ["a"]).collect())
    assert a == b


def test_ranks_do_not_depend_on_the_size_of_buckets(spark):
    ids = table(spark, 500).select(F.when(F.col("row_index") % 50 > 0, F.col("row_index")).alias("row_index"), "c")
    df = ids.unionAll(ids.where("row_index < 99"))
    ranks = [sorted(hash_rank(df, by=["c"], **size).select("c", "rank", F.coalesce("row_index", F.lit(-1))).collect())
             for size in ({}, {"rows_per_bucket": 7})]
    assert ranks[0] == ranks[1] and len(ranks[0]) == df.count()


def test_donors_of_a_rank_are_ranked_in_one_task(spark):
    df = table(spark, 500)
    ranked = hash_rank(df.select("row_index", "c"), by=["c"], rows_per_bucket=50)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    # Rows are moved once, by ranges of their hash, before the hash becomes a column.
    moved = plan[plan.index("Exchange rangepartitioning"):]
    assert "AS _h" in plan[:plan.index(moved)] and "AS _h" not in moved.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning(_b" not in plan.split("BroadcastExchange")[0]
