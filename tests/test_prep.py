import pytest
from pyspark.sql import functions as F

from airshed.operators import prep as P


def test_minmax_examples(spark):
    train = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0)], "a double, b double")
    state = P.scaler_state(P.minmax_stats(train, ["a", "b"]))
    assert state == {"a": (0.0, 10.0), "b": (5.0, 5.0)}
    new = spark.createDataFrame([(20.0, 7.0)], "a double, b double")
    row = P.minmax_scale(new, state, ["a", "b"]).first()
    assert row["a"] == 2.0 and row["b"] == 2.0
    on_train = P.minmax_scale(train, state, ["a", "b"]).collect()
    assert all(0.0 <= r["a"] <= 1.0 and r["b"] == 0.0 for r in on_train)


def test_extreme_weights(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "ozone double")
    out, t = P.extreme_weights(df)
    assert t == pytest.approx(97.03)
    assert out.where(F.col("weight") == 3.0).count() == 3
    flat, t2 = P.extreme_weights(spark.createDataFrame([(4.0,)] * 10, "ozone double"))
    assert t2 == 4.0 and flat.where(F.col("weight") == 3.0).count() == 0


def test_fold_preprocess_ignores_held_out_rows(spark):
    rows = [(f, float(f * 10 + i), float(i)) for f in (1, 2, 3) for i in range(5)]
    df = spark.createDataFrame(rows, "fold int, ozone double, x double")
    base = {(r["held_out"], r["feature"]): r for r in P.fold_preprocess(df, ["x"], 3).collect()}
    changed = df.withColumn("x", F.when(F.col("fold") == 2, F.col("x") * 100).otherwise(F.col("x"))) \
                .withColumn("ozone", F.when(F.col("fold") == 2, F.lit(1e6)).otherwise(F.col("ozone")))
    again = {(r["held_out"], r["feature"]): r for r in P.fold_preprocess(changed, ["x"], 3).collect()}
    assert again[(2, "x")] == base[(2, "x")]
    assert base[(1, "x")]["min_value"] == 0.0 and base[(1, "x")]["max_value"] == 4.0


def test_complement_quantiles_match_direct(spark):
    import numpy as np
    from airshed.operators.quantiles import complement_quantiles
    rng = np.random.default_rng(5)
    rows = [(int(f), float(np.round(v, 1))) for f, v in zip(rng.integers(1, 5, 800), rng.gamma(2.0, 15.0, 800))]
    df = spark.createDataFrame(rows, "fold int, ozone double")
    got = complement_quantiles(df, "ozone", "fold", [1, 2, 3, 4], 0.97)
    slow = complement_quantiles(df, "ozone", "fold", [1, 2, 3, 4], 0.97, max_distinct=1)
    for f in (1, 2, 3, 4):
        want = float(np.quantile([v for g, v in rows if g != f], 0.97))
        assert got[f] == pytest.approx(want, rel=1e-12)
        assert slow[f] == pytest.approx(want, rel=1e-12)
