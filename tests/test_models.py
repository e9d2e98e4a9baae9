import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators import metrics as M
from airshed.plans import boosting as B
from airshed.plans import crossval
from airshed.plans.crossval import oof_predict
from airshed.operators import splits as S

TINY = C.Budget(max_rounds=6, patience=2, n_trials=2)
FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    n = 400
    a, b, c = rng.uniform(0, 1, n), rng.uniform(0, 1, n), rng.uniform(0, 1, n)
    y = 40 * a + 5 * np.sin(6 * b) + rng.normal(0, 1, n)
    data = [(i, float(a[i]), float(b[i]), float(c[i]), float(y[i]), 1.0, f"s{i % 12}") for i in range(n)]
    return spark.createDataFrame(data, "row_index long, a double, b double, c double, ozone double, weight double, station_key string").persist()


def test_patience_rule():
    assert B.patience_rule([5, 4, 3, 3.5, 3.6, 3.7], 2) == (3, 5)
    assert B.patience_rule([5, 4, 3, 2], 2) == (4, None)
    assert B.patience_rule([3, 3, 3], 2) == (1, 3)


def test_fit_beats_mean_and_reloads(spark, rows, tmp_path):
    model = B.fit(rows, FEATURES, C.DEFAULT_TREE_PARAMS.replace(learning_rate=0.3), 5, TINY)
    scored = B.predict(model, rows).withColumn(M.OBSERVED, F.col("ozone"))
    m = M.regression_metrics(scored).first()
    assert m["r2"] > 0.5
    assert all(math.isfinite(r[0]) for r in scored.select(M.PREDICTED).collect())
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel
    again = B.predict(PipelineModel.load(path), rows.repartition(3)).select("row_index", F.col(M.PREDICTED).alias("p2"))
    joined = scored.join(again, "row_index").where(F.col(M.PREDICTED) != F.col("p2"))
    assert joined.count() == 0


def test_early_stopping_laws(spark, rows):
    train = rows.where(F.col("row_index") % 5 != 0)
    val = rows.where(F.col("row_index") % 5 == 0)
    model, stop = B.fit_early_stopped(train, val, FEATURES, C.DEFAULT_TREE_PARAMS.replace(learning_rate=0.3), TINY)
    assert 1 <= stop.best_round <= 6
    assert stop.rounds_grown <= min(6, stop.best_round + TINY.patience)
    assert stop.validation_rmse == min(stop.curve)
    assert B.tree_count(model) == stop.best_round

    whole = B.fit(train, FEATURES, C.DEFAULT_TREE_PARAMS.replace(max_depth=3), 5)
    three = B.fit(train, FEATURES, C.DEFAULT_TREE_PARAMS.replace(max_depth=3), 3)
    cut = B.first_trees(whole, 3)
    assert B.predict(cut, val).select(M.PREDICTED).collect() == B.predict(three, val).select(M.PREDICTED).collect()


def test_tuning_and_best_trial(spark, rows):
    train = rows.where(F.col("row_index") % 5 != 0)
    val = rows.where(F.col("row_index") % 5 == 0)
    trials = B.tune(train, val, FEATURES, 2, TINY)
    assert [t["number"] for t in trials] == [0, 1]
    assert all(5 <= t["max_depth"] <= 18 and 0.01 <= t["learning_rate"] <= 0.12 for t in trials)
    best, params = B.best_trial(trials)
    assert best["value"] == max(t["value"] for t in trials)
    assert params.n_estimators == best["best_iteration"] + 1
    none, defaults = B.best_trial([])
    assert none is None and defaults.n_estimators == 1200


def test_oof_scores_each_row_once(spark, rows, tmp_path):
    folded = S.spatial_folds(rows, 3)
    out = oof_predict(folded, FEATURES, C.DEFAULT_TREE_PARAMS.replace(n_estimators=3), 3, str(tmp_path / "oof"), TINY, "ozone")
    got = out.collect()
    assert len(got) == 400 == len({r["row_index"] for r in got})
    folds = {r["row_index"]: r["fold"] for r in folded.collect()}
    assert all(folds[r["row_index"]] == r["fold"] for r in got)
    again = oof_predict(folded, FEATURES, C.DEFAULT_TREE_PARAMS.replace(n_estimators=3), 3, str(tmp_path / "oof"), TINY, "ozone")
    assert sorted(again.collect()) == sorted(got)


@pytest.mark.parametrize("stop_while", ["growing", "saving"])
def test_a_stopped_fit_gives_the_unbroken_model(spark, rows, scratch_dir, monkeypatch, stop_while):
    params = C.DEFAULT_TREE_PARAMS.replace(max_depth=3)
    train, val = rows.where("row_index % 5 != 0"), rows.where("row_index % 5 = 0")
    whole, curve = B.grow(train, FEATURES, params, 7, val, save_every=3)

    # The third save or the eighth tree (with the constant that comes first) fails once.
    real, calls = (B.mark_complete, []) if stop_while == "saving" else (B.row_hash, [])

    def fail(*args):
        calls.append(args)
        if len(calls) == (3 if stop_while == "saving" else 5):
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(B, real.__name__, fail)
    with pytest.raises(KeyboardInterrupt):
        B.grow(train, FEATURES, params, 7, val, save_every=3, saved=scratch_dir)
    before = len(calls)
    again, curve_again = B.grow(train.repartition(5), FEATURES, params, 7, val, save_every=3, saved=scratch_dir)
    if stop_while == "growing":
        assert len(calls) - before == 4
    assert curve_again == curve and len(curve) == 7 and B.tree_count(again) == 7
    scores = [{r["row_index"]: r[M.PREDICTED] for r in B.predict(m, rows).collect()} for m in (whole, again)]
    assert scores[0] == scores[1]

    # Other rows under the same folder start afresh; fewer trees come from the saved ones.
    few, _ = B.grow(train, FEATURES, params, 2, val, saved=scratch_dir)
    assert B.predict(few, val).select(M.PREDICTED).collect() == B.predict(B.first_trees(whole, 2), val).select(M.PREDICTED).collect()
    other, _ = B.grow(train.where("row_index > 50"), FEATURES, params, 1, val, saved=scratch_dir)
    assert B.predict(other, val).select(M.PREDICTED).collect() != B.predict(B.first_trees(whole, 1), val).select(M.PREDICTED).collect()


def test_running_error_is_that_of_the_model(spark, rows):
    train, val = rows.where("row_index % 5 != 0"), rows.where("row_index % 5 = 0")
    model, curve = B.grow(train, FEATURES, C.DEFAULT_TREE_PARAMS, 4, val)
    for n in (1, 4):
        error = B.predict(B.first_trees(model, n), val).agg(F.sqrt(F.avg((F.col("ozone") - F.col(M.PREDICTED)) ** 2))).first()[0]
        assert curve[n - 1] == pytest.approx(error, rel=1e-12)


def test_partitioning_does_not_change_the_model(spark):
    rows = [(i, float(i % 17), float(i % 5), float(i % 17 + 2 * (i % 5)), 1.0) for i in range(400)]
    df = spark.createDataFrame(rows, "row_index long, a double, b double, ozone double, weight double")
    params = C.DEFAULT_TREE_PARAMS.replace(max_depth=3, min_child_weight=1)
    got = []
    for parts in (2, 5):
        model = B.fit(df.repartition(parts), ["a", "b"], params, 5)
        got.append({r["row_index"]: r["predicted"] for r in B.predict(model, df).collect()})
    assert got[0] == got[1]


def test_folds_are_reused_only_for_the_same_rows(spark):
    df = spark.range(50).selectExpr("id AS row_index", "CAST(id % 5 + 1 AS INT) AS fold", "CAST(id AS DOUBLE) AS ozone", "1.0D AS a")
    stamp = crossval.work_stamp(df, ["a"], 5)
    assert stamp == crossval.work_stamp(df.repartition(7), ["a"], 5)
    assert len({stamp, crossval.work_stamp(df.limit(40), ["a"], 5), crossval.work_stamp(df, ["a"], 4)}) == 3
