import math

import numpy as np
import pytest

from airshed.operators import metrics as M
from airshed.operators.density import grid_density, kernel_density
from airshed.operators.quantiles import approx_quantile, exact_quantile
from airshed.operators.splits import exact_sample


def pairs(spark, obs, pred):
    return spark.createDataFrame([(i, float(o), float(p)) for i, (o, p) in enumerate(zip(obs, pred))],
                                 "row_index long, observed double, predicted double")


def test_regression_metrics_example(spark):
    r = M.regression_metrics(pairs(spark, [10, 20, 30, 40], [12, 18, 33, 39])).first()
    assert r["n"] == 4
    assert r["r2"] == pytest.approx(0.964)
    assert r["rmse"] == pytest.approx(2.121320, abs=1e-6)
    assert r["mae"] == pytest.approx(2.0)
    assert r["rse"] == pytest.approx(0.189737, abs=1e-6)
    assert r["rse"] ** 2 == pytest.approx(1 - r["r2"])


def test_constant_target(spark):
    perfect = M.regression_metrics(pairs(spark, [5, 5, 5], [5, 5, 5])).first()
    off = M.regression_metrics(pairs(spark, [5, 5, 5], [6, 6, 6])).first()
    assert perfect["r2"] == 1.0 and perfect["rse"] is None
    assert off["r2"] == 0.0 and off["rse"] is None
    assert M.regression_metrics(pairs(spark, [5], [6])).first()["r2"] is None


def test_fold_metrics_pooled_row(spark):
    df = pairs(spark, [10, 20, 30, 40, 50, 60], [12, 18, 33, 39, 50, 61]).withColumn("fold", (M.F.col("row_index") % 2 + 1).cast("int"))
    rows = {r["fold"]: r for r in M.fold_metrics(df).collect()}
    assert rows[0]["n"] == 6 and rows[0]["fold_label"] == "overall"
    assert rows[1]["n"] == 3 and rows[1]["fold_label"] == "fold_1"
    whole = M.regression_metrics(df).first()
    assert rows[0]["r2"] == pytest.approx(whole["r2"])


def test_calibration_and_range(spark):
    df = pairs(spark, [10, 20, 30, 40], [12, 18, 33, 39])
    line = M.calibration_line(df).first()
    assert line["slope"] == pytest.approx(0.96) and line["intercept"] == pytest.approx(1.5)
    s = M.scatter_summary(df).first()
    assert s["hi"] == pytest.approx(41.9853, abs=1e-4)
    assert s["line_at_hi"] == pytest.approx(1.5 + 0.96 * s["hi"])
    flat = M.calibration_line(pairs(spark, [5, 5, 5], [1, 2, 3])).first()
    assert flat["slope"] is None and flat["intercept"] is None


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.gamma(3.0, 10.0, 5000), 1)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.0, 0.5, 0.97, 0.998, 1.0):
        assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(values, q)), rel=1e-12)
        assert exact_quantile(df, "v", q, local_rows=100) == pytest.approx(float(np.quantile(values, q)), rel=1e-12)
    one_to_hundred = spark.createDataFrame([(float(i),) for i in range(1, 101)], "v double")
    assert exact_quantile(one_to_hundred, "v", 0.97) == pytest.approx(97.03)
    a = approx_quantile(df, "v", 0.97)
    rank = (values <= a).sum()
    assert abs(rank - 0.97 * len(values)) <= 0.001 * len(values) + (values == a).sum()


def test_kernel_density(spark):
    square = pairs(spark, [0, 0, 1, 1], [0, 1, 0, 1])
    got = [r["density"] for r in kernel_density(square).collect()]
    assert got == pytest.approx([0.226136231] * 4, abs=1e-9)
    line = kernel_density(pairs(spark, [0, 1, 2], [0, 1, 2])).collect()
    assert all(r["density"] is None for r in line)


def test_kernel_density_blocks_match_direct_formula(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(40, 10, 300)
    y = x + rng.normal(0, 5, 300)
    got = {r["row_index"]: r["density"] for r in kernel_density(pairs(spark, x, y), block_rows=64).collect()}
    xy = np.vstack([x, y])
    h = np.cov(xy) * len(x) ** (-1.0 / 3.0)
    inv = np.linalg.inv(h)
    d = xy[:, :, None] - xy[:, None, :]
    quad = np.einsum("aij,ab,bij->ij", d, inv, d)
    expect = np.exp(-quad / 2).mean(axis=1) / (2 * math.pi * math.sqrt(np.linalg.det(h)))
    for i, v in enumerate(expect):
        assert got[i] == pytest.approx(v, rel=1e-9)


def test_kernel_density_of_a_random_sample(spark):
    rng = np.random.default_rng(5)
    sample = exact_sample(pairs(spark, rng.normal(40, 10, 300), rng.normal(30, 5, 300)), 100)
    got = kernel_density(sample, block_rows=30).collect()
    assert len(got) == 100
    plain = spark.createDataFrame([r[:3] for r in got], "row_index long, observed double, predicted double")
    want = {r["row_index"]: r["density"] for r in kernel_density(plain).collect()}
    assert {r["row_index"]: r["density"] for r in got} == pytest.approx(want, rel=1e-9)


def test_grid_density_stays_within_its_bound(spark):
    rng = np.random.default_rng(9)
    # A broad cloud, a tight cluster far off, one pair a third of all rows share, and an outlier.
    x = np.concatenate([rng.normal(30, 10, 1500), rng.normal(80, 0.01, 300), np.full(900, 12.5), [400.0]])
    y = np.concatenate([0.8 * x[:1500] + rng.normal(5, 4, 1500), rng.normal(10, 0.01, 300), np.full(900, 14.0), [-50.0]])
    df = pairs(spark, x, y)
    exact = {r["row_index"]: r["density"] for r in kernel_density(df).collect()}
    with_gaps = df.union(spark.createDataFrame([(10**6, None, 1.0), (10**6 + 1, 1.0, None)], df.schema))
    got = {r["row_index"]: r["density"] for r in grid_density(with_gaps).collect()}
    assert got.pop(10**6) is None and got.pop(10**6 + 1) is None
    assert got.keys() == exact.keys()
    assert max(abs(got[i] - exact[i]) for i in exact) <= 0.01 * max(exact.values())


def test_grid_density_of_a_line_is_null(spark):
    line = pairs(spark, [0.0, 1.0, 2.0], [0.0, 1.0, 2.0])
    assert [r["density"] for r in grid_density(line).collect()] == [None] * 3
    assert grid_density(line.limit(0)).count() == 0
