"""Training-side preprocessing: extreme-value weights and min-max scaling, for a
holdout split or for each fold's training side."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators.quantiles import approx_quantile, complement_quantiles, exact_quantile

log = logging.getLogger("airshed.prep")


def weight_threshold(df: DataFrame, target: str = C.TARGET, q: float = C.EXTREME_QUANTILE,
                     approximate: bool = False) -> float:
    """The q quantile of the target, exact (linear) or approximate."""
    return approx_quantile(df, target, q) if approximate else exact_quantile(df, target, q)


def apply_weights(df: DataFrame, threshold: float, target: str = C.TARGET,
                  weight: float = C.EXTREME_WEIGHT, weight_col: str = "weight") -> DataFrame:
    """``weight`` where the target is strictly above the threshold, else 1.0."""
    w = F.when(F.col(target) > F.lit(threshold), F.lit(float(weight))).otherwise(F.lit(1.0))
    return df.withColumn(weight_col, w)


def extreme_weights(df: DataFrame, target: str = C.TARGET, q: float = C.EXTREME_QUANTILE,
                    weight: float = C.EXTREME_WEIGHT, approximate: bool = False,
                    weight_col: str = "weight") -> tuple[DataFrame, float]:
    """Adds the weight column computed from the rows' own target quantile; returns
    the weighted rows and the threshold."""
    t = weight_threshold(df, target, q, approximate)
    out = apply_weights(df, t, target, weight, weight_col)
    log.info("readings over %.3f count %.1f times in training", t, weight)
    return out, t


def minmax_stats(df: DataFrame, features) -> DataFrame:
    """One row per feature (feature, position, min_value, max_value), in one pass."""
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f"`{f}`")).alias(f"min__{f}"), F.max(F.col(f"`{f}`")).alias(f"max__{f}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"),
                 F.col(f"min__{f}").cast("double").alias("min_value"),
                 F.col(f"max__{f}").cast("double").alias("max_value"))
        for i, f in enumerate(features)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def scaler_state(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The statistics table as {feature: (min, max)}; one row per feature."""
    return {r["feature"]: (r["min_value"], r["max_value"]) for r in stats.collect()}


def minmax_scale(df: DataFrame, state: dict[str, tuple[float, float]], features=None) -> DataFrame:
    """(x - min) / (max - min) with a zero range counted as 1; no clipping.

    The statistics are literals in one projection, so scaling is a narrow map.
    """
    names = list(features) if features is not None else list(state)
    exprs = {}
    for f in names:
        lo, hi = state[f]
        rng = (hi - lo) if hi != lo else 1.0
        exprs[f] = (F.col(f"`{f}`") - F.lit(float(lo))) / F.lit(float(rng))
    return df.withColumns(exprs)


def fold_minmax(df: DataFrame, features, k: int, fold_col: str = "fold") -> DataFrame:
    """Per held-out fold f: min and max of each feature over the rows outside f.

    Per-fold extremes are computed once (k rows), then combined over the other
    folds, so no row is copied k times.
    """
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f"`{f}`")).alias(f"min__{f}"), F.max(F.col(f"`{f}`")).alias(f"max__{f}")]
    per_fold = df.groupBy(fold_col).agg(*aggs)
    pairs = per_fold.withColumn("held_out", F.explode(F.sequence(F.lit(1), F.lit(k)))).where(
        F.col(fold_col) != F.col("held_out")
    )
    comb = []
    for f in features:
        comb += [F.min(f"min__{f}").alias(f"min__{f}"), F.max(f"max__{f}").alias(f"max__{f}")]
    wide = pairs.groupBy("held_out").agg(*comb)
    rows = [
        F.struct(F.lit(f).alias("feature"), F.col(f"min__{f}").cast("double").alias("min_value"),
                 F.col(f"max__{f}").cast("double").alias("max_value"))
        for f in features
    ]
    return wide.select(F.col("held_out").cast("int"), F.explode(F.array(*rows)).alias("s")).select("held_out", "s.*")


def fold_thresholds(df: DataFrame, k: int, target: str = C.TARGET, fold_col: str = "fold",
                    q: float = C.EXTREME_QUANTILE) -> dict[int, float]:
    """Per held-out fold f: the exact q quantile of the target over the rows outside f."""
    return complement_quantiles(df, target, fold_col, list(range(1, k + 1)), q)


def fold_preprocess(df: DataFrame, features, k: int, target: str = C.TARGET, fold_col: str = "fold") -> DataFrame:
    """Per held-out fold and feature: training-side min, max and weight threshold."""
    stats = fold_minmax(df, features, k, fold_col)
    thresholds = fold_thresholds(df, k, target, fold_col)
    t = F.lit(None).cast("double")
    for f, v in thresholds.items():
        t = F.when(F.col("held_out") == f, F.lit(v)).otherwise(t)
    return stats.withColumn("weight_threshold", t)


def fold_sides(df: DataFrame, features, k: int = C.N_FOLDS) -> DataFrame:
    """Rows, mean and range of each feature among a fold's own rows (``side`` held_out) and
    among all others (train), from one partial aggregate per fold."""
    parts = df.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.lit(f).alias("feature"), F.sum(f).alias("total"), F.min(f).alias("low"), F.max(f).alias("high")).alias(f)
        for f in features])
    parts = parts.select("fold", "n", F.inline(F.array(*features)))
    sides = parts.withColumn("held", F.explode(F.sequence(F.lit(1), F.lit(k))))
    side = F.when(F.col("fold") == F.col("held"), "held_out").otherwise("train")
    return sides.groupBy(F.col("held").alias("fold"), "feature", side.alias("side")).agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_value"),
        F.min("low").alias("min_value"), F.max("high").alias("max_value"))
