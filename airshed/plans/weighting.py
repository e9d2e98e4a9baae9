"""Extreme-value weights and feature scaling, for a split or per fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators import clean as K
from airshed.operators import prep as P
from airshed.operators import splits as S
from airshed.plans.common import cv_rows, stage, training_rows


def extreme_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight 3 above the exact 0.97 quantile of clean ozone, else 1."""
    rows = stage(training_rows(spark, folder)[0].select(C.ROW_ID, C.TARGET))
    out, t = P.extreme_weights(rows)
    return out.select(C.ROW_ID, "weight", F.lit(t).alias("threshold"))


def approx_weight_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """As extreme_weights, from a one-pass approximate quantile for very large tables."""
    rows = stage(training_rows(spark, folder)[0].select(C.ROW_ID, C.TARGET))
    out, t = P.extreme_weights(rows, approximate=True)
    return out.select(C.ROW_ID, "weight", F.lit(t).alias("threshold"))


def minmax_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Scaler state: min and max of each feature over the training rows."""
    rows, features = training_rows(spark, folder)
    return P.minmax_stats(rows, features)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature scaled to the training range."""
    rows, features = training_rows(spark, folder)
    rows = stage(rows.select(C.ROW_ID, *features))
    state = P.scaler_state(P.minmax_stats(rows, features))
    return P.minmax_scale(rows, state, features).select(C.ROW_ID, *features)


def train_val_union(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation rows for the final refit, weights recomputed on the union."""
    rows = stage(training_rows(spark, folder)[0].select(C.ROW_ID, C.TARGET))
    split = S.holdout_split(rows)
    union = split.where(F.col("split") != "test")
    out, _ = P.extreme_weights(union)
    return out.select(C.ROW_ID, "split", "weight")


def fold_preprocess_temporal(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    """Per held-out temporal fold and feature: training-side min, max and weight threshold."""
    rows, features = cv_rows(spark, folder)
    rows = stage(rows.select(C.ROW_ID, K.READING_DATE, C.TARGET, *features))
    folded = S.temporal_folds(rows, k).select("fold", C.TARGET, *features)
    return P.fold_preprocess(folded, features, k)
