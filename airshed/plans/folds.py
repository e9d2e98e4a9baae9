"""Samples, holdout splits and fold assignments over clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators import clean as K
from airshed.operators import prep as P
from airshed.operators import splits as S
from airshed.plans.common import cv_rows, stage, training_rows
from airshed.sources import tables as T

QUICK_SAMPLE_ROWS = 1000


def exact_sample(spark: SparkSession, folder: str, n: int | None = QUICK_SAMPLE_ROWS) -> DataFrame:
    """Exactly n delivered readings drawn without replacement, before any cleaning."""
    return S.exact_sample(T.observations(spark, folder), n).select(C.ROW_ID)


def holdout_split(spark: SparkSession, folder: str, test: float = C.TEST_FRACTION,
                  validation: float = C.VALIDATION_FRACTION) -> DataFrame:
    """Train, validation or test for every clean training reading, with exact sizes."""
    rows, _ = training_rows(spark, folder)
    return S.holdout_split(stage(rows.select(C.ROW_ID)), test, validation).select(C.ROW_ID, "split")


def random_folds(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    rows = stage(cv_rows(spark, folder)[0].select(C.ROW_ID))
    return S.random_folds(rows, k).select(C.ROW_ID, "fold")


def temporal_folds(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    rows = stage(cv_rows(spark, folder)[0].select(C.ROW_ID, K.READING_DATE))
    return S.temporal_folds(rows, k).select(C.ROW_ID, "fold")


def spatial_folds(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    rows = stage(cv_rows(spark, folder)[0].select(C.ROW_ID, K.STATION_KEY))
    return S.spatial_folds(rows, k).select(C.ROW_ID, "fold")


def fold_roles(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    """For each held-out temporal fold, every clean reading's role."""
    rows = stage(cv_rows(spark, folder)[0].select(C.ROW_ID, K.READING_DATE))
    return S.fold_roles(S.temporal_folds(rows, k), k).select(F.col("held_out").cast("int"), C.ROW_ID, "role")


def fold_profile_temporal(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    rows = stage(cv_rows(spark, folder)[0].select(C.ROW_ID, K.READING_DATE))
    prof = S.fold_profile(S.temporal_folds(rows, k), "dates")
    return prof.select("fold", "n_train", "n_validation", "date_from", "date_to")


def fold_profile_spatial(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    rows = stage(cv_rows(spark, folder)[0].select(C.ROW_ID, K.STATION_KEY))
    prof = S.fold_profile(S.spatial_folds(rows, k), "stations")
    return prof.select("fold", "n_train", "n_validation", "n_validation_site_locations")


def fold_feature_drift(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    """Mean and range of each feature on both sides of every temporal and spatial fold, which
    show where a fold asks a model for conditions that it was not trained on."""
    rows, features = cv_rows(spark, folder)
    rows = stage(rows.select(K.READING_DATE, K.STATION_KEY, *features))
    folded = {"temporal": S.temporal_folds(rows, k), "spatial": S.spatial_folds(rows, k)}
    sides = [P.fold_sides(df, features, k).select(F.lit(name).alias("protocol"), "*") for name, df in folded.items()]
    return sides[0].union(sides[1])
