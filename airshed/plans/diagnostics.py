"""Accuracy, calibration, density and importance of the fixed reference predictor
over clean readings.

The fixed predictor makes every step around a model (folds, pooled metrics, plot
numbers, permutation importance, sinks) checkable against an exact answer; the
same operators serve trained models in the modelling jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.functions import reference_prediction
from airshed.operators import clean as K
from airshed.operators import metrics as M
from airshed.operators import splits as S
from airshed.operators.density import grid_density, kernel_density
from airshed.operators.importance import importance_ranking as rank_importance
from airshed.operators.importance import permutation_importance
from airshed.plans.common import cv_rows, stage
from airshed.sources import tables as T

PROTOCOLS = ("random", "temporal", "spatial")
SCORED = (C.ROW_ID, K.READING_DATE, K.STATION_KEY, C.TARGET, M.OBSERVED, M.PREDICTED)


def with_reference_prediction(df: DataFrame) -> DataFrame:
    return df.withColumns({M.OBSERVED: F.col(C.TARGET), M.PREDICTED: reference_prediction()})


def _scored(spark: SparkSession, folder: str, materialise: bool = True) -> DataFrame:
    rows = with_reference_prediction(cv_rows(spark, folder, "TEMPO")[0]).select(*SCORED)
    return stage(rows) if materialise else rows


def assign_folds(df: DataFrame, protocol: str, k: int = C.N_FOLDS) -> DataFrame:
    """Adds ``fold`` by the named protocol: random, temporal or spatial."""
    if protocol == "random":
        return S.random_folds(df, k)
    if protocol == "temporal":
        return S.temporal_folds(df, k)
    if protocol == "spatial":
        return S.spatial_folds(df, k)
    raise ValueError(f"Unknown protocol {protocol!r}; use one of {PROTOCOLS}")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """n, r2, rmse, mae and rse of the fixed predictor over all clean readings."""
    return M.regression_metrics(_scored(spark, folder, materialise=False))


def fold_metrics_temporal(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    """Metrics per temporal fold with its date range, plus the pooled row."""
    folded = S.temporal_folds(_scored(spark, folder), k)
    extra = [F.min(K.READING_DATE).alias("date_from"), F.max(K.READING_DATE).alias("date_to")]
    out = M.fold_metrics(folded, extra=extra)
    label = F.when(F.col("fold") == 0, "overall").otherwise("fold")
    return out.select(F.lit("temporal").alias("protocol"), "fold", label.alias("fold_label"),
                      "n", "r2", "rmse", "mae", "rse", "date_from", "date_to")


def pooled_metrics_by_protocol(spark: SparkSession, folder: str, k: int = C.N_FOLDS) -> DataFrame:
    """One pooled out-of-fold row per protocol for the fixed predictor."""
    scored = _scored(spark, folder)
    parts = []
    for protocol in PROTOCOLS:
        folded = assign_folds(scored, protocol, k).where(F.col(M.PREDICTED).isNotNull())
        parts.append(M.regression_metrics(folded).select(
            F.lit(protocol).alias("protocol"), F.lit(0).alias("fold"), F.lit("overall").alias("fold_label"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calibration_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of predicted on observed."""
    return M.calibration_line(_scored(spark, folder, materialise=False))


def scatter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Axis limit, fitted line ends and headline metrics of the observed-versus-predicted plot."""
    return M.scatter_summary(_scored(spark, folder))


def approx_scatter_range(spark: SparkSession, folder: str) -> DataFrame:
    """As scatter_summary's range and line ends, from a one-pass approximate quantile."""
    return M.scatter_summary(_scored(spark, folder), approximate=True, with_metrics=False)


def scatter_density(spark: SparkSession, folder: str, max_points: int = C.MAX_PLOT_POINTS) -> DataFrame:
    """Kernel density of each plotted pair, on an exact random sample of at most max_points."""
    scored = _scored(spark, folder).select(C.ROW_ID, M.OBSERVED, M.PREDICTED)
    sample = S.exact_sample(scored, max_points)
    return kernel_density(sample).select(C.ROW_ID, M.OBSERVED, M.PREDICTED, "density")


def full_density(spark: SparkSession, folder: str) -> DataFrame:
    """Density of every clean reading's (observed, predicted) pair, none left out, within 1% of
    the greatest density; for tables with more readings than a plot can sample fairly."""
    return grid_density(_scored(spark, folder).select(C.ROW_ID, M.OBSERVED, M.PREDICTED))


def reference_scorer(df: DataFrame) -> DataFrame:
    return df.withColumn(M.PREDICTED, reference_prediction())


def permutation_importance_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Rise in squared error when each feature is shuffled, for the fixed predictor."""
    rows, features = cv_rows(spark, folder, "TEMPO")
    rows = stage(rows.select(C.ROW_ID, C.TARGET, *features))
    return permutation_importance(rows, features, reference_scorer)


def importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Permutation importances with display names, ranked highest first."""
    return rank_importance(permutation_importance_fixed(spark, folder), T.feature_labels(spark, folder))


def weighted_line_sums(df: DataFrame, x: Column, y: Column, w: Column, prefix: str) -> list[Column]:
    return [
        F.sum(w).alias(f"{prefix}sw"), F.sum(w * x).alias(f"{prefix}sx"), F.sum(w * y).alias(f"{prefix}sy"),
        F.sum(w * x * x).alias(f"{prefix}sxx"), F.sum(w * x * y).alias(f"{prefix}sxy"),
    ]


def fitted_line_folds(spark: SparkSession, folder: str, feature: str = "o3", k: int = C.N_FOLDS) -> DataFrame:
    """Out-of-fold predictions of a weighted one-feature least-squares line refitted on
    each temporal fold's training side (scaled feature, extreme-value weights).

    All k fits come from one aggregate pass: per fold g and held-out f, the weighted
    sums of the rows of g under f's weights; f's fit uses the folds other than f.
    """
    from airshed.operators.prep import fold_minmax, fold_thresholds

    rows, _ = cv_rows(spark, folder, "TEMPO")
    rows = stage(rows.select(C.ROW_ID, K.READING_DATE, C.TARGET, feature))
    folded = S.temporal_folds(rows, k).select(C.ROW_ID, "fold", C.TARGET, feature)
    mm = {r["held_out"]: (r["min_value"], r["max_value"]) for r in fold_minmax(folded, [feature], k).collect()}
    thresholds = fold_thresholds(folded, k)
    y = F.col(C.TARGET)
    aggs = []
    for f in range(1, k + 1):
        lo, hi = mm[f]
        rng = (hi - lo) if hi != lo else 1.0
        s = (F.col(feature) - F.lit(lo)) / F.lit(rng)
        w = F.when(y > F.lit(thresholds[f]), F.lit(C.EXTREME_WEIGHT)).otherwise(F.lit(1.0))
        aggs += weighted_line_sums(folded, s, y, w, f"f{f}_")
    per_fold = {r["fold"]: r for r in folded.groupBy("fold").agg(*aggs).collect()}
    coef = {}
    for f in range(1, k + 1):
        t = {key: sum(per_fold[g][f"f{f}_{key}"] for g in per_fold if g != f) for key in ("sw", "sx", "sy", "sxx", "sxy")}
        den = t["sw"] * t["sxx"] - t["sx"] ** 2
        b = (t["sw"] * t["sxy"] - t["sx"] * t["sy"]) / den if den != 0 else 0.0
        a = (t["sy"] - b * t["sx"]) / t["sw"]
        coef[f] = (a, b)
    pred = F.lit(None).cast("double")
    for f, (a, b) in coef.items():
        lo, hi = mm[f]
        rng = (hi - lo) if hi != lo else 1.0
        s = (F.col(feature) - F.lit(lo)) / F.lit(rng)
        pred = F.when(F.col("fold") == f, F.lit(a) + F.lit(b) * s).otherwise(pred)
    return folded.select(C.ROW_ID, "fold", F.col(C.TARGET).alias(M.OBSERVED), pred.alias(M.PREDICTED))


def write_result_tables(spark: SparkSession, folder: str, output: str | None = None, k: int = C.N_FOLDS) -> DataFrame:
    """Write one run's result tables (fold metrics per protocol, overall metrics,
    permutation importance, and tuning trials when there are any) for the fixed
    predictor, and list what was written."""
    from airshed.plans.boosting import TRIAL_SCHEMA
    from airshed.session import cut_lineage, job_folder
    from airshed.sources.sinks import write_tables

    rows, features = cv_rows(spark, folder, "TEMPO")
    rows = stage(rows.select(C.ROW_ID, K.READING_DATE, K.STATION_KEY, C.TARGET, *features))
    scored = with_reference_prediction(rows).select(*SCORED)
    tables = {}
    overall = []
    for protocol in PROTOCOLS:
        folded = assign_folds(scored, protocol, k)
        m = cut_lineage(M.fold_metrics(folded).withColumn("protocol", F.lit(protocol)))
        tables[f"fold_metrics_{protocol}"] = m.where(F.col("fold") > 0)
        overall.append(m.where(F.col("fold") == 0))
    tables["overall_metrics"] = overall[0].unionByName(overall[1]).unionByName(overall[2])
    importance = permutation_importance(rows.select(C.ROW_ID, C.TARGET, *features), features, reference_scorer)
    tables["permutation_importance"] = cut_lineage(rank_importance(importance, T.feature_labels(spark, folder)))
    tables["trials"] = spark.createDataFrame([], TRIAL_SCHEMA)
    return write_tables(tables, output or job_folder(spark, "result_tables", folder, inputs=(folder,)))
