"""Cross-validation: random, temporal and spatial k-fold out-of-fold predictions.

Per held-out fold the scaler range and weight threshold are refitted on the other
folds, trees are early-stopped on the held-out fold (which they then score, as
in the original study), and the scored fold is written to storage at once. A
restarted job reuses every fold that finished, and the union of written folds
keeps the final plan small.
"""

from __future__ import annotations

import hashlib
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators import clean as K
from airshed.operators import metrics as M
from airshed.operators import prep as P
from airshed.operators import splits as S
from airshed.operators.quantiles import complement_quantiles
from airshed.operators.schema import canonical_feature_set
from airshed.plans import boosting as B
from airshed.plans.boosting import run_concurrently
from airshed.plans.common import cv_rows
from airshed.plans.diagnostics import PROTOCOLS, assign_folds
from airshed.session import cut_lineage, job_folder
from airshed.sources import sinks

log = logging.getLogger("airshed.crossval")

DEFAULT_BUDGET = C.FULL_BUDGET
FOLD_PARALLELISM = 4
OOF_SCHEMA = "row_index bigint, fold int, observed_ozone_ppb double, predicted_ozone_ppb double"


def oof_predict(folded: DataFrame, features, params: C.TreeParams, k: int, output: str,
                budget: C.Budget = DEFAULT_BUDGET, target: str = C.TARGET,
                parallelism: int = FOLD_PARALLELISM) -> DataFrame:
    """Score every row once with a model fitted on the other folds.

    ``folded`` holds clean rows with a ``fold`` column 1..k. Fold f's predictions
    go to ``output/fold=f``; folds already written are not refitted, and a fold that was stopped
    continues from the trees it had saved. Up to
    ``parallelism`` folds are fitted at once: each fit is a chain of small
    level-wise jobs, so concurrent fits keep the cluster busy.
    """
    spark = folded.sparkSession
    paths = {f: posixpath.join(output, f"fold={f}") for f in range(1, k + 1)}
    pending = [f for f in range(1, k + 1) if not sinks.folder_done(spark, paths[f])]
    if len(pending) < k:
        log.info("folds already scored and reused: %s", sorted(set(range(1, k + 1)) - set(pending)))
    if pending:
        # Training-side scaler ranges and weight thresholds of every fold, in two passes.
        ranges = {}
        for r in P.fold_minmax(folded, features, k).collect():
            ranges.setdefault(r["held_out"], {})[r["feature"]] = (r["min_value"], r["max_value"])
        thresholds = complement_quantiles(folded, target, "fold", pending, C.EXTREME_QUANTILE)
    def score_fold(f: int) -> None:
        path = paths[f]
        train = folded.where(F.col("fold") != f)
        val = folded.where(F.col("fold") == f)
        scaler, t = ranges[f], thresholds[f]
        train_w = P.apply_weights(train, t, target)
        train_s = P.minmax_scale(train_w, scaler, features)
        val_s = P.minmax_scale(val, scaler, features).withColumn("weight", F.lit(1.0))
        model, stop = B.fit_early_stopped(train_s, val_s, features, params, budget, target, posixpath.join(output, "growth"))
        log.info("fold %s/%s best_round=%s threshold=%.3f", f, k, stop.best_round, t)
        scored = B.predict(model, val_s).select(
            C.ROW_ID, F.lit(f).alias("fold"), F.col(target).alias("observed_ozone_ppb"),
            F.col(M.PREDICTED).alias("predicted_ozone_ppb"))
        scored.write.mode("overwrite").parquet(path)

    run_concurrently(score_fold, pending, parallelism)
    return spark.read.schema(OOF_SCHEMA).parquet(*[posixpath.join(output, f"fold={f}") for f in range(1, k + 1)])


def run_protocol(rows: DataFrame, features, protocol: str, params: C.TreeParams, k: int, output: str,
                 budget: C.Budget = DEFAULT_BUDGET) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold predictions and fold metrics (with the pooled row) of one protocol."""
    folded = cut_lineage(assign_folds(rows, protocol, k))
    extra = []
    if protocol == "temporal":
        extra = [F.min(K.READING_DATE).alias("date_from"), F.max(K.READING_DATE).alias("date_to")]
    if protocol == "spatial":
        extra = [F.count_distinct(K.STATION_KEY).alias("n_validation_site_locations")]
    profile = S.fold_profile(folded, {"temporal": "dates", "spatial": "stations"}.get(protocol))
    for r in profile.orderBy("fold").collect():
        log.info("%s folds: number %s is scored on %s rows by a model of the other %s", protocol, r["fold"], r["n_validation"], r["n_train"])
    stamp = work_stamp(folded, features, params, k, budget)
    oof = oof_predict(folded, features, params, k, posixpath.join(output, protocol, "oof", stamp), budget)
    sinks.write_predictions(oof.where(F.col("predicted_ozone_ppb").isNotNull()),
                            posixpath.join(output, protocol, "oof_predictions"))
    scored = oof.join(folded.select(C.ROW_ID, *( [K.READING_DATE] if protocol == "temporal" else []),
                                    *([K.STATION_KEY] if protocol == "spatial" else [])), C.ROW_ID)
    scored = scored.where(F.col("predicted_ozone_ppb").isNotNull()).withColumnsRenamed(
        {"observed_ozone_ppb": M.OBSERVED, "predicted_ozone_ppb": M.PREDICTED})
    metrics = M.fold_metrics(scored, extra=extra).withColumn("protocol", F.lit(protocol))
    sinks.write_result_table(metrics.where(F.col("fold") > 0), posixpath.join(output, protocol, "fold_metrics"))
    sinks.write_result_table(metrics.where(F.col("fold") == 0), posixpath.join(output, protocol, "overall_metrics"))
    sinks.write_result_table(plot_numbers(scored), posixpath.join(output, protocol, "scatter_summary"))
    return oof.select(F.lit(protocol).alias("protocol"), "fold", C.ROW_ID, "observed_ozone_ppb", "predicted_ozone_ppb"), metrics


def plot_numbers(scored: DataFrame) -> DataFrame:
    """Numbers behind an observed-versus-predicted plot of all rows: axis limit, fit-line
    ends and metrics."""
    return M.scatter_summary(scored.select(C.ROW_ID, M.OBSERVED, M.PREDICTED))


def work_stamp(folded: DataFrame, features, *settings: object) -> str:
    """A name for one assignment of rows to folds under given settings, so that scored
    folds are taken up again only by a run that would score the same rows the same way."""
    rows = folded.agg(F.count("*"), F.bit_xor(F.xxhash64(C.ROW_ID, "fold", C.TARGET, *features))).first()
    return hashlib.sha256(repr((tuple(rows), list(features), *settings)).encode()).hexdigest()[:16]


def cross_validate(spark: SparkSession, folder: str, output: str, feature_set: str = "TEMPO",
                   protocols=PROTOCOLS, k: int = C.N_FOLDS, budget: C.Budget = DEFAULT_BUDGET,
                   params: C.TreeParams | None = None, sample_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The whole cross-validation job: (out-of-fold predictions, metrics) for each
    chosen protocol on one clean table. Unknown protocols fail before any fit."""
    unknown = [p for p in protocols if p not in PROTOCOLS]
    if unknown:
        raise ValueError(f"Unknown protocols {unknown}; use {list(PROTOCOLS)}")
    name = canonical_feature_set(feature_set)
    rows, features = cv_rows(spark, folder, name, log_counts=True, sample_rows=sample_rows)
    rows = cut_lineage(rows.select(C.ROW_ID, K.READING_DATE, K.STATION_KEY, C.TARGET, *features))
    p = params or C.PRESET_TREE_PARAMS[name]
    B.report_unsupported(p)
    preds, mets = [], []
    for protocol in protocols:
        oof, m = run_protocol(rows, features, protocol, p, k, output, budget)
        preds.append(oof)
        mets.append(m)
    all_preds, all_mets = preds[0], mets[0]
    for a, b in zip(preds[1:], mets[1:]):
        all_preds, all_mets = all_preds.unionByName(a), all_mets.unionByName(b, allowMissingColumns=True)
    overall = all_mets.where(F.col("fold") == 0)
    sinks.write_result_table(overall.select("protocol", "fold", "n", "r2", "rmse", "mae", "rse", "fold_label"),
                             posixpath.join(output, "-".join(protocols), "all_protocols"))
    summary = spark.createDataFrame(
        [(name, rows.count(), len(features), features, list(protocols), k, repr(p), repr(budget))],
        "model string, n_rows bigint, n_features bigint, features array<string>, protocols array<string>, "
        "n_splits int, params string, budget string")
    sinks.write_json_table(summary, posixpath.join(output, "-".join(protocols), "run_summary"))
    return all_preds, all_mets


def _cv_folder(spark: SparkSession, folder: str, feature_set: str, budget: C.Budget, k: int) -> str:
    return job_folder(spark, f"cv_{feature_set}", folder, k, budget, inputs=(folder,))


def _one_protocol(spark: SparkSession, folder: str, protocol: str, budget: C.Budget, k: int = C.N_FOLDS) -> DataFrame:
    preds, _ = cross_validate(spark, folder, _cv_folder(spark, folder, "TEMPO", budget, k), "TEMPO",
                              (protocol,), k, budget)
    return preds


def cross_validate_random(spark: SparkSession, folder: str, budget: C.Budget = DEFAULT_BUDGET) -> DataFrame:
    """Out-of-fold predictions with random folds (TEMPO preset)."""
    return _one_protocol(spark, folder, "random", budget)


def cross_validate_temporal(spark: SparkSession, folder: str, budget: C.Budget = DEFAULT_BUDGET) -> DataFrame:
    """Out-of-fold predictions with temporal folds (TEMPO preset)."""
    return _one_protocol(spark, folder, "temporal", budget)


def cross_validate_spatial(spark: SparkSession, folder: str, budget: C.Budget = DEFAULT_BUDGET) -> DataFrame:
    """Out-of-fold predictions with spatial folds (TEMPO preset)."""
    return _one_protocol(spark, folder, "spatial", budget)


def cross_validate_all_protocols(spark: SparkSession, folder: str, budget: C.Budget = DEFAULT_BUDGET,
                                 protocols=PROTOCOLS, k: int = C.N_FOLDS) -> DataFrame:
    """Per-fold and pooled metrics of every chosen protocol."""
    _, mets = cross_validate(spark, folder, _cv_folder(spark, folder, "TEMPO", budget, k), "TEMPO",
                             protocols, k, budget)
    return mets.select("protocol", "fold", "fold_label", "n", "r2", "rmse", "mae", "rse")


def compare_feature_sets(spark: SparkSession, folder: str, budget: C.Budget = DEFAULT_BUDGET,
                         k: int = C.N_FOLDS) -> DataFrame:
    """Pooled cross-validated accuracy with and without the satellite column."""
    out = None
    for name in ("TEMPO", "noTEMPO"):
        _, mets = cross_validate(spark, folder, _cv_folder(spark, folder, name, budget, k), name,
                                 PROTOCOLS, k, budget)
        part = mets.where(F.col("fold") == 0).select(F.lit(name).alias("feature_set"), "protocol", "n", "r2",
                                                     "rmse", "mae", "rse")
        out = part if out is None else out.unionByName(part)
    return out


def oof_predict_random(spark: SparkSession, folder: str, budget: C.Budget = DEFAULT_BUDGET,
                       k: int = C.N_FOLDS) -> DataFrame:
    """Out-of-fold predictions for a given fold assignment (random folds here)."""
    rows, features = cv_rows(spark, folder, "TEMPO")
    folded = cut_lineage(S.random_folds(rows.select(C.ROW_ID, C.TARGET, *features), k))
    out = posixpath.join(_cv_folder(spark, folder, "TEMPO", budget, k), "random", "oof")
    return oof_predict(folded, features, C.PRESET_TREE_PARAMS["TEMPO"], k, out, budget)
