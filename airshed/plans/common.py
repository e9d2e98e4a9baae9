"""Shared loading steps of the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from airshed import config as C
from airshed.operators import clean as K
from airshed.operators.schema import canonical_feature_set, feature_list
from airshed.session import cut_lineage, path_exists, spread_if_narrow
from airshed.sources import tables as T

log = logging.getLogger("airshed.plans")


def features_of(spark: SparkSession, folder: str, feature_set: str = "TEMPO") -> list[str]:
    """Ordered features of a set, from the folder's feature-set table if it has one."""
    known = path_exists(spark, T.table_path(folder, T.FEATURE_SETS))
    return feature_list(T.feature_set_table(spark, folder) if known else None, canonical_feature_set(feature_set))


def training_rows(spark: SparkSession, folder: str, feature_set: str = "TEMPO", keep_negative: bool = False,
                  drop_stalled: bool = False, log_counts: bool = False,
                  sample_rows: int | None = None, materialise: bool = False) -> tuple[DataFrame, list[str]]:
    """Rows of the training job's cleaning with all original columns carried along.

    ``sample_rows`` draws an exact random sample of delivered rows first, for quick
    runs; ``materialise`` writes the rows once for jobs that pass over them repeatedly.
    ``log_counts`` does so too, and counts what each rule drops in the same pass.
    """
    from airshed.operators.runs import drop_stalled_runs
    from airshed.operators.splits import exact_sample

    features = features_of(spark, folder, feature_set)
    raw = T.observations(spark, folder)
    if sample_rows is not None:
        raw = exact_sample(raw, sample_rows)
    counts = Observation() if log_counts else None
    rows = K.clean_training_rows(raw, features, keep_negative, counts=counts)
    if log_counts:
        rows = stage(rows)
        K.log_rule_counts(counts.get, keep_negative)
    if drop_stalled:
        before, rows = rows, drop_stalled_runs(rows)
        if log_counts:
            log.info("stalled sensors: %s readings removed", before.count() - rows.count())
    return (stage(rows) if materialise and (drop_stalled or not log_counts) else rows), features


def cv_rows(spark: SparkSession, folder: str, feature_set: str = "TEMPO", log_counts: bool = False,
            materialise: bool = False, sample_rows: int | None = None) -> tuple[DataFrame, list[str]]:
    """Rows of the cross-validation job's cleaning (with reading time, date and station key).

    The options are those of ``training_rows``. Fails when fewer than ten readings remain.
    """
    from airshed.operators.splits import exact_sample

    features = features_of(spark, folder, feature_set)
    raw = T.observations(spark, folder)
    if sample_rows is not None:
        raw = exact_sample(raw, sample_rows)
    profile = Observation() if log_counts else None
    rows = K.clean_cv_rows(raw, features, profile=profile)
    if log_counts or materialise:
        rows = stage(rows)
    if log_counts:
        K.log_missing_shares(profile.get)
    K.require_rows(rows)
    return rows, features


def stage(rows: DataFrame) -> DataFrame:
    """Write rows once to the shared checkpoint folder, spread over the session's
    parallelism when the source arrived in fewer partitions, and continue from there."""
    return cut_lineage(spread_if_narrow(rows))


TRAINING_COLUMNS = (C.LATITUDE, C.LONGITUDE, C.SITE)
