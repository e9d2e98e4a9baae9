"""The training job's data preparation: clean, split, weight and scale."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators import prep as P
from airshed.operators import splits as S
from airshed.plans.common import training_rows
from airshed.session import cut_lineage

log = logging.getLogger("airshed.holdout")


@dataclass
class Holdout:
    features: list[str]
    split: DataFrame      # all clean rows with ``split`` (unscaled)
    train: DataFrame      # scaled, weighted
    validation: DataFrame  # scaled, weight 1
    test: DataFrame       # scaled
    scaler: dict          # {feature: (min, max)} from the train split
    scaler_table: DataFrame
    threshold: float
    n_clean: int
    sizes: tuple[int, int, int]


def prepare(spark: SparkSession, folder: str, feature_set: str = "TEMPO", keep_negative: bool = False,
            drop_stalled: bool = False, test: float = C.TEST_FRACTION, validation: float = C.VALIDATION_FRACTION,
            sample_rows: int | None = None, log_counts: bool = False) -> Holdout:
    """Clean rows split into exact-size train, validation and test sets, with weights
    and scaler fitted on the train split only."""
    rows, features = training_rows(spark, folder, feature_set, keep_negative, drop_stalled, log_counts, sample_rows,
                                   materialise=True)
    keep = [C.ROW_ID, C.TARGET, *features]
    split = cut_lineage(S.holdout_split(rows.select(*keep), test, validation))
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0))
    train = split.where(F.col("split") == "train")
    train_w, threshold = P.extreme_weights(train)
    scaler_table = P.minmax_stats(train, features)
    scaler = P.scaler_state(scaler_table)
    return Holdout(
        features=features,
        split=split,
        train=P.minmax_scale(train_w, scaler, features),
        validation=P.minmax_scale(split.where(F.col("split") == "validation"), scaler, features).withColumn("weight", F.lit(1.0)),
        test=P.minmax_scale(split.where(F.col("split") == "test"), scaler, features),
        scaler=scaler,
        scaler_table=scaler_table,
        threshold=threshold,
        n_clean=sum(sizes),
        sizes=sizes,
    )
