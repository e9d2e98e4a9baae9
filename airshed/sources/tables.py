"""Reading the observation, scoring and lookup tables from a folder of Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from airshed import config as C
from airshed.session import keep_methods_compilable

OBSERVATIONS = "station_hours"
REJOINED = "rejoined_hours"
SCORING = "scoring_hours"
SCORING_FEED = "scoring_feed"
FEATURE_SETS = "feature_sets"
FEATURE_LABELS = "feature_labels"


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    keep_methods_compilable(spark)
    return spark.read.parquet(table_path(folder, name))


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OBSERVATIONS)


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORING)


def feature_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEATURE_LABELS)


def feature_set_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature-set lookup (it may repeat rows; readers keep one row per position)."""
    return read_table(spark, folder, FEATURE_SETS)


def required_scan(df: DataFrame, features=C.TEMPO_FEATURES) -> DataFrame:
    """Keep only the columns cross-validation needs, by exact name, values untouched.

    Order: row id, features, target, station columns. Absent names are skipped,
    not an error; validation happens later with a message naming all of them.
    """
    wanted = [C.ROW_ID, *features, C.TARGET, *C.STATION_COLUMNS]
    present = set(df.columns)
    seen: list[str] = []
    for name in wanted:
        if name in present and name not in seen:
            seen.append(name)
    return df.select(*[df[f"`{n}`"] for n in seen])
