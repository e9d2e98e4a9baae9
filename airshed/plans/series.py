"""Station time-series jobs: neighbours, runs and the stalled-sensor filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators import clean as K
from airshed.operators import runs as R
from airshed.plans.common import training_rows
from airshed.sources import tables as T


def _clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings with the columns that place them in their station's series."""
    rows, _ = training_rows(spark, folder)
    return rows.select(C.ROW_ID, C.TARGET, C.LATITUDE, C.LONGITUDE, *K.time_columns(rows))


def previous_reading(spark: SparkSession, folder: str) -> DataFrame:
    """For each clean located reading, the previous reading of its exact station."""
    return R.previous_reading(_clean_readings(spark, folder)).select(C.ROW_ID, "prev_row_index", "prev_ozone", "prev_time")


def constant_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run number and run size of every clean located reading."""
    return R.constant_runs(_clean_readings(spark, folder)).select(C.ROW_ID, "run_id", "run_length")


def drop_stalled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings left after removing runs of 8 or more identical hours."""
    return R.drop_stalled_runs(_clean_readings(spark, folder)).select(C.ROW_ID, C.TARGET)


def stalled_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the stalled runs and readings that the filter removes."""
    return R.stalled_run_report(_clean_readings(spark, folder))


def stalled_runs_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoring request with the hours for which its weather and its modelled ozone have
    stood still, a sign that the feed behind them is frozen."""
    found = []
    for source in (T.SCORING, T.SCORING_FEED):
        rows = K.with_reading_time(K.numeric_view(T.read_table(spark, folder, source), C.WEATHER_FEATURES, "o3"))
        rows = rows.select(F.col("request_id").alias(C.ROW_ID), C.LATITUDE, C.LONGITUDE, K.READING_TIME, *C.WEATHER_FEATURES, "o3")
        runs = R.stalled_feeds(rows, {"weather": C.WEATHER_FEATURES, "ozone": ["o3"]})
        found.append(runs.select(F.lit(source).alias("source"), F.col(C.ROW_ID).alias("request_id"), "weather_run", "ozone_run", "stalled"))
    return found[0].union(found[1])
