"""Streaming jobs over a folder of tables: run to the end of what is delivered and
return the job's result table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.plans.common import features_of
from airshed.session import job_folder
from airshed.sources import tables as T
from airshed.sources.sinks import folder_done, write_json_table
from airshed.streaming import jobs as J


def _out(spark: SparkSession, folder: str, job: str) -> str:
    return job_folder(spark, job, folder)


def stream_typed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered readings staged into the typed table, continuously and exactly once."""
    return J.typed_stream(spark, T.table_path(folder, T.OBSERVATIONS), _out(spark, folder, "stream_typed"),
                          features_of(spark, folder, "TEMPO"))


def stream_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Training-ready readings kept from the delivery stream."""
    return J.clean_stream(spark, T.table_path(folder, T.OBSERVATIONS), _out(spark, folder, "stream_clean"),
                          features_of(spark, folder, "TEMPO"))


def _stalled(spark: SparkSession, folder: str) -> dict:
    return J.stalled_stream(spark, T.table_path(folder, T.OBSERVATIONS), _out(spark, folder, "stream_stalled"),
                            features_of(spark, folder, "TEMPO"))


def stream_stalled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Readings kept after stalled-run removal over the delivery stream."""
    paths = _stalled(spark, folder)
    return J.kept_rows(spark, paths)


def stream_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The running cleaning funnel of the delivery stream."""
    paths = _stalled(spark, folder)
    return spark.read.parquet(paths["funnel"]).select("stage", F.col("rows").cast("long"))


def stream_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value fractions kept current as readings are delivered."""
    return J.missing_profile_stream(spark, T.table_path(folder, T.OBSERVATIONS),
                                    _out(spark, folder, "stream_missing"), features_of(spark, folder, "TEMPO"))


def stream_score_hours(spark: SparkSession, folder: str, budget: C.Budget = C.FULL_BUDGET) -> DataFrame:
    """Scoring requests scored as they arrive with the saved TEMPO model. The stream notes
    its model when it first starts and keeps it, so all its scores come from one model."""
    from airshed.plans import training

    out = job_folder(spark, "stream_score", folder, budget)
    chosen = posixpath.join(out, "model_folder")
    if not folder_done(spark, chosen):
        write_json_table(spark.createDataFrame([(training.saved_model_folder(spark, folder, budget),)], "path string"), chosen)
    model, scaler = training.load_saved(spark, spark.read.schema("path string").json(chosen).first()["path"])
    return J.score_stream(spark, T.table_path(folder, T.SCORING), out, model, scaler, features_of(spark, folder, "TEMPO"))
