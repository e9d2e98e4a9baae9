"""Cleaning, parsing and profiling jobs over the observation table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.functions import reading_date as date_expr
from airshed.functions import reading_time as time_expr
from airshed.functions import station_key as key_expr
from airshed.operators import clean as K
from airshed.operators import runs as R
from airshed.operators.schema import feature_set_rows
from airshed.plans.common import TRAINING_COLUMNS, cv_rows, features_of, training_rows
from airshed.session import cut_lineage, job_folder, spread_if_narrow
from airshed.sources import tables as T
from airshed.sources.csv import read_delivery


def scan_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table narrowed to what cross-validation reads, values untouched."""
    return T.required_scan(T.observations(spark, folder), features_of(spark, folder, "TEMPO"))


def feature_set_columns(spark: SparkSession, folder: str, feature_set: str = "TEMPO") -> DataFrame:
    """The ordered features of a set, after checking the observation table has them all."""
    return feature_set_rows(T.feature_set_table(spark, folder), T.observations(spark, folder), feature_set)


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Target and the 31 features as doubles; unreadable text becomes null."""
    features = features_of(spark, folder, "TEMPO")
    df = K.coerce_numbers(T.observations(spark, folder), [C.TARGET, *features])
    return df.select(C.ROW_ID, C.TARGET, *features)


def nonfinite_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """As coerce_numbers, with NaN and infinities turned into null."""
    features = features_of(spark, folder, "TEMPO")
    df = K.numeric_view(T.observations(spark, folder), features)
    return df.select(C.ROW_ID, C.TARGET, *features)


def drop_incomplete(spark: SparkSession, folder: str, feature_set: str = "TEMPO") -> DataFrame:
    """Rows whose target and every feature of the set are present and finite."""
    features = features_of(spark, folder, feature_set)
    df = K.complete_rows(K.numeric_view(T.observations(spark, folder), features), [C.TARGET, *features])
    return df.select(C.ROW_ID, C.TARGET, *features)


def nonnegative_target(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose ozone is present, finite and at least 0."""
    df = K.nonfinite_to_null(K.coerce_numbers(T.observations(spark, folder), [C.TARGET]), [C.TARGET])
    return K.nonnegative_target(df).select(C.ROW_ID, C.TARGET)


def clean_for_training(spark: SparkSession, folder: str, feature_set: str = "TEMPO",
                       keep_negative: bool = False, drop_stalled: bool = False) -> DataFrame:
    """The training job's cleaning, with the station columns unchanged."""
    rows, features = training_rows(spark, folder, feature_set, keep_negative, drop_stalled, log_counts=True)
    return rows.select(C.ROW_ID, C.TARGET, *features, *TRAINING_COLUMNS)


def clean_for_cv(spark: SparkSession, folder: str, feature_set: str = "TEMPO") -> DataFrame:
    """The cross-validation job's cleaning: time, date and station key added."""
    rows, features = cv_rows(spark, folder, feature_set, log_counts=True)
    return rows.select(C.ROW_ID, K.READING_TIME, K.READING_DATE, K.STATION_KEY, C.TARGET, *features)


def parse_reading_time(spark: SparkSession, folder: str) -> DataFrame:
    """GMT reading time of every row (null when the date or time text is unusable)."""
    return T.observations(spark, folder).select(C.ROW_ID, time_expr(C.DATE_TEXT, C.TIME_TEXT).alias(K.READING_TIME))


def reading_date(spark: SparkSession, folder: str) -> DataFrame:
    """GMT calendar date of every row's reading time."""
    return T.observations(spark, folder).select(C.ROW_ID, date_expr(C.DATE_TEXT, C.TIME_TEXT).alias(K.READING_DATE))


def station_key(spark: SparkSession, folder: str) -> DataFrame:
    """Station group key of every row."""
    return T.observations(spark, folder).select(C.ROW_ID, key_expr(C.SITE, C.LATITUDE, C.LONGITUDE).alias(K.STATION_KEY))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty required columns with the highest share of null or NaN values."""
    return K.missing_profile(T.observations(spark, folder), features_of(spark, folder, "TEMPO"))


def funnel_stages(df: DataFrame, features) -> DataFrame:
    """Each row counted once at the first rule it fails: incomplete, negative,
    stalled; else kept. Returns (stage, rows) with loaded first."""
    num = K.numeric_view(df, features)
    complete = F.lit(True)
    for c in [C.TARGET, *features]:
        complete = complete & F.col(f"`{c}`").isNotNull()
    stage = F.when(~complete, "incomplete").when(F.col(C.TARGET) < 0, "negative")
    series = [C.ROW_ID, C.TARGET, C.LATITUDE, C.LONGITUDE, *K.time_columns(df)]
    staged = cut_lineage(num.select(*series, stage.alias("_stage")))
    counts = {r["_stage"]: r["count"] for r in staged.groupBy("_stage").count().collect()}
    kept = R.drop_stalled_runs(staged.where(F.col("_stage").isNull())).count()
    rows = [("incomplete", counts.get("incomplete", 0)), ("negative", counts.get("negative", 0)),
            ("stalled", counts.get(None, 0) - kept), ("kept", kept)]
    return stage_table(df.sparkSession.createDataFrame(rows, "_stage string, rows long"))


def stage_table(counts: DataFrame) -> DataFrame:
    """Five rows in funnel order from per-stage counts (missing stages count 0)."""
    spark = counts.sparkSession
    order = spark.createDataFrame([(s, i) for i, s in enumerate(["incomplete", "negative", "stalled", "kept"], 1)],
                                  "stage string, _o int")
    body = order.join(counts.withColumnRenamed("_stage", "stage"), "stage", "left").select(
        "stage", "_o", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    loaded = body.agg(F.sum("rows").alias("rows")).select(F.lit("loaded").alias("stage"), F.lit(0).alias("_o"), F.col("rows").cast("long"))
    return loaded.unionByName(body).orderBy("_o").drop("_o")


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, dropped per training-cleaning rule (stalled filter on) and kept."""
    return funnel_stages(T.observations(spark, folder), features_of(spark, folder, "TEMPO"))


def stage_typed_observations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every delivered row written once as a typed Parquet table; returns the written table."""
    typed = K.typed_observations(spread_if_narrow(T.observations(spark, folder)), features_of(spark, folder, "TEMPO"))
    path = output or posixpath.join(job_folder(spark, "typed_observations", folder, inputs=(folder,)), "table")
    typed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_csv_readings(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load a CSV delivery into the folder's typed table of readings, replacing it, so that
    the cleaning jobs can run on the folder. Every record becomes one row."""
    K.typed_observations(read_delivery(spark, path)).write.mode("overwrite").parquet(T.table_path(folder, T.OBSERVATIONS))
    return T.observations(spark, folder)


def station_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per station group: clean readings, first and last reading time, distinct days."""
    rows, _ = cv_rows(spark, folder, "TEMPO")
    return rows.groupBy(K.STATION_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(K.READING_TIME).alias("first_time"),
        F.max(K.READING_TIME).alias("last_time"),
        F.count_distinct(K.READING_DATE).alias("days"),
    )


