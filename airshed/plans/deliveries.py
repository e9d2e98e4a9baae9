"""Jobs over the merged readings: the current table, its filled gaps, ozone by day and county,
and interpolation between stations."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators import deliveries as D
from airshed.operators import metrics as M
from airshed.operators.clean import STATION_KEY, typed_observations, with_station_key
from airshed.operators.copies import copied_weather
from airshed.session import cut_lineage, job_folder
from airshed.sources import sinks
from airshed.sources import tables as T

log = logging.getLogger("airshed.deliveries")


def current_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes one record per station and hour to ``output/current`` and the readings that
    cannot be matched to ``output/unmatched``; returns the former."""
    path = T.table_path(folder, T.OBSERVATIONS)
    output = output or job_folder(spark, "current_readings", folder, inputs=(path,))
    typed = typed_observations(T.observations(spark, folder))
    typed.where(~D.matchable(typed)).write.mode("overwrite").parquet(posixpath.join(output, "unmatched"))
    merged = D.current_readings(typed, [C.TARGET, *C.TEMPO_FEATURES])
    merged.write.mode("overwrite").parquet(posixpath.join(output, "current"))
    return spark.read.schema(merged.schema).parquet(posixpath.join(output, "current"))


def daily_max_8h_ozone(spark: SparkSession, folder: str) -> DataFrame:
    """Highest eight-hour mean of measured ozone per station and day."""
    typed = typed_observations(T.observations(spark, folder))
    return D.daily_max_8h(D.current_readings(typed, [C.TARGET]))


def _output(spark: SparkSession, folder: str, job: str, output: str | None, *more: str) -> str:
    return output or job_folder(spark, job, folder, inputs=tuple(T.table_path(folder, t) for t in (T.OBSERVATIONS, *more)))


def gap_filled_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The merged readings with short gaps of the satellite ozone column filled. They are written
    as a table of readings under ``output``, where the training and cross-validation jobs run on it."""
    output = _output(spark, folder, "gap_filled_readings", output)
    merged = D.current_readings(typed_observations(T.observations(spark, folder)), [C.TARGET, *C.TEMPO_FEATURES])
    filled = D.fill_gaps(merged)
    part = F.split(STATION_KEY, r"\|")
    place = {C.LONGITUDE: F.element_at(part, -1).cast("double"), C.LATITUDE: F.element_at(part, -2).cast("double"),
             C.SITE: F.array_join(F.slice(part, 1, F.size(part) - 2), "|")}
    written = sinks.write_parquet(filled.withColumns(place), T.table_path(output, T.OBSERVATIONS))
    counts = written.agg(F.count_if("filled"), F.count_if(F.col(C.SATELLITE_FEATURE).isNull())).first()
    log.info("satellite ozone: %s hours filled, %s still missing", *counts)
    return written.select(filled.columns)


def county_ozone_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Days above the ozone standard and the value it rests on, per county and year; stations
    without a county are listed in a table of their own."""
    output = _output(spark, folder, "county_ozone_report", output, "sites")
    daily = cut_lineage(daily_max_8h_ozone(spark, folder))
    report, unknown = D.county_report(daily, with_station_key(T.read_table(spark, folder, "sites")))
    sinks.write_parquet(unknown, posixpath.join(output, "stations_without_county"))
    return sinks.write_parquet(report, posixpath.join(output, "report"))


def interpolation_baseline(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """What plain interpolation between stations predicts for each reading: the accuracy that a
    trained model must beat at sites it has not seen. Writes predictions and their metrics."""
    output = _output(spark, folder, "interpolation_baseline", output)
    merged = D.current_readings(typed_observations(T.observations(spark, folder)), [C.TARGET])
    rows = sinks.write_parquet(D.interpolated_from_others(merged), posixpath.join(output, "predictions"))
    scored = rows.where("predicted_ozone_ppb IS NOT NULL").withColumnsRenamed({"observed_ozone_ppb": M.OBSERVED, "predicted_ozone_ppb": M.PREDICTED})
    sinks.write_result_table(M.regression_metrics(scored), posixpath.join(output, "metrics"))
    return rows


def near_duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that carry the weather of a distant station, in the regular table and in the one whose
    covariates were joined anew: they show where a join upstream went wrong, before a model learns from it."""
    found = [copied_weather(T.read_table(spark, folder, name)).select(F.lit(name).alias("source"), C.ROW_ID, "match_row_index")
             for name in (T.OBSERVATIONS, T.REJOINED)]
    return found[0].unionByName(found[1])
