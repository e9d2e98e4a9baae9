"""One current record per station and hour from late and repeated deliveries, and the
daily ozone maximum over it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed import config as C
from airshed.functions.keys import trimmed
from airshed.operators.clean import READING_TIME, STATION_KEY
from airshed.session import join_small

DAY_SECONDS = 86_400
EARTH_RADIUS_KM = 6371.0
# Stations further apart than this tell nothing about each other.
REACH_KM = 500.0
# So many stations at most are compared with their neighbours at once.
BLOCK_ROWS = 500
# Eight-hour means above this many ppb exceed the ozone standard, which rests on this highest daily value.
STANDARD_PPB = 70
STANDARD_RANK = 4

HOURS = 8
FEWEST_HOURS = 6


def matchable(typed: DataFrame):
    """Whether a typed reading has the time and the finite coordinates that identify its hour."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in (C.LATITUDE, C.LONGITUDE)]
    return F.col(READING_TIME).isNotNull() & finite[0] & finite[1]


def current_readings(typed: DataFrame, values) -> DataFrame:
    """Merges matchable readings by station key and time.

    ``row_index`` is the newest delivery's (by received_at, then row_index) and
    ``deliveries`` their number. Each value is the newest one that is not missing. Readings
    are sent to their hour as they are: few are repeated, and each value of a partial result
    would carry the time and row it came from.
    """
    order = [C.RECEIVED_AT, C.ROW_ID]
    newest = [F.max(F.when(F.col(f"`{v}`").isNotNull(), F.struct(*order, F.col(f"`{v}`").alias("value"))))["value"].alias(v)
              for v in values]
    rows = typed.where(matchable(typed)).select(STATION_KEY, READING_TIME, *order, *[f"`{v}`" for v in values])
    # Times differ more often than station keys begin differently, so they are compared first.
    merged = rows.repartition(READING_TIME, STATION_KEY).groupBy(READING_TIME, STATION_KEY).agg(
        F.max(F.struct(*order))[C.ROW_ID].alias(C.ROW_ID), F.count("*").alias("deliveries"), *newest)
    return merged.select(STATION_KEY, READING_TIME, C.ROW_ID, "deliveries", *[f"`{v}`" for v in values])


def daily_max_8h(readings: DataFrame, target: str = C.TARGET) -> DataFrame:
    """Highest eight-hour mean per station and day, and how many of the day's 24 windows
    have at least six hours with a value. A window belongs to the GMT day it starts in, so a
    day's row holds its own hours and the first seven of the next; no station is held in one task.
    Hours are counted from 1970 in GMT, so the session time zone plays no part."""
    hour = F.floor(F.unix_seconds(READING_TIME) / 3600)
    day, at = F.floor(hour / 24), F.pmod(hour, F.lit(24)).cast("int")
    own = F.struct(day.alias("day"), at.alias("at"))
    before = F.when(at < HOURS - 1, F.struct((day - 1).alias("day"), (at + 24).alias("at")))
    placed = readings.where(F.col(target) >= 0).select(STATION_KEY, F.col(target).alias("value"), F.explode(F.array_compact(F.array(own, before))).alias("in"))
    hours = [F.avg(F.when(F.col("at") == i, F.col("value"))) for i in range(24 + HOURS - 1)]
    # A day's state is wide; with its hours brought together first, no task holds more days than its share.
    together = placed.select(STATION_KEY, "value", "in.*").repartition(STATION_KEY, "day")
    days = together.groupBy(STATION_KEY, "day").agg(F.array(*hours).alias("hours"))
    known = F.transform(F.sequence(F.lit(1), F.lit(24)), lambda start: F.array_compact(F.slice("hours", start, HOURS)))
    windows = days.select(STATION_KEY, "day", F.filter(known, lambda w: F.size(w) >= FEWEST_HOURS).alias("windows")).where(F.size("windows") > 0)
    means = F.transform("windows", lambda w: F.aggregate(w, F.lit(0.0), lambda total, v: total + v) / F.size(w))
    return windows.select(STATION_KEY, F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
                          F.array_max(means).alias("max_8h_ozone"), F.size("windows").alias("valid_windows"))


def fill_gaps(readings: DataFrame, column: str = C.SATELLITE_FEATURE) -> DataFrame:
    """Interpolates missing values of a column in time, between a station's nearest readings with
    a value if they are at most a day apart, and adds ``filled``. Needs one row per station and time.

    Windows hold one station's day; values of the days around it are copied in, since nothing
    further away can be used. They carry the column alone; the others are joined to the result."""
    seconds, day = F.unix_seconds(READING_TIME), F.floor(F.unix_seconds(READING_TIME) / DAY_SECONDS)
    own = readings.select(STATION_KEY, READING_TIME, column).withColumns({"_day": day, "_own": F.lit(True)})
    lent = readings.where(F.col(column).isNotNull()).select(
        STATION_KEY, READING_TIME, column, F.explode(F.array(day - 1, day + 1)).alias("_day"), F.lit(False).alias("_own"))
    order = Window.partitionBy(STATION_KEY, "_day").orderBy(READING_TIME)
    known = F.when(F.col(column).isNotNull(), F.struct(seconds.alias("t"), F.col(column).alias("v")))
    near = own.unionByName(lent, allowMissingColumns=True).withColumns({
        "_a": F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
        "_b": F.first(known, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))}).where("_own")
    a, b = F.col("_a"), F.col("_b")
    between = a["v"] + (b["v"] - a["v"]) * (seconds - a["t"]) / (b["t"] - a["t"])
    between = F.greatest(F.least(between, F.greatest(a["v"], b["v"])), F.least(a["v"], b["v"]))
    gap = F.col(column).isNull() & F.coalesce(b["t"] - a["t"] <= DAY_SECONDS, F.lit(False))
    filled = near.select(STATION_KEY, READING_TIME, gap.alias("filled"), F.when(gap, between).otherwise(F.col(column)).alias(column))
    return readings.drop(column).join(filled, [STATION_KEY, READING_TIME]).select(*readings.columns, "filled")


def county_report(daily: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per county and year how daily ozone maxima (see ``daily_max_8h``) compare with the standard,
    and the stations whose county is unknown. ``sites`` has a station key, ``site_id`` and
    ``county_code``; of repeated keys the latest entry counts."""
    county = trimmed("county_code")
    known = sites.groupBy(STATION_KEY).agg(F.max_by(F.when(county != "", county), "site_id").alias("county_code"))
    placed = join_small(daily, known, STATION_KEY, "left")
    rows = placed.where("county_code IS NOT NULL").withColumn("year", F.year("date"))
    above = F.round("max_8h_ozone", 3) > STANDARD_PPB
    # A station has one value a day, so a year's list is short.
    rank = F.get(F.sort_array(F.collect_list("max_8h_ozone"), asc=False), F.lit(STANDARD_RANK - 1))
    fourth = rows.groupBy("county_code", "year", STATION_KEY).agg(rank.alias("fourth")).groupBy("county_code", "year").agg(
        F.count("*").alias("stations"), F.max("fourth").alias("fourth_highest_ppb"))
    days = rows.groupBy("county_code", "year", "date").agg(F.max(above.cast("int")).alias("above")).groupBy("county_code", "year").agg(
        F.count("*").alias("days"), F.sum("above").alias("exceedance_days"))
    report = fourth.join(days, ["county_code", "year"]).select(
        "county_code", "year", "stations", "days", "exceedance_days", "fourth_highest_ppb")
    return report, placed.where("county_code IS NULL").select(STATION_KEY).distinct()


def _blocks(places: np.ndarray):
    """Blocks of rows that lie close together, each with all rows that may be within REACH_KM of one
    of them. ``places`` are points on a sphere of radius 1, where no chord is longer than its arc."""
    reach = REACH_KM / EARTH_RADIUS_KM
    cells = np.floor(places * (2 / reach)) if len(places) > BLOCK_ROWS else np.zeros((len(places), 1))
    cell = np.unique(cells, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(cell, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        low, high = places[rows].min(axis=0) - reach, places[rows].max(axis=0) + reach
        others = np.flatnonzero(~((places < low) | (places > high)).any(axis=1))
        for start in range(0, len(rows), BLOCK_ROWS):
            yield rows[start:start + BLOCK_ROWS], others


def _interpolate(table: pa.Table) -> pa.Table:
    """Predictions for all stations of one time, each from the others."""
    lat, lon, value = (table[c].to_numpy() for c in ("latitude", "longitude", "observed_ozone_ppb"))
    lat, lon = np.radians(lat), np.radians(lon)
    places = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    stations, predicted = np.zeros(len(value), np.int64), np.full(len(value), np.nan)
    for rows, others in _blocks(places):
        chord = sum((places[rows, None, k] - places[others, k]) ** 2 for k in range(3))
        away = 2 * EARTH_RADIUS_KM * np.arcsin(np.clip(np.sqrt(chord) / 2, 0, 1))
        weight = np.where(away <= REACH_KM, 1 / np.maximum(away, 1) ** 2, 0)
        weight[rows[:, None] == others] = 0
        near, total, known = weight > 0, weight.sum(axis=1), value[others]
        stations[rows] = near.sum(axis=1)
        low, high = np.where(near, known, np.inf).min(axis=1, initial=np.inf), np.where(near, known, -np.inf).max(axis=1, initial=-np.inf)
        predicted[rows] = np.where(total > 0, np.clip(weight @ known / np.where(total > 0, total, 1), low, high), np.nan)
    return pa.table({STATION_KEY: table[STATION_KEY], READING_TIME: table[READING_TIME], "observed_ozone_ppb": table["observed_ozone_ppb"],
                     "stations": pa.array(stations), "predicted_ozone_ppb": pa.array(predicted, from_pandas=True)})


def interpolated_from_others(readings: DataFrame, target: str = C.TARGET) -> DataFrame:
    """Each reading with the mean of the other stations' readings of the same time within REACH_KM,
    weighted by the inverse square of the distance, and their number. Places are those in the
    station key. One task holds one time, which has a row per station at most."""
    place = F.split(STATION_KEY, r"\|")
    at = lambda back: F.element_at(place, back).cast("double")
    rows = readings.where(F.col(target) >= 0).select(
        STATION_KEY, READING_TIME, F.col(target).alias("observed_ozone_ppb"), at(-2).alias("latitude"), at(-1).alias("longitude"))
    return rows.groupBy(READING_TIME).applyInArrow(
        _interpolate, f"{STATION_KEY} string, {READING_TIME} timestamp, observed_ozone_ppb double, stations long, predicted_ozone_ppb double")
