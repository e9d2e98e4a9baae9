"""Station time series: previous reading, runs of identical hourly values, and the
stalled-sensor filter.

A station here is one exact (latitude, longitude) pair; the site number plays no
part. Rows are ordered by reading time, then row id.

No window is partitioned by station alone, so a station with a huge share of the
rows never lands in one task: windows run per (station, UTC day), and the links
across days (the previous reading of a day's first row, run-number offsets) come
from a per-station-day summary, which has one row per station and day whatever
the data volume.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators.clean import READING_TIME, with_reading_time
from airshed.session import cut_lineage, join_small

log = logging.getLogger("airshed.runs")

STATION = (C.LATITUDE, C.LONGITUDE)
DAY = "_day"
ONE_HOUR_SECONDS = 3600
SECONDS_PER_DAY = 86400


def _in_day():
    return Window.partitionBy(*STATION, DAY).orderBy(READING_TIME, C.ROW_ID)


def _by_day():
    return Window.partitionBy(*STATION).orderBy(DAY)


def located_rows(df: DataFrame) -> DataFrame:
    """Rows with a reading time and both exact coordinates; others cannot be placed."""
    if READING_TIME not in df.columns:
        df = with_reading_time(df)
    return df.where(
        F.col(READING_TIME).isNotNull() & F.col(C.LATITUDE).isNotNull() & F.col(C.LONGITUDE).isNotNull()
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.floor(F.unix_seconds(F.col(READING_TIME)) / F.lit(SECONDS_PER_DAY)))


def _reading(target: str):
    return F.struct(F.col(READING_TIME).alias("t"), F.col(C.ROW_ID).alias("i"), F.col(target).alias("v"))


def _day_windows(df: DataFrame, target: str) -> DataFrame:
    """Located rows with their day, in-day predecessor and first-of-day flag,
    written once so that later passes never re-read or re-parse the source."""
    rows = _with_day(located_rows(df))
    w = _in_day()
    rows = rows.withColumns({"_first": F.row_number().over(w) == 1, "_lag": F.lag(_reading(target)).over(w)})
    return cut_lineage(rows)


def _with_previous(rows: DataFrame, target: str) -> DataFrame:
    """Adds prev_row_index, prev_ozone, prev_time to the output of _day_windows.

    A day's first row takes the last reading of the station's previous non-empty
    day, found on a summary with one row per station and day.
    """
    days = rows.groupBy(*STATION, DAY).agg(F.max(_reading(target)).alias("_last"))
    days = days.select(*STATION, DAY, F.lag("_last").over(_by_day()).alias("_prev_day"))
    joined = join_small(rows, days, [*STATION, DAY])
    prev = F.when(F.col("_first"), F.col("_prev_day")).otherwise(F.col("_lag"))
    return joined.withColumns({
        "prev_row_index": prev.getField("i"),
        "prev_ozone": prev.getField("v"),
        "prev_time": prev.getField("t"),
    }).drop("_first", "_lag", "_prev_day")


def previous_reading(df: DataFrame, target: str = C.TARGET) -> DataFrame:
    """Adds prev_row_index, prev_ozone and prev_time: the row just before in station order."""
    return _with_previous(_day_windows(df, target), target).drop(DAY)


def constant_runs(df: DataFrame, target: str = C.TARGET,
                  same: Callable[[Column, Column], Column] = operator.eq) -> DataFrame:
    """Adds run_id (from 1 per station) and run_length.

    A run starts at a station's first row, where the value is not the ``same``, or where
    the step from the previous row is not exactly one hour (a repeated hour included).
    Run numbers are an in-day running count of starts plus the starts of the
    station's earlier days (from the per-station-day summary).
    """
    prev = _with_previous(_day_windows(df, target), target)
    step = F.unix_seconds(F.col(READING_TIME)) - F.unix_seconds(F.col("prev_time"))
    continues = (
        F.col("prev_time").isNotNull()
        & same(F.col(target), F.col("prev_ozone"))
        & (step == F.lit(ONE_HOUR_SECONDS))
    )
    starts = prev.withColumn("_new", F.when(continues, 0).otherwise(1))
    starts = cut_lineage(
        starts.withColumn("_in", F.sum("_new").over(_in_day().rowsBetween(Window.unboundedPreceding, 0))))
    per_day = starts.groupBy(*STATION, DAY).agg(F.sum("_new").alias("_n"))
    offsets = per_day.select(
        *STATION, DAY,
        F.coalesce(F.sum("_n").over(_by_day().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    runs = join_small(starts, offsets, [*STATION, DAY]).withColumn("run_id", (F.col("_off") + F.col("_in")).cast("int"))
    # A run has at most one row per hour, so no run key can grow beyond the hours in the data.
    lengths = runs.groupBy(*STATION, "run_id").agg(F.count(F.lit(1)).alias("run_length"))
    return runs.join(lengths, [*STATION, "run_id"]).drop(
        "_new", "_in", "_off", DAY, "prev_row_index", "prev_ozone", "prev_time")


def drop_stalled_runs(df: DataFrame, target: str = C.TARGET, min_length: int = C.STALLED_RUN_LENGTH) -> DataFrame:
    """Remove every row of a run of ``min_length`` or more, and rows that lack a
    reading time or a coordinate. If a needed column is absent, the input is
    returned unchanged with a warning."""
    needed = {C.LATITUDE, C.LONGITUDE, target}
    has_time = READING_TIME in df.columns or {C.DATE_TEXT, C.TIME_TEXT} <= set(df.columns)
    if not needed <= set(df.columns) or not has_time:
        log.warning("stalled sensors cannot be found without time, coordinates and target; all readings stay")
        return df
    added = READING_TIME not in df.columns
    out = constant_runs(df, target).where(F.col("run_length") < min_length).drop("run_id", "run_length")
    return out.drop(READING_TIME, "reading_date") if added else out


def _unchanged(columns: Sequence[str]) -> Callable[[Column, Column], Column]:
    """Whether two structs share a present value of some column and differ in none."""
    def same(now: Column, before: Column) -> Column:
        both = [now[c].isNotNull() & before[c].isNotNull() for c in columns]
        changed = [b & (now[c] != before[c]) for b, c in zip(both, columns, strict=True)]
        return reduce(operator.or_, both) & ~reduce(operator.or_, changed)
    return same


def stalled_feeds(df: DataFrame, feeds: Mapping[str, Sequence[str]], min_length: int = C.STALLED_RUN_LENGTH) -> DataFrame:
    """Adds ``<feed>_run`` for each feed, the number of consecutive hours around a row in
    which none of the feed's columns changed, and ``stalled``, whether one of them reaches
    ``min_length``.

    Columns that are missing in one of two rows are not compared; with nothing to compare, a
    new run starts. Rows without a reading time or a coordinate stay, with nulls.
    """
    placed = located_rows(df)
    for name, columns in feeds.items():
        runs = constant_runs(placed.withColumn("_feed", F.struct(*columns)), "_feed", _unchanged(columns))
        placed = runs.withColumnRenamed("run_length", f"{name}_run").drop("run_id", "_feed")
    placed = placed.withColumn("stalled", reduce(operator.or_, [F.col(f"{name}_run") >= min_length for name in feeds]))
    lost = F.col(READING_TIME).isNull() | F.col(C.LATITUDE).isNull() | F.col(C.LONGITUDE).isNull()
    return placed.unionByName(df.where(lost), allowMissingColumns=True)


def stalled_run_report(df: DataFrame, target: str = C.TARGET, min_length: int = C.STALLED_RUN_LENGTH) -> DataFrame:
    """Per station with at least one long run: number of such runs, their rows and the longest."""
    runs = constant_runs(df, target).where(F.col("run_length") >= min_length)
    per_run = runs.groupBy(*STATION, "run_id").agg(F.count(F.lit(1)).alias("n"))
    return per_run.groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("stalled_runs"),
        F.sum("n").alias("stalled_rows"),
        F.max("n").alias("longest_run"),
    )
