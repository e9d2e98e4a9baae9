"""Cleaning of the wide observation table: coercion, non-finite values, incomplete
and negative readings, and the profiles that report on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airshed import config as C
from airshed.functions import (
    finite_or_null,
    is_missing_or_nan,
    parse_number,
    reading_time,
    station_key,
)
from airshed.functions.numbers import finite_number
from airshed.functions.timeparse import date_of
from airshed.operators.schema import require_columns

log = logging.getLogger("airshed.clean")

READING_TIME = "reading_time"
READING_DATE = "reading_date"
STATION_KEY = "station_key"


def coerce_numbers(df: DataFrame, columns) -> DataFrame:
    """Replace each listed column by its numeric value (double); junk text becomes null.

    Text columns go through the plain-decimal and infinity rules; numeric columns
    pass unchanged, NaN and infinities included. No row is dropped.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: parse_number(F.col(f"`{c}`"), types[c]) for c in columns})


def nonfinite_to_null(df: DataFrame, columns) -> DataFrame:
    """NaN, +inf and -inf become null in the listed (double) columns."""
    return df.withColumns({c: finite_or_null(F.col(f"`{c}`")) for c in columns})


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """Keep rows where every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return df.where(cond)


def nonnegative_target(df: DataFrame, target: str = C.TARGET) -> DataFrame:
    """Keep rows whose target is non-null and at least 0 (run after non-finite nulling,
    because NaN >= 0 is true in Spark)."""
    return df.where(F.col(target).isNotNull() & (F.col(target) >= 0))


def numeric_view(df: DataFrame, features, target: str = C.TARGET) -> DataFrame:
    """Target and features as finite doubles or null; other columns untouched."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: finite_number(F.col(f"`{c}`"), types[c]) for c in [target, *features]})


def with_reading_time(df: DataFrame) -> DataFrame:
    """Adds reading_time and reading_date parsed from the date and time text; typed tables
    that have a reading time keep it."""
    timed = df if READING_TIME in df.columns else df.withColumn(READING_TIME, reading_time(C.DATE_TEXT, C.TIME_TEXT))
    return timed.withColumn(READING_DATE, date_of(F.col(READING_TIME)))


def time_columns(df: DataFrame) -> list[str]:
    """The columns that give a table's reading time: itself where it is typed, else its text."""
    return [READING_TIME] if READING_TIME in df.columns else [C.DATE_TEXT, C.TIME_TEXT]


def with_station_key(df: DataFrame) -> DataFrame:
    return df.withColumn(STATION_KEY, station_key(C.SITE, C.LATITUDE, C.LONGITUDE))


def _rule_counters(features, target: str) -> list:
    """Aggregates over a numeric view: rows loaded, and rows dropped at the first failing rule."""
    complete = F.lit(True)
    for c in [target, *features]:
        complete = complete & F.col(f"`{c}`").isNotNull()
    return [F.count(F.lit(1)).alias("loaded"), F.count_if(~complete).alias("incomplete"),
            F.count_if(complete & (F.col(target) < 0)).alias("negative")]


def rule_counts(df: DataFrame, features, target: str = C.TARGET) -> dict:
    """Rows loaded and dropped at the first failing rule, in one aggregate pass."""
    return numeric_view(df, features, target).agg(*_rule_counters(features, target)).first().asDict()


def clean_training_rows(df: DataFrame, features, keep_negative: bool = False,
                        target: str = C.TARGET, counts: Observation | None = None) -> DataFrame:
    """The training job's cleaning: numbers coerced, rows with any missing or
    non-finite target or feature dropped, negatives dropped unless kept.

    Other columns are carried along unchanged so later steps can use them. ``counts``
    receives what ``rule_counts`` returns from the pass that first reads the result.
    """
    require_columns(df, [*features, target], "feature/target")
    num = numeric_view(df, features, target)
    if counts is not None:
        num = num.observe(counts, *_rule_counters(features, target))
    out = complete_rows(num, [target, *features])
    if not keep_negative:
        out = nonnegative_target(out, target)
    return out


def log_rule_counts(counts: dict, keep_negative: bool = False, target: str = C.TARGET) -> None:
    log.info("cleaning %s readings: %s lack a value, %s have a negative %s (%s)", counts["loaded"], counts["incomplete"],
             counts["negative"], target, "kept" if keep_negative else "removed")


def _missing_shares(features, target: str) -> list:
    """Per candidate column the share of rows without a usable value."""
    missing = {c: is_missing_or_nan(F.col(f"`{c}`")) for c in [*features, target]}
    missing |= {c: F.col(c).isNull() for c in (READING_TIME, STATION_KEY)}
    return [F.avg(m.cast("double")).alias(c) for c, m in missing.items()]


def missing_profile(df: DataFrame, features, target: str = C.TARGET, top: int | None = 20) -> DataFrame:
    """Share of null-or-NaN values per required column before any row is dropped.

    Candidates: features, target, reading_time and station_key (never missing).
    Infinity counts as present. Returns the ``top`` worst, descending, ties by name.
    """
    num = with_station_key(with_reading_time(coerce_numbers(df, [target, *features])))
    wide = num.agg(*_missing_shares(features, target))
    names = [*features, target, READING_TIME, STATION_KEY]
    long = wide.unpivot([], names, "column_name", "missing_fraction")
    ordered = long.orderBy(F.desc("missing_fraction"), F.asc("column_name"))
    return ordered.limit(top) if top else ordered


def clean_cv_rows(df: DataFrame, features, target: str = C.TARGET, profile: Observation | None = None) -> DataFrame:
    """The cross-validation job's cleaning: as training, plus a parsed reading time;
    adds reading_date and station_key. ``profile`` receives each column's share of missing
    values (see ``missing_profile``) from the pass that first reads the result."""
    require_columns(df, [*features, target], "feature/target")
    typed = READING_TIME in df.columns
    require_columns(df, [c for c in C.STATION_COLUMNS if not (typed and c in (C.DATE_TEXT, C.TIME_TEXT))], "station")
    if profile is None:
        out = with_station_key(with_reading_time(numeric_view(df, features, target)))
    else:
        coerced = with_station_key(with_reading_time(coerce_numbers(df, [target, *features])))
        out = nonfinite_to_null(coerced.observe(profile, *_missing_shares(features, target)), [target, *features])
    return nonnegative_target(complete_rows(out, [target, *features, READING_TIME]), target)


def log_missing_shares(shares: dict) -> None:
    log.info("readings with a usable time: %.6f", 1.0 - (shares[READING_TIME] or 0.0))
    for name, share in sorted(shares.items(), key=lambda kv: (-(kv[1] or 0.0), kv[0]))[:20]:
        log.info("missing %s: %.6f", name, share or 0.0)


def require_rows(rows: DataFrame, least: int = 10) -> None:
    """Fail when fewer than ``least`` clean readings remain for cross-validation."""
    n = rows.limit(least).count()
    if n < least:
        raise ValueError(f"cross-validation needs {least} clean readings, found {n}; see the missing fractions in the log")


def typed_observations(df: DataFrame, features=C.TEMPO_FEATURES, target: str = C.TARGET) -> DataFrame:
    """Every delivered row once, typed: trimmed site, parsed time, station key,
    numbers as finite doubles or null. Nothing is dropped."""
    require_columns(df, [C.ROW_ID, *C.STATION_COLUMNS, target, *features], "required")
    num = with_station_key(with_reading_time(numeric_view(df, features, target)))
    keep = [C.RECEIVED_AT] if C.RECEIVED_AT in df.columns else []
    return num.select(
        C.ROW_ID,
        F.regexp_replace(C.SITE, r"^\s+|\s+$", "").alias(C.SITE),
        C.LATITUDE, C.LONGITUDE, READING_TIME, READING_DATE, STATION_KEY,
        target, *features, *keep,
    )
