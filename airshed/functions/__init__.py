"""Column expressions: all JVM-side, so they stay inside whole-stage code generation."""

from airshed.functions.numbers import finite_or_null, is_missing_or_nan, parse_number
from airshed.functions.timeparse import date_of, reading_date, reading_time
from airshed.functions.keys import station_key, trimmed
from airshed.functions.hashing import row_hash
from airshed.functions.predictor import reference_prediction

__all__ = [
    "finite_or_null",
    "is_missing_or_nan",
    "parse_number",
    "reading_date",
    "reading_time",
    "station_key",
    "trimmed",
    "row_hash",
    "reference_prediction",
]
