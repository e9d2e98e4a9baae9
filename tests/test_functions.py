import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airshed.functions import parse_number, reading_date, reading_time, station_key
from airshed.functions.numbers import finite_or_null


def test_text_numbers(spark):
    cases = {" 1.5 ": 1.5, "1e3": 1000.0, "0": 0.0, "-1": -1.0, "x": None, "1d": None, "1f": None,
             "nan": None, "NaN": None, "NA": None, "n/a": None, "": None, "1_0": None, "\t2.5\t": 2.5,
             "inf": math.inf, "-INF": -math.inf, "Infinity": math.inf, "+1.": 1.0, ".5": 0.5, "1.5e1": 15.0}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_number("s", StringType()).alias("v")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_nonfinite_to_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,), (0.0,)], "x double")
    got = [r[0] for r in df.select(finite_or_null("x")).collect()]
    assert got == [1.0, None, None, None, None, 0.0]


def test_reading_time_formats(spark):
    rows = [("2024-01-02", "03:00"), ("1/2/2024", "3:00"), ("2024-01-02", "24:00"), ("2024-01-02", None),
            ("2024-02-30", "01:00"), ("\t2024-01-02  ", "23:59"), ("bad", "01:00"), ("12/31/2024", "--:--"),
            (None, "01:00"), ("2024-01-02", "7:60")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(reading_time("d", "t").alias("ts"), reading_date("d", "t").alias("day")).collect()
    assert got[0]["ts"] == dt.datetime(2024, 1, 2, 3, 0) and got[1]["ts"] == dt.datetime(2024, 1, 2, 3, 0)
    assert got[5]["ts"] == dt.datetime(2024, 1, 2, 23, 59) and got[5]["day"] == dt.date(2024, 1, 2)
    for i in (2, 3, 4, 6, 7, 8, 9):
        assert got[i]["ts"] is None and got[i]["day"] is None


def test_reading_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-02", "23:30")], "d string, t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(F.unix_seconds(reading_time("d", "t")).alias("s"), reading_date("d", "t").alias("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["s"] == int(dt.datetime(2024, 1, 2, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row["day"] == dt.date(2024, 1, 2)


def test_station_key(spark):
    rows = [(" 0001", 31.1234561, -80.0), ("1", 31.1234564, -80.0000004), ("A1", None, 1.5), ("0000", 2.0, 12.0),
            ("0480", 45.5, None)]
    df = spark.createDataFrame(rows, "s string, la double, lo double")
    got = [r[0] for r in df.select(station_key("s", "la", "lo")).collect()]
    assert got[0] == got[1] == "1|31.123456|-80.000000"
    assert got[2] == "A1|nan|1.500000"
    assert got[3] == "0|2.000000|12.000000"
    assert got[4] == "480|45.500000|nan"
