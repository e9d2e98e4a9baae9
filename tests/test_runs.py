import datetime as dt

from airshed.operators import runs as R

T0 = dt.datetime(2024, 1, 1, 0, 0)


def station(spark, readings, lat=30.0, lon=-90.0, start_id=0):
    """readings: list of (hour offset, ozone)."""
    rows = [(start_id + i, lat, lon, T0 + dt.timedelta(hours=h), float(v)) for i, (h, v) in enumerate(readings)]
    return spark.createDataFrame(rows, "row_index long, latitude double, longitude double, reading_time timestamp, ozone double")


def kept(df):
    return sorted(r["row_index"] for r in R.drop_stalled_runs(df).collect())


def test_run_of_seven_kept_eight_removed(spark):
    seven = station(spark, [(h, 41.0) for h in range(7)])
    eight = station(spark, [(h, 42.0) for h in range(8)], lat=31.0, start_id=100)
    assert len(kept(seven)) == 7
    assert kept(eight) == []


def test_gap_splits_run(spark):
    df = station(spark, [(h, 5.0) for h in range(4)] + [(h, 5.0) for h in range(6, 10)])
    assert len(kept(df)) == 8


def test_repeated_hour_starts_new_run(spark):
    readings = [(h, 7.0) for h in range(4)] + [(3, 7.0)] + [(h, 7.0) for h in range(4, 8)]
    df = station(spark, readings)
    runs = {r["row_index"]: (r["run_id"], r["run_length"]) for r in R.constant_runs(df).collect()}
    assert sorted({v for v in runs.values()}) == [(1, 4), (2, 5)]
    assert len(kept(df)) == 9


def test_value_change_and_null_coordinates(spark):
    df = station(spark, [(h, 1.0 if h < 5 else 2.0) for h in range(10)])
    nulls = spark.createDataFrame([(50, None, -90.0, T0, 1.0), (51, 30.0, -90.0, None, 1.0)],
                                  "row_index long, latitude double, longitude double, reading_time timestamp, ozone double")
    assert kept(df.unionByName(nulls)) == list(range(10))


def test_previous_reading(spark):
    df = station(spark, [(0, 1.0), (2, 3.0), (1, 2.0)])
    prev = {r["row_index"]: r["prev_row_index"] for r in R.previous_reading(df).collect()}
    assert prev == {0: None, 2: 0, 1: 2}


def test_stalled_report(spark):
    df = station(spark, [(h, 9.0) for h in range(9)] + [(h, 3.0) for h in range(10, 20)])
    rep = R.stalled_run_report(df).first()
    assert (rep["stalled_runs"], rep["stalled_rows"], rep["longest_run"]) == (2, 19, 10)


def test_missing_columns_return_input(spark):
    df = spark.createDataFrame([(1, 2.0)], "row_index long, ozone double")
    assert R.drop_stalled_runs(df).count() == 1


def test_runs_cross_midnight_and_empty_days(spark):
    start = dt.datetime(2024, 1, 1, 20, 0)
    rows = [(i, 30.0, -90.0, start + dt.timedelta(hours=i), 4.0) for i in range(8)]
    rows += [(100, 30.0, -90.0, start + dt.timedelta(days=3), 4.0)]
    df = spark.createDataFrame(rows, "row_index long, latitude double, longitude double, reading_time timestamp, ozone double")
    runs = {r["row_index"]: (r["run_id"], r["run_length"]) for r in R.constant_runs(df).collect()}
    assert all(runs[i] == (1, 8) for i in range(8)) and runs[100] == (2, 1)
    assert kept(df) == [100]
    prev = {r["row_index"]: r["prev_row_index"] for r in R.previous_reading(df).collect()}
    assert prev[4] == 3 and prev[100] == 7 and prev[0] is None
