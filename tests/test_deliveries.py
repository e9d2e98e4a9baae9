import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from airshed import config as C
from airshed.operators import copies
from airshed.operators import deliveries as D
from airshed.operators.copies import copied_weather
from airshed.plans import deliveries as jobs

SCHEMA = "row_index long, received_at timestamp, latitude double, longitude double, station_key string, reading_time timestamp, ozone double, t2m double"


def _at(hour):
    return dt.datetime(2023, 5, 1) + dt.timedelta(hours=hour)


def test_newest_value_that_is_not_missing_wins(spark):
    rows = [(1, _at(0), 1.0, 2.0, "a", _at(0), 10.0, 5.0), (2, _at(9), 1.0, 2.0, "a", _at(0), None, 6.0),
            (3, _at(9), 1.0, 2.0, "a", _at(0), None, None), (4, _at(0), None, 2.0, "a", _at(0), 1.0, 1.0),
            (5, _at(0), 1.0, float("nan"), "a", _at(0), 1.0, 1.0), (6, _at(0), 1.0, 2.0, "a", None, 1.0, 1.0)]
    got = D.current_readings(spark.createDataFrame(rows, SCHEMA), ["ozone", "t2m"]).collect()
    assert got == [("a", _at(0), 3, 3, 10.0, 6.0)]


def _below_exchange(df, keys):
    """What the plan does before it brings rows with the same ``keys`` together."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index(f"hashpartitioning({keys}#"):]


def test_readings_are_merged_after_one_exchange(spark):
    df = spark.createDataFrame([(i, _at(i % 3), 1.0, 2.0, "a", _at(i % 2), float(i), None) for i in range(9)], SCHEMA)
    merged = D.current_readings(df, ["ozone", "t2m"])
    assert "Aggregate" not in _below_exchange(merged, "reading_time")
    assert sorted((r.row_index, r.deliveries, r.ozone) for r in merged.collect()) == [(5, 4, 5.0), (8, 5, 8.0)]


def test_hours_of_a_day_meet_before_they_are_combined(spark):
    df = spark.createDataFrame([(h, _at(0), 1.0, 2.0, "a", _at(h), float(h), None) for h in range(40)], SCHEMA)
    assert "Aggregate" not in _below_exchange(D.daily_max_8h(df), "station_key")


def test_county_report_computes_daily_values_once(spark, data_dir, tmp_path, monkeypatch):
    seen, report = [], D.county_report
    monkeypatch.setattr(D, "county_report", lambda daily, sites: seen.append(daily) or report(daily, sites))
    jobs.county_ozone_report(spark, f"{data_dir}/sf0.001", str(tmp_path))
    assert "parquet" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_daily_maximum_matches_a_plain_loop(spark):
    values = {h: float((h * 37) % 50) for h in range(60) if h % 9 and not 20 < h < 26}
    rows = [(h, _at(0), 1.0, 2.0, "a", _at(h), v, None) for h, v in values.items()] + [(99, _at(0), 1.0, 2.0, "a", _at(23), -1.0, None)]
    want = {}
    for start in range(-7, 60):
        seen = [values[h] for h in range(start, start + 8) if h in values]
        if len(seen) >= 6:
            want.setdefault(_at(start).date(), []).append(sum(seen) / len(seen))
    got = {r.date: (round(r.max_8h_ozone, 9), r.valid_windows) for r in D.daily_max_8h(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {d: (round(max(m), 9), len(m)) for d, m in want.items()}


def test_no_delivery_is_lost(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    merged = jobs.current_readings(spark, folder, str(tmp_path))
    left_out = spark.read.parquet(str(tmp_path / "unmatched")).count()
    total = spark.read.parquet(f"{folder}/station_hours.parquet").count()
    assert merged.groupBy().sum("deliveries").first()[0] + left_out == total
    assert merged.select("station_key", "reading_time").distinct().count() == merged.count()
    assert jobs.daily_max_8h_ozone(spark, folder).count() > 0


def test_days_are_gmt_in_any_session_time_zone(spark):
    df = spark.createDataFrame([(h, _at(0), 1.0, 2.0, "a", _at(h), float(h), None) for h in range(40)], SCHEMA).persist()
    want = sorted(D.daily_max_8h(df).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(D.daily_max_8h(df).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_gaps_are_filled_from_readings_a_day_apart_at_most(spark):
    values = {0: 10.0, 1: None, 20: None, 24: 34.0, 30: None, 49: 5.0, 50: None, 60: None, 73: 5.0, 90: None}
    rows = [(h, _at(0), 1.0, 2.0, "a", _at(h), 1.0, v) for h, v in values.items()] + [(99, _at(0), 1.0, 2.0, "b", _at(1), 1.0, None)]
    got = {r.row_index: (r.t2m, r.filled) for r in D.fill_gaps(spark.createDataFrame(rows, SCHEMA), "t2m").collect()}
    assert got == {0: (10.0, False), 1: (11.0, True), 20: (30.0, True), 24: (34.0, False), 30: (None, False), 49: (5.0, False), 50: (5.0, True),
                   60: (5.0, True), 73: (5.0, False), 90: (None, False), 99: (None, False)}


def test_county_report_matches_a_plain_count(spark):
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(days=n)
    daily = [("a", day(i), float(60 + 3 * i)) for i in range(6)] + [("b", day(i), 70.0004) for i in range(3)] + [("c", day(0), 99.0), ("a", day(400), 1.0), ("d", day(1), 1.0)]
    sites = [(1, "a", "old"), (2, "a", "X "), (3, "b", "X"), (4, "c", " ")]
    report, unknown = D.county_report(spark.createDataFrame(daily, "station_key string, date date, max_8h_ozone double"),
                                      spark.createDataFrame(sites, "site_id long, station_key string, county_code string"))
    assert sorted(map(tuple, report.collect())) == [("X", 2023, 2, 6, 2, 66.0), ("X", 2024, 1, 1, 0, None)]
    assert {r[0] for r in unknown.collect()} == {"c", "d"}


def test_interpolation_uses_other_stations_only(spark):
    keys = ["1|40.000000|-3.000000", "2|41.000000|-3.000000", "3|40.000000|-2.000000", "4|60.000000|20.000000", "5|40.000000|-3.000001"]
    rows = [(i, _at(0), 1.0, 2.0, k, _at(0), 10.0 * i, None) for i, k in enumerate(keys)] + [(9, _at(0), 1.0, 2.0, keys[1], _at(1), 7.0, None)]
    got = {(r.station_key, r.reading_time): r for r in D.interpolated_from_others(spark.createDataFrame(rows, SCHEMA)).collect()}

    def km(a, b):
        (p, q), (u, v) = ([math.radians(float(x)) for x in k.split("|")[1:]] for k in (a, b))
        return 6371 * math.acos(min(1.0, math.sin(p) * math.sin(u) + math.cos(p) * math.cos(u) * math.cos(q - v)))

    for i, key in enumerate(keys):
        near = [(1 / max(1.0, km(key, k)) ** 2, 10.0 * j) for j, k in enumerate(keys) if j != i and km(key, k) <= 500]
        want = sum(w * v for w, v in near) / sum(w for w, _ in near) if near else None
        assert got[key, _at(0)].stations == len(near)
        assert got[key, _at(0)].predicted_ozone_ppb == (want if want is None else pytest.approx(want, rel=1e-5))
    assert got[keys[1], _at(1)].stations == 0


def test_copied_weather_matches_all_pairs(spark):
    draw, nan = random.Random(4), float("nan")
    feeds = [[float(draw.randint(0, 3)) for _ in C.WEATHER_FEATURES] for _ in range(4)]
    rows = []
    for i in range(300):
        values = list(feeds[min(draw.randint(0, 8), 3)])
        for _ in range(draw.randint(0, 3)):
            values[draw.randrange(16)] = draw.choice([None, nan, float("inf"), -0.0, 0.0, 7.0])
        # Places on the border of a cell are not beyond it.
        rows.append((i, draw.choice([10.0, 10.25, 10.5, None, nan]), draw.choice([-3.0, -3.25, -2.75]), *values))
    schema = "row_index long, latitude double, longitude double, " + ", ".join(f"{c} double" for c in C.WEATHER_FEATURES)

    def copies(a, b):
        same = sum(x is not None and math.isfinite(x) and x == y for x, y in zip(a[3:], b[3:]))
        placed = all(r[1] is not None and math.isfinite(r[1]) for r in (a, b))
        return same >= 14 and placed and (abs(a[1] - b[1]) > 0.25 or abs(a[2] - b[2]) > 0.25)

    want = {a[0]: min(m) for a in rows if (m := [b[0] for b in rows if copies(a, b)])}
    df = spark.createDataFrame(rows, schema)
    assert 20 < len(want) < 300 and {tuple(r) for r in copied_weather(df).collect()} == set(want.items())
    assert copied_weather(df.limit(0)).count() == 0


def test_all_cores_compare_suspected_copies(spark, monkeypatch):
    parts, cut = {}, copies.cut_lineage
    monkeypatch.setattr(copies, "cut_lineage", lambda df: parts.update({tuple(df.columns): (out := cut(df)).rdd.getNumPartitions()}) or out)
    rows = [(i, float(i % 4), 1.0, *[float(i // 4)] * 16) for i in range(400)]
    schema = "row_index long, latitude double, longitude double, " + ", ".join(f"{c} double" for c in C.WEATHER_FEATURES)
    assert copies.copied_weather(spark.createDataFrame(rows, schema)).count() == 400
    assert min(n for columns, n in parts.items() if "spot" in columns and "weather" in columns) >= spark.sparkContext.defaultParallelism


def test_only_likely_copies_are_brought_together_by_weather(spark, monkeypatch):
    sizes, cut = {}, copies.cut_lineage
    monkeypatch.setattr(copies, "cut_lineage", lambda df: sizes.update({tuple(df.columns): (out := cut(df)).count()}) or out)
    # Reading 400 repeats reading 7 far away but for two values; 401 repeats it in place.
    rows = [(i, 1.0, 1.0, *[float(16 * i + j) for j in range(16)]) for i in range(400)]
    rows += [(400, 5.0, 1.0, None, *rows[7][4:-1], -1.0), (401, *rows[7][1:])]
    schema = "row_index long, latitude double, longitude double, " + ", ".join(f"{c} double" for c in C.WEATHER_FEATURES)
    got = copies.copied_weather(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(7, 400), (400, 7), (401, 400)]
    assert sizes["weather", "latitude", "longitude", "first"] == 2


def test_blocks_of_stations_predict_as_all_pairs_do(monkeypatch):
    draw = np.random.default_rng(8)
    n = 700
    lat, lon = draw.uniform(25, 49, n), draw.uniform(-179, 179, n) // 8 * 8 + draw.uniform(0, 3, n)
    lat[5] = np.nan
    table = pa.table({"station_key": [str(i) for i in range(n)], "reading_time": [_at(0)] * n, "latitude": lat, "longitude": lon,
                      "observed_ozone_ppb": draw.uniform(0, 90, n)})
    places = np.stack([np.cos(np.radians(lat)) * np.cos(np.radians(lon)), np.cos(np.radians(lat)) * np.sin(np.radians(lon)), np.sin(np.radians(lat))], axis=1)
    assert sum(len(rows) * len(others) for rows, others in D._blocks(places)) < n * n / 4
    blocks = D._interpolate(table).to_pandas()
    monkeypatch.setattr(D, "BLOCK_ROWS", n)
    whole = D._interpolate(table).to_pandas()
    assert blocks["stations"].tolist() == whole["stations"].tolist() and blocks["stations"].max() > 5
    np.testing.assert_allclose(blocks["predicted_ozone_ppb"], whole["predicted_ozone_ppb"], rtol=1e-12)
