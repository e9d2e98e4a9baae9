"""Streams over a folder of several delivery files built by the test, compared with
the batch jobs over the same rows."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from airshed.operators import clean as K
from airshed.operators.runs import drop_stalled_runs
from airshed.plans.cleaning import funnel_stages
from airshed.streaming import jobs as J
from airshed import config as C

FEATURES = list(C.TEMPO_FEATURES)


@pytest.fixture(scope="module")
def deliveries(spark, data_dir, tmp_path_factory):
    """The small observation table cut into four files, delivered late-rows-first."""
    src = spark.read.parquet(os.path.join(data_dir, "sf0.01", "station_hours.parquet"))
    root = str(tmp_path_factory.mktemp("deliveries"))
    parts = src.withColumn("_part", F.pmod(F.col("row_index") * 7919, F.lit(4)))
    for p in (3, 1, 0, 2):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"p{p}"))
    flat = str(tmp_path_factory.mktemp("flat"))
    import glob
    import time
    for i, p in enumerate((3, 1, 0, 2)):
        for f in glob.glob(os.path.join(root, f"p{p}", "*.parquet")):
            dst = os.path.join(flat, f"delivery-{i}.parquet")
            shutil.copy(f, dst)
            os.utime(dst, (time.time() + i, time.time() + i))
    return src, flat


def test_typed_stream_equals_batch(spark, deliveries, tmp_path):
    src, flat = deliveries
    out = J.typed_stream(spark, flat, str(tmp_path / "typed"), FEATURES, files_per_batch=1)
    batch = K.typed_observations(src, FEATURES)
    assert out.count() == src.count()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    again = J.typed_stream(spark, flat, str(tmp_path / "typed"), FEATURES, files_per_batch=1)
    assert again.count() == src.count()


def test_stalled_stream_equals_batch(spark, deliveries, tmp_path):
    src, flat = deliveries
    paths = J.stalled_stream(spark, flat, str(tmp_path / "stalled"), FEATURES, files_per_batch=1, buckets=8)
    kept = J.kept_rows(spark, paths)
    want = drop_stalled_runs(K.clean_training_rows(src, FEATURES)).select("row_index", "ozone")
    assert kept.exceptAll(want).count() == 0 and want.exceptAll(kept).count() == 0
    funnel = {r["stage"]: r["rows"] for r in spark.read.parquet(paths["funnel"]).collect()}
    batch = {r["stage"]: r["rows"] for r in funnel_stages(src, FEATURES).collect()}
    assert funnel == batch
    assert funnel["loaded"] == sum(v for k, v in funnel.items() if k != "loaded")


def test_stalled_stream_parses_a_delivery_once(spark, deliveries, tmp_path, monkeypatch):
    passes, view = [], K.numeric_view
    monkeypatch.setattr(K, "numeric_view", lambda *args: passes.append(1) or view(*args))
    J.stalled_stream(spark, deliveries[1], str(tmp_path / "once"), FEATURES)
    assert len(passes) == 1


def test_clean_and_missing_streams(spark, deliveries, tmp_path):
    src, flat = deliveries
    clean = J.clean_stream(spark, flat, str(tmp_path / "clean"), FEATURES, files_per_batch=2)
    assert clean.count() == K.clean_training_rows(src, FEATURES).count()
    prof = {r[0]: r[1] for r in J.missing_profile_stream(spark, flat, str(tmp_path / "miss"), FEATURES, 1).collect()}
    want = {r[0]: r[1] for r in K.missing_profile(src, FEATURES).collect()}
    assert prof.keys() == want.keys()
    assert all(abs(prof[k] - want[k]) < 1e-12 for k in want)


def _hours(station, first_id, start, values):
    """Rows of one station: consecutive hours from ``start`` (hours since the epoch)."""
    lat, lon = station
    return [(first_id + i, float(v), lat, lon, (start + i) * 3600) for i, v in enumerate(values) if v is not None]


def test_late_readings_revise_decisions(spark, tmp_path):
    a, b = (1.0, 2.0), (3.5, -4.25)
    day = 24 * 100
    deliveries = [
        # a: two short runs of 5 with hour 5 missing, and a 12-hour run across midnight;
        # b: a 31-hour run over two midnights between changing values.
        _hours(a, 0, day, [5] * 5 + [None] + [5] * 4)
        + _hours(a, 100, day + 20, [7] * 12)
        + _hours(b, 1000, day, [1, 2, 1, 2, 1, 2, 1, 2, 1, 2] + [3] * 31 + [4, 5, 4, 5, 4, 5, 4, 5, 4]),
        # the missing hour arrives late and joins a's two short runs into one of ten
        _hours(a, 5000, day + 5, [5]),
        # a repeated hour in the middle of a's long run splits it into 7 and 6
        _hours(a, 6000, day + 26, [7]),
        # a far-away late reading for b and a new reading for a long after the rest
        _hours(b, 7000, day - 40, [9]) + _hours(a, 8000, day + 24 * 30, [9]),
    ]
    table, staging = str(tmp_path / "decisions"), str(tmp_path / "staging")
    schema = "row_index long, ozone double, latitude double, longitude double, t long"
    delivered = []
    for i, rows in enumerate(deliveries):
        delivered += rows
        new = spark.createDataFrame(rows, schema).withColumn("reading_time", F.timestamp_seconds("t")).drop("t")
        placed = J.placed_readings(new, buckets=4)
        for _ in range(2 if i == len(deliveries) - 1 else 1):  # the last batch is replayed once
            J.revise_decisions(spark, placed, table, f"{staging}/{i}")
        every = spark.createDataFrame(delivered, schema).withColumn("reading_time", F.timestamp_seconds("t")).drop("t")
        want = sorted(r[0] for r in drop_stalled_runs(every).select("row_index").collect())
        decisions = spark.read.parquet(table)
        got = sorted(r[0] for r in decisions.where("kept").select("row_index").collect())
        assert got == want, f"after delivery {i}"
        assert decisions.count() == len(delivered)
    assert 0 not in got and 5000 not in got and 100 in got and 6000 in got


def test_stop_while_publishing_loses_no_row(spark, tmp_path, monkeypatch):
    """Partitions are replaced by deleting them first; a stop in between must not lose them."""
    table = str(tmp_path / "decisions")
    schema = "row_index long, ozone double, latitude double, longitude double, t long"

    def placed(rows):
        new = spark.createDataFrame(rows, schema)
        return J.placed_readings(new.withColumn("reading_time", F.timestamp_seconds("t")).drop("t"), buckets=1)

    first, late = _hours((1.0, 2.0), 0, 2400, range(10)), _hours((1.0, 2.0), 100, 2410, [50])
    J.revise_decisions(spark, placed(first), table, str(tmp_path / "0"))

    def stopped(*_):
        for part in (tmp_path / "decisions").glob("utc_day=*"):
            shutil.rmtree(part)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(J, "publish_decisions", stopped)
        with pytest.raises(RuntimeError):
            J.revise_decisions(spark, placed(late), table, str(tmp_path / "1"))
    J.revise_decisions(spark, placed(late), table, str(tmp_path / "1"))
    assert sorted(r[0] for r in J.kept_rows(spark, {"decisions": table}).collect()) == [*range(10), 100]


def test_unreadable_decisions_are_an_error(spark, tmp_path):
    table = tmp_path / "decisions"
    table.mkdir()
    (table / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        J.kept_rows(spark, {"decisions": str(table)}).collect()
