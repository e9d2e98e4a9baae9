import gzip
import os

import pytest
from pyspark.sql import functions as F

from airshed.sources import sinks
from airshed.sources.csv import _files_by_header, read_observation_csv
from airshed.sources.tables import required_scan


def test_csv_row_positions(spark, scratch_dir):
    rows = [(f"{i * 1.5}", f" {i % 7} ", "2024-01-01" if i % 3 else "1/2/2024") for i in range(500)]
    src = spark.createDataFrame(rows, "ozone string, site_num string, date_gmt string")
    path = os.path.join(scratch_dir, "obs_csv")
    src.repartition(4).write.option("header", True).csv(path)
    back = read_observation_csv(spark, path)
    got = back.collect()
    assert sorted(r["row_index"] for r in got) == list(range(500))
    assert all(isinstance(r["ozone"], str) for r in got)
    # Positions follow file order: files by path, rows as stored.
    import glob
    import csv
    expected = []
    for f in sorted(glob.glob(os.path.join(path, "*.csv"))):
        with open(f, newline="") as fh:
            expected += [tuple(r) for r in list(csv.reader(fh))[1:]]
    ordered = [(r["ozone"], r["site_num"], r["date_gmt"]) for r in sorted(got, key=lambda r: r["row_index"])]
    assert ordered == expected


def test_headers_are_found_without_reading_the_files(spark, tmp_path):
    path = tmp_path / "a delivery"
    path.mkdir()
    (path / "1.csv").write_text("row_index,ozone\n1,2.5\n")
    (path / "2.csv").write_text("\ufeffrow_index,ozone\r\n2,3.5\r\n")
    (path / "3.csv.gz").write_bytes(gzip.compress(b"ozone,row_index\n4.5,3\n"))
    (path / "4.csv").write_text("")
    spark.sparkContext.setJobGroup("headers", "")
    try:
        found = _files_by_header(spark, str(path))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {h: sorted(map(os.path.basename, files)) for h, files in found.items()} == {
        "row_index,ozone": ["1.csv", "2.csv"], "ozone,row_index": ["3.csv.gz"]}
    got = read_observation_csv(spark, str(path)).select("row_index", "ozone").collect()
    assert sorted(map(tuple, got)) == [(1, "2.5"), (2, "3.5"), (3, "4.5")]


def test_required_scan_skips_absent(spark):
    df = spark.createDataFrame([(1, "2.0", 3.0, "x")], "row_index long, ozone string, t2m double, extra string")
    out = required_scan(df, ["t2m", "sp"])
    assert out.columns == ["row_index", "t2m", "ozone"]


def test_prediction_sink_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, 10.0, 11.5), (2, 20.0, None)],
                               "row_index long, observed_ozone_ppb double, predicted_ozone_ppb double")
    path = os.path.join(scratch_dir, "preds")
    sinks.write_predictions(df, path)
    again = sinks.write_predictions(df, path)
    assert sorted(again.collect()) == sorted(df.collect())
    listing = sinks.write_tables({"a": df, "empty": df.limit(0)}, os.path.join(scratch_dir, "tables"))
    assert [(r["table_name"], r["rows"]) for r in listing.collect()] == [("a", 2)]


def test_job_folder_follows_input_files(spark, tmp_path):
    from airshed.session import job_folder

    table = str(tmp_path / "tables" / "t.parquet")
    spark.createDataFrame([(1, 2.0)], "a long, b double").write.parquet(table)
    first = job_folder(spark, "job", str(tmp_path / "tables"), inputs=(str(tmp_path / "tables"),))
    assert job_folder(spark, "job", str(tmp_path / "tables"), inputs=(str(tmp_path / "tables"),)) == first
    spark.createDataFrame([(1, 2.0), (3, 4.0)], "a long, b double").write.mode("overwrite").parquet(table)
    assert job_folder(spark, "job", str(tmp_path / "tables"), inputs=(str(tmp_path / "tables"),)) != first
    assert job_folder(spark, "job", str(tmp_path / "tables")) == job_folder(spark, "job", str(tmp_path / "tables"))


def test_csv_delivery_runs_through_both_cleaning_jobs(spark, tmp_path):
    """Rows made up for the test, two of them with unreadable or odd cells."""
    from airshed import config as C
    from airshed.operators.schema import MissingColumnsError
    from airshed.plans import cleaning, series

    names = [C.CSV_HEADERS.get(c, c) for c in (*C.STATION_COLUMNS, C.TARGET, *C.TEMPO_FEATURES)]
    row = [" 0001", "40.5", "-3.25", "2024-01-02", "05:00", "31.5", *["1.5"] * 31]
    rows = [row] * 12 + [['7, "old"\nsite', "unknown", "1d", "bad", "--:--", "oops", *["NA"] * 31], [None, "inf", None, *row[3:]]]
    path, tables = str(tmp_path / "delivery"), str(tmp_path / "tables")
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    df.select(*[f"`{n}`" for n in reversed(names)]).repartition(3).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False).csv(path)
    got = cleaning.load_csv_readings(spark, path, tables)
    assert sorted(r["row_index"] for r in got.collect()) == list(range(14))
    assert {(r["station_key"], r["latitude"], r["ozone"]) for r in got.collect()} == {
        ("1|40.500000|-3.250000", 40.5, 31.5), ('7, "old"\nsite|nan|nan', None, None), ("nan|nan|nan", None, 31.5)}
    assert cleaning.clean_for_training(spark, tables).count() == cleaning.clean_for_cv(spark, tables).count() == 13
    # Series jobs and the funnel run on the loaded table as well; a reading without a place has no series.
    assert series.previous_reading(spark, tables).count() == 12
    assert [r["rows"] for r in cleaning.cleaning_funnel(spark, tables).collect()] == [14, 1, 0, 1, 12]

    # More files, with their columns in another order and one column of their own.
    df.withColumn("extra", F.lit("x")).select("extra", *[f"`{n}`" for n in names]).write.mode("append").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False).csv(path)
    twice = cleaning.load_csv_readings(spark, path, str(tmp_path / "twice"))
    assert sorted(r["row_index"] for r in twice.collect()) == list(range(28))
    columns = [c for c in got.columns if c != "row_index"]
    assert twice.select(columns).exceptAll(got.select(columns)).exceptAll(got.select(columns)).count() == 0

    df.drop("O3", "Site Num").write.option("header", True).csv(str(tmp_path / "short"))
    with pytest.raises(MissingColumnsError, match="Site Num.*O3"):
        cleaning.load_csv_readings(spark, str(tmp_path / "short"), tables)
