import logging

import pytest
from pyspark.sql import Observation

from airshed.operators import clean as K
from airshed.plans import common
from airshed.sources.tables import observations

SCHEMA = "row_index long, ozone string, a double, site_num string, latitude double, longitude double, date_gmt string, time_gmt string"
PLACE = ("1", 1.0, 2.0, "2023-05-01", "04:00")


def readings(spark):
    inf = float("inf")
    rows = [(1, "5", 1.0), (2, "-1", 1.0), (3, "x", 1.0), (4, "-2", inf), (5, "7", None), (6, "0", 2.0)]
    return spark.createDataFrame([(*r, *PLACE) for r in rows] + [(7, "3", 1.0, *PLACE[:4], "25:00")], SCHEMA)


def test_rules_are_counted_while_rows_are_read(spark):
    counts, df = Observation(), readings(spark)
    rows = K.clean_training_rows(df, ["a"], counts=counts)
    assert sorted(r.row_index for r in rows.collect()) == [1, 6, 7]
    assert counts.get == K.rule_counts(df, ["a"]) == {"loaded": 7, "incomplete": 3, "negative": 1}


def test_missing_shares_are_counted_while_rows_are_read(spark):
    profile, df = Observation(), readings(spark)
    rows = K.clean_cv_rows(df, ["a"], profile=profile)
    assert sorted(r.row_index for r in rows.collect()) == [1, 6] == sorted(r.row_index for r in K.clean_cv_rows(df, ["a"]).collect())
    want = {r.column_name: r.missing_fraction for r in K.missing_profile(df, ["a"]).collect()}
    assert profile.get == want and want["reading_time"] == pytest.approx(1 / 7)


def test_jobs_log_what_cleaning_drops(spark, data_dir, caplog):
    folder = f"{data_dir}/sf0.001"
    with caplog.at_level(logging.INFO, "airshed.clean"):
        rows, features = common.training_rows(spark, folder, log_counts=True)
        common.cv_rows(spark, folder, log_counts=True)
    counts = K.rule_counts(observations(spark, folder), features)
    assert rows.count() == counts["loaded"] - counts["incomplete"] - counts["negative"]
    assert f"cleaning {counts['loaded']} readings: {counts['incomplete']} lack a value" in caplog.text
    assert caplog.text.count("missing ") == 20


def test_an_empty_table_is_cleaned_and_refused_for_cross_validation(spark):
    none = readings(spark).limit(0)
    assert K.clean_training_rows(none, ["a"], counts=Observation()).count() == 0
    with pytest.raises(ValueError, match="found 0"):
        K.require_rows(K.clean_cv_rows(none, ["a"]))
