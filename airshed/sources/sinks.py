"""Writers for predictions, result tables, run summaries and fitted state.

Each writer replaces earlier output at the same path and returns what a reader of
that path gets back, so callers can check the round trip.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PREDICTION_COLUMNS = ("row_index", "observed_ozone_ppb", "predicted_ozone_ppb")
PREDICTION_SCHEMA = "row_index bigint, observed_ozone_ppb double, predicted_ozone_ppb double"


def write_predictions(df: DataFrame, path: str) -> DataFrame:
    """CSV folder with a header: row_index, observed_ozone_ppb, predicted_ozone_ppb."""
    df.select(*PREDICTION_COLUMNS).write.mode("overwrite").option("header", True).csv(path)
    return read_predictions(df.sparkSession, path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(PREDICTION_SCHEMA).csv(path)


def write_result_table(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """A small result table (metrics, importance, trials) as one headed CSV file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)


def write_json_table(df: DataFrame, path: str) -> DataFrame:
    """A table with nested columns (a run summary) as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_done(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "_SUCCESS"))
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_tables(tables: dict[str, DataFrame], output: str) -> DataFrame:
    """Write each non-empty result table to ``output/<name>`` and list what was
    written: (table_name, rows), rows counted by reading each table back."""
    written = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        if df.isEmpty():
            continue
        back = write_result_table(df, posixpath.join(output, name))
        written.append((name, back.count()))
    if spark is None:
        raise ValueError("no tables given")
    return spark.createDataFrame(written, "table_name string, rows bigint")


COMPLETE = "_COMPLETE"


def new_version(parent: str, number: int = 0) -> str:
    """A fresh folder name under ``parent``; later ones, and higher numbers, sort last."""
    return posixpath.join(parent, f"{number:06d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Declare everything in a folder written. Call it last: a folder without this marker
    is never read, so a stop in the middle of writing leaves nothing half-usable."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, COMPLETE))
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()


def complete_versions(spark: SparkSession, parent: str) -> list[str]:
    """The folders under ``parent`` that were declared complete, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(parent, "*", COMPLETE))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted((str(f.getPath().getParent().toString()) for f in found or []), key=posixpath.basename)
