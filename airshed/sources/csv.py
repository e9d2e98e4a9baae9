"""Reading a headed CSV of station hours, with a stable row id.

Cells are read as text (a supplied schema would bind by position, not by header name) and
may hold commas, quotes and line breaks. Row ids and coordinates become numbers at once,
missing where unreadable; the cleaning operators coerce the rest.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed import config as C
from airshed.functions.keys import trimmed
from airshed.functions.numbers import parse_finite_text_number
from airshed.operators.schema import require_columns
from airshed.session import join_small


def _first_line(spark: SparkSession, file: str) -> tuple[str, str | None]:
    """(path, first line) of a text file given by its URI, packed or not; only its beginning is read."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    try:
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        line = jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()
    return path.toString(), line and line.removeprefix("\ufeff")


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` that have each header line; empty files are left out."""
    found: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, header in pool.map(lambda f: _first_line(spark, f), spark.read.text(path).inputFiles()):
            if header is not None:
                found.setdefault(header, []).append(file)
    return dict(sorted(found.items()))


def _headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """All records of the files under ``path``, with the columns that every file has.

    Cells are bound by position within a file, so files are read in groups with the same
    header line, and the groups are put together by name."""
    headers = _files_by_header(spark, path)
    options = {"header": True, "inferSchema": False, "multiLine": True, "escape": '"', "enforceSchema": False}
    read = lambda where: spark.read.options(**options).csv(where).withColumns(
        {"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start")})
    groups = [read(files) for files in headers.values()] if len(headers) > 1 else [read(path)]
    shared = [c for c in groups[0].columns if all(c in g.columns for g in groups)]
    return reduce(DataFrame.unionByName, [g.select([f"`{c}`" for c in shared]) for g in groups])


def read_observation_csv(spark: SparkSession, path: str, row_id: str = C.ROW_ID) -> DataFrame:
    """The file's columns, plus a 0-based row position in file order.

    The position is built from each split's own row numbers plus the row counts of
    the splits before it, so no single task ever sees all rows.
    """
    raw = _headed_csv(spark, path).withColumn("_mid", F.monotonically_increasing_id())
    raw = raw.withColumns({c: parse_finite_text_number(F.col(c)) for c in (C.LATITUDE, C.LONGITUDE) if c in raw.columns})
    if row_id in raw.columns:
        return raw.withColumn(row_id, F.col(row_id).try_cast("long")).drop("_file", "_start", "_mid")
    raw = raw.persist()
    splits = raw.groupBy("_file", "_start").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_file", "_start", "_offset", "_first")
    out = (
        join_small(raw, offsets, ["_file", "_start"])
        .withColumn(row_id, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_file", "_start", "_mid", "_offset", "_first")
    )
    return out.select(row_id, *[c for c in out.columns if c != row_id])


def read_delivery(spark: SparkSession, path: str, features=C.TEMPO_FEATURES, headers: Mapping[str, str] = C.CSV_HEADERS) -> DataFrame:
    """A CSV delivery under this library's column names. ``headers`` gives the header of each
    column that is not spelled like its name; one error names every header that is absent.
    Blank site numbers are missing."""
    wanted = {c: headers.get(c, c) for c in (*C.STATION_COLUMNS, C.TARGET, *features)}
    raw = read_observation_csv(spark, path)
    require_columns(raw, wanted.values(), "CSV")
    rows = raw.select(C.ROW_ID, *[F.col(f"`{header}`").alias(c) for c, header in wanted.items()])
    site = trimmed(C.SITE)
    numbers = {c: parse_finite_text_number(F.col(c).cast("string")) for c in (C.LATITUDE, C.LONGITUDE)}
    return rows.withColumns({C.SITE: F.when(site != "", site), **numbers})
