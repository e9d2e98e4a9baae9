"""Streaming jobs over delivered readings and scoring requests.

Every job reads its table as a file stream in delivery order, keeps its progress
in a checkpoint folder, and writes each micro-batch idempotently (a batch
rewrites only its own output), so a restarted job neither loses nor repeats
rows. ``run_*`` functions start a job, let it consume everything available,
and return the job's result table.

Stalled-sensor runs can be split or joined by late readings, so that job keeps
every located surviving reading in a decision table partitioned by (UTC day,
station bucket), each row flagged kept or not. A run of ``n`` readings spans
``n - 1`` hours, so a new reading can only change decisions within that many
hours of itself. After each batch the job recomputes runs over the new rows'
station-days widened by two such margins, re-decides the rows within one
margin, and overwrites only the partitions holding those rows (an upsert by
partition). Work per batch follows the batch's days, not the station history.

Replacing partitions is not atomic, so the new partitions are first written whole
to a folder of their batch. A batch that is run again after a stop finds them there
and publishes them once more, whatever state the decision table was left in.
"""

from __future__ import annotations

import logging
import math
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators import clean as K
from airshed.operators.clean import READING_TIME
from airshed.operators.runs import ONE_HOUR_SECONDS, SECONDS_PER_DAY, STATION, constant_runs, located_rows
from airshed.operators.schema import require_columns
from airshed.plans.cleaning import stage_table
from airshed.session import BROADCAST_ROW_LIMIT, cut_lineage, delete_path, keep_methods_compilable, path_exists
from airshed.sources.sinks import folder_done

log = logging.getLogger("airshed.streaming")

# Station buckets per day partition of the decision table; more buckets make a late
# reading rewrite fewer stations' rows, at the cost of more, smaller files.
STATION_BUCKETS = 16


def delivery_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file (or folder of files) read as a stream, oldest file first."""
    keep_methods_compilable(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.rstrip("/").endswith(".parquet") and _is_file(spark, path):
        # A single table file among others: watch its folder for that name only.
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def typed_stream(spark: SparkSession, source: str, output: str, features=C.TEMPO_FEATURES,
                 files_per_batch: int | None = None) -> DataFrame:
    """Append every delivered reading, typed, to ``output/table`` exactly once."""
    stream = delivery_stream(spark, source, files_per_batch)
    require_columns(stream, [C.ROW_ID, *C.STATION_COLUMNS, C.TARGET, *features], "required")
    typed = K.typed_observations(stream, features)
    table = posixpath.join(output, "table")
    _run(typed.writeStream.format("parquet").option("path", table).outputMode("append"),
         posixpath.join(output, "checkpoint"))
    return spark.read.schema(typed.schema).parquet(table)


def _batch_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch={batch_id}")


def clean_stream(spark: SparkSession, source: str, output: str, features=C.TEMPO_FEATURES,
                 files_per_batch: int | None = None) -> DataFrame:
    """Append training-ready readings to ``output/clean`` and per-batch rule counts to
    ``output/counts``. Each row is judged on its own values only."""
    stream = delivery_stream(spark, source, files_per_batch)
    require_columns(stream, [*features, C.TARGET], "feature/target")
    clean_root, counts_root = posixpath.join(output, "clean"), posixpath.join(output, "counts")
    keep = [C.ROW_ID, C.TARGET, *features, C.LATITUDE, C.LONGITUDE, C.SITE]

    def batch(df: DataFrame, batch_id: int) -> None:
        K.clean_training_rows(df, features).select(*keep).write.mode("overwrite").parquet(_batch_path(clean_root, batch_id))
        counts = K.rule_counts(df, features)
        df.sparkSession.createDataFrame([(batch_id, counts["loaded"], counts["incomplete"], counts["negative"])],
                                        "batch long, loaded long, incomplete long, negative long") \
            .write.mode("overwrite").parquet(_batch_path(counts_root, batch_id))

    _run(stream.writeStream.foreachBatch(batch), posixpath.join(output, "checkpoint"))
    return spark.read.parquet(clean_root).select(*keep)


UTC_DAY = "utc_day"
BUCKET = "bucket"
DECISION_COLUMNS = [C.ROW_ID, C.TARGET, C.LATITUDE, C.LONGITUDE, READING_TIME, "kept", UTC_DAY, BUCKET]
DECISION_SCHEMA = (f"{C.ROW_ID} long, {C.TARGET} double, {C.LATITUDE} double, {C.LONGITUDE} double, "
                   f"{READING_TIME} timestamp, kept boolean, {UTC_DAY} int, {BUCKET} int")
# Beyond this many distinct days in one batch the partition filter is left to the join alone.
DAY_FILTER_LIMIT = 10_000


def margin_days(min_length: int = C.STALLED_RUN_LENGTH) -> int:
    """Whole days covering the ``min_length - 1`` hours a run of ``min_length`` spans."""
    return max(1, math.ceil((min_length - 1) * ONE_HOUR_SECONDS / SECONDS_PER_DAY))


def placed_readings(rows: DataFrame, buckets: int = STATION_BUCKETS) -> DataFrame:
    """Clean rows with a reading time and coordinates, with their UTC day and station bucket."""
    located = located_rows(rows)
    return located.select(C.ROW_ID, C.TARGET, C.LATITUDE, C.LONGITUDE, READING_TIME).withColumns({
        UTC_DAY: F.floor(F.unix_seconds(F.col(READING_TIME)) / F.lit(SECONDS_PER_DAY)).cast("int"),
        BUCKET: F.pmod(F.xxhash64(F.col(C.LATITUDE), F.col(C.LONGITUDE)), F.lit(buckets)).cast("int"),
    })


def _around(station_days: DataFrame, margin: int) -> DataFrame:
    """The station-days within ``margin`` days of the given ones."""
    shifted = F.explode(F.sequence(F.col(UTC_DAY) - F.lit(margin), F.col(UTC_DAY) + F.lit(margin)))
    return station_days.select(*STATION, BUCKET, shifted.alias(UTC_DAY)).distinct()


def read_decisions(spark: SparkSession, table: str, schema) -> DataFrame | None:
    """The decision table, or None before its first batch. A failed read is an error:
    taking it for an empty table would drop the rows already there."""
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table) else None


def revise_decisions(spark: SparkSession, new: DataFrame, table: str, staging: str,
                     min_length: int = C.STALLED_RUN_LENGTH) -> bool:
    """Add ``new`` (the output of placed_readings) to the decision table and revise
    every decision the new rows can change. ``new`` is read several times, so it should be
    materialised if it is costly.

    ``staging`` is this batch's own folder. It receives the new partitions and the change
    in the number of kept rows before the table is touched; each step that an earlier
    attempt finished is taken from there instead of being repeated. Returns whether this
    call did the staging.
    """
    partitions, change = posixpath.join(staging, "partitions"), posixpath.join(staging, "kept_change")
    missing = not folder_done(spark, change)
    if missing:
        _stage_decisions(spark, new, table, partitions, change, min_length)
    publish_decisions(spark, partitions, table)
    return missing


def publish_decisions(spark: SparkSession, partitions: str, table: str) -> None:
    """Replace the decision table's partitions that a batch has staged."""
    # One writer per partition: the rows of a (day, bucket) are bounded by its
    # stations' hours, and each partition is then one file.
    (spark.read.schema(DECISION_SCHEMA).parquet(partitions).select(*DECISION_COLUMNS).repartition(UTC_DAY, BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(UTC_DAY, BUCKET).parquet(table))


def _stage_decisions(spark: SparkSession, new: DataFrame, table: str, partitions: str, change: str,
                     min_length: int) -> None:
    """Write the partitions that the new rows change, then the change in kept rows."""
    new = new.withColumn("kept", F.lit(None).cast("boolean")).select(*DECISION_COLUMNS)
    existing = read_decisions(spark, table, DECISION_SCHEMA)
    if existing is None:
        # Nothing was decided before, so every row is new and there is nothing around the batch.
        _decide(new.dropDuplicates([C.ROW_ID]), min_length).write.mode("overwrite").parquet(partitions)
        before = 0
    else:
        before = _revise(new, existing, partitions, min_length)
    after = spark.read.schema(DECISION_SCHEMA).parquet(partitions).where("kept").count()
    spark.range(1).select(F.lit(after - before).cast("long").alias("kept_change")).write.mode("overwrite").parquet(change)


def _decide(rows: DataFrame, min_length: int) -> DataFrame:
    runs = constant_runs(rows.drop("kept"))
    return runs.withColumn("kept", F.col("run_length") < F.lit(min_length)).select(*DECISION_COLUMNS)


def _revise(new: DataFrame, existing: DataFrame, partitions: str, min_length: int) -> int:
    """Write the partitions of earlier decisions that the new rows change; returns how many rows
    were kept in them."""
    margin = margin_days(min_length)
    keys = [*STATION, BUCKET, UTC_DAY]
    station_days = new.select(*STATION, BUCKET, UTC_DAY).distinct()
    update = cut_lineage(_around(station_days, margin))
    context = cut_lineage(_around(station_days, 2 * margin))
    context_parts = context.select(UTC_DAY, BUCKET).distinct()
    update_parts = update.select(UTC_DAY, BUCKET).distinct()

    # The station-day tables grow with the batch, not the history; they are counted
    # once (update is a subset of context) and broadcast only under the row limit.
    small = context.count() <= BROADCAST_ROW_LIMIT

    def by_keys(big: DataFrame, side: DataFrame, on, how: str) -> DataFrame:
        return big.join(F.broadcast(side) if small else side, on, how)

    days = [r[0] for r in context_parts.select(UTC_DAY).distinct().limit(DAY_FILTER_LIMIT + 1).collect()]
    if len(days) <= DAY_FILTER_LIMIT:
        existing = existing.where(F.col(UTC_DAY).isin(days))
    rows = by_keys(existing, context_parts, [UTC_DAY, BUCKET], "left_semi").unionByName(new)
    rows = cut_lineage(rows.dropDuplicates([C.ROW_ID]))

    decided = by_keys(_decide(by_keys(rows, context, keys, "left_semi"), min_length), update, keys, "left_semi")
    untouched = by_keys(by_keys(rows, update_parts, [UTC_DAY, BUCKET], "left_semi"), update, keys, "left_anti")
    decided.select(*DECISION_COLUMNS).unionByName(untouched.select(*DECISION_COLUMNS)).write.mode("overwrite").parquet(partitions)
    return by_keys(existing, update_parts, [UTC_DAY, BUCKET], "left_semi").where("kept").count()


def stalled_stream(spark: SparkSession, source: str, output: str, features=C.TEMPO_FEATURES,
                   files_per_batch: int | None = None, buckets: int = STATION_BUCKETS,
                   min_length: int = C.STALLED_RUN_LENGTH) -> dict[str, str]:
    """Remove stalled-sensor runs from the delivery stream, revising stations as late
    readings arrive. Writes per-batch rule counts, the decision table (every placed
    survivor of the other rules, flagged kept or not) and the running funnel."""
    stream = delivery_stream(spark, source, files_per_batch)
    require_columns(stream, [*features, C.TARGET, C.LATITUDE, C.LONGITUDE, C.DATE_TEXT, C.TIME_TEXT], "required")
    paths = {name: posixpath.join(output, name) for name in ("counts", "decisions", "staging", "funnel")}
    published: list[str] = []

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        while published:  # a new batch starts only after the last one is recorded as done
            delete_path(s, posixpath.join(published.pop(), "partitions"))
        # One pass over the batch's wide rows counts them and writes the few columns that decide.
        rules = Observation()
        placed = cut_lineage(placed_readings(K.clean_training_rows(df, features, counts=rules), buckets))
        counts = rules.get
        survivors = counts["loaded"] - counts["incomplete"] - counts["negative"]
        s.createDataFrame([(batch_id, counts["loaded"], counts["incomplete"], counts["negative"], survivors)],
                          "batch long, loaded long, incomplete long, negative long, survivors long") \
            .write.mode("overwrite").parquet(_batch_path(paths["counts"], batch_id))
        staging = _batch_path(paths["staging"], batch_id)
        if revise_decisions(s, placed, paths["decisions"], staging, min_length):
            published.append(staging)
        publish_funnel(s, paths)

    _run(stream.writeStream.foreachBatch(batch), posixpath.join(output, "checkpoint"))
    return paths


def kept_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows the stalled-run stream keeps: row id and target."""
    decisions = read_decisions(spark, paths["decisions"], DECISION_SCHEMA)
    if decisions is None:
        return spark.createDataFrame([], f"{C.ROW_ID} long, {C.TARGET} double")
    return decisions.where(F.col("kept")).select(C.ROW_ID, C.TARGET)


def funnel_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The five funnel counts from the counts of every batch; the decisions are not read."""
    c = spark.read.parquet(paths["counts"]).agg(
        F.sum("loaded").alias("loaded"), F.sum("incomplete").alias("incomplete"),
        F.sum("negative").alias("negative"), F.sum("survivors").alias("survivors")).first()
    changes = spark.read.schema("kept_change long").parquet(posixpath.join(paths["staging"], "batch=*", "kept_change"))
    kept = changes.agg(F.sum("kept_change")).first()[0] or 0
    rows = [("incomplete", c["incomplete"] or 0), ("negative", c["negative"] or 0),
            ("stalled", (c["survivors"] or 0) - kept), ("kept", kept)]
    return stage_table(spark.createDataFrame(rows, "_stage string, rows long"))


def publish_funnel(spark: SparkSession, paths: dict[str, str]) -> None:
    funnel_counts(spark, paths).coalesce(1).write.mode("overwrite").parquet(paths["funnel"])


def missing_profile_stream(spark: SparkSession, source: str, output: str, features=C.TEMPO_FEATURES,
                           files_per_batch: int | None = None) -> DataFrame:
    """Running null-or-NaN counts of the required columns (one stateful global
    aggregate), republished after every batch; returns the current top twenty."""
    stream = delivery_stream(spark, source, files_per_batch)
    num = K.with_station_key(K.with_reading_time(K.coerce_numbers(stream, [C.TARGET, *features])))
    names = [*features, C.TARGET]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.sum(K.is_missing_or_nan(F.col(c)).cast("long")).alias(c) for c in names]
    aggs += [F.sum(F.col(K.READING_TIME).isNull().cast("long")).alias(K.READING_TIME),
             F.sum(F.col(K.STATION_KEY).isNull().cast("long")).alias(K.STATION_KEY)]
    running = num.agg(*aggs)
    table = posixpath.join(output, "counts")

    def batch(df: DataFrame, batch_id: int) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(table)

    _run(running.writeStream.outputMode("complete").foreachBatch(batch), posixpath.join(output, "checkpoint"))
    return profile_from_counts(spark.read.parquet(table), [*names, K.READING_TIME, K.STATION_KEY])


def profile_from_counts(counts: DataFrame, names, top: int = 20) -> DataFrame:
    fractions = counts.select(*[(F.col(n) / F.col("_rows")).alias(n) for n in names])
    long = fractions.unpivot([], list(names), "column_name", "missing_fraction")
    return long.orderBy(F.desc("missing_fraction"), F.asc("column_name")).limit(top)


def score_stream(spark: SparkSession, source: str, output: str, model, scaler: dict, features,
                 files_per_batch: int | None = None) -> DataFrame:
    """Score scoring requests as they arrive with one loaded model and scaler."""
    from airshed.plans.training import score_requests

    stream = delivery_stream(spark, source, files_per_batch)
    require_columns(stream, features, "feature")
    root = posixpath.join(output, "scores")

    def batch(df: DataFrame, batch_id: int) -> None:
        score_requests(df, model, scaler, features).write.mode("overwrite").parquet(_batch_path(root, batch_id))

    _run(stream.writeStream.foreachBatch(batch), posixpath.join(output, "checkpoint"))
    return spark.read.parquet(root).select("request_id", "predicted_ozone_ppb", "scored")
