"""Exact-size random samples, holdout splits and folds.

Randomness comes from a seeded hash of the row id, so results are repeatable and
do not depend on partitioning. A global rank by that hash is built without one
giant partition: rows are bucketed by the hash's leading bits, numbered within
each bucket, and offset by the counts of the buckets before.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed import config as C
from airshed.functions import row_hash
from airshed.operators.clean import READING_DATE, STATION_KEY
from airshed.session import cut_lineage, join_small

log = logging.getLogger("airshed.splits")

ROWS_PER_BUCKET = 2_000_000


def hash_rank(df: DataFrame, seed: int = C.SEED, salt="", row_id: str = C.ROW_ID,
              by=(), rank_col: str = "rank", n_rows: int | None = None,
              rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``rank_col``: 1-based position of each row in a seeded random order,
    within each group of ``by`` (the whole table when empty). Smaller buckets sort faster,
    but each has a row in a table of offsets; the ranks are the same."""
    by, order = list(by), ["_h", row_id]
    n = n_rows if n_rows is not None else df.count()
    bits = max(0, math.ceil(math.log2(max(1.0, n / rows_per_bucket))))
    h = row_hash(row_id, seed, salt)
    bucket = F.shiftright("_h", 64 - bits) if bits > 0 else F.lit(0).cast("long")
    hashed = df.withColumn("_h", h).withColumn("_b", bucket)
    if not by or bits == 0:
        return _numbered(hashed, by, order, rank_col).drop("_h")
    # One task gets the same range of hashes of every group, so rows of like rank are together. Rows travel
    # without their hash and get it again on arrival, since random bits can't be compressed.
    sizes = cut_lineage(_bucket_sizes(hashed, by))
    placed = df.repartitionByRange(F.shiftright(h, 64 - bits)).withColumn("_h", h).withColumn("_b", bucket)
    return _numbered(placed, by, order, rank_col, sizes).drop("_h")


def _bucket_sizes(df: DataFrame, by: list) -> DataFrame:
    return df.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))


def _numbered(df: DataFrame, by: list, order: list, rank_col: str, sizes: DataFrame | None = None) -> DataFrame:
    """Numbers the rows of each group of ``by`` from 1: bucket ``_b`` after bucket, each in
    ``order``. The buckets are the only windows over rows. Their ``sizes`` are counted unless given."""
    counts = _bucket_sizes(df, by) if sizes is None else sizes
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = F.row_number().over(Window.partitionBy("_b", *by).orderBy(*order))
    ranked = join_small(df, offsets, [*by, "_b"]).withColumn(rank_col, (F.col("_off") + within).cast("long"))
    return ranked.drop("_b", "_off")


def exact_sample(df: DataFrame, n: int | None, seed: int = C.SEED, row_id: str = C.ROW_ID) -> DataFrame:
    """Exactly ``n`` distinct rows without replacement, each equally likely; every
    row when ``n`` is unset or not below the row count."""
    if n is None:
        return df
    total = df.count()
    if n >= total:
        return df
    return hash_rank(df, seed, "sample", row_id, n_rows=total).where(F.col("rank") <= n).drop("rank")


def holdout_sizes(n: int, test: float = C.TEST_FRACTION, validation: float = C.VALIDATION_FRACTION) -> tuple[int, int, int]:
    """(train, validation, test) sizes: test takes ceil(test n); validation takes
    ceil(validation / (1 - test) * rest) of the rest; train the remainder."""
    n_test = math.ceil(test * n)
    rest = n - n_test
    n_val = math.ceil((validation / (1.0 - test)) * rest)
    return rest - n_val, n_val, n_test


def holdout_split(df: DataFrame, test: float = C.TEST_FRACTION, validation: float = C.VALIDATION_FRACTION,
                  seed: int = C.SEED, row_id: str = C.ROW_ID) -> DataFrame:
    """Adds ``split``: train, validation or test, with exact sizes."""
    n = df.count()
    n_train, n_val, n_test = holdout_sizes(n, test, validation)
    log.info("holdout sizes: %s to train, %s to validate, %s to test", n_train, n_val, n_test)
    ranked = hash_rank(df, seed, "holdout", row_id, n_rows=n)
    split = (
        F.when(F.col("rank") <= n_test, "test")
        .when(F.col("rank") <= n_test + n_val, "validation")
        .otherwise("train")
    )
    return ranked.withColumn("split", split).drop("rank")


def random_folds(df: DataFrame, k: int = C.N_FOLDS, seed: int = C.SEED, row_id: str = C.ROW_ID) -> DataFrame:
    """Adds ``fold`` 1..k: shuffled, folds 1..n mod k hold one extra row."""
    ranked = hash_rank(df, seed, "kfold", row_id)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k + 1).cast("int")).drop("rank")


def date_blocks(df: DataFrame, k: int = C.N_FOLDS, date_col: str = READING_DATE) -> DataFrame:
    """(date, fold): the sorted distinct dates cut into k contiguous blocks, the first
    d mod k blocks one date longer. The table has one row per calendar day."""
    dates = df.select(date_col).distinct()
    d = dates.count()
    if d < k:
        raise ValueError(f"Temporal folds need at least {k} distinct dates; found {d}")
    return dates.withColumn("fold", F.ntile(k).over(Window.orderBy(date_col)).cast("int"))


def temporal_folds(df: DataFrame, k: int = C.N_FOLDS, date_col: str = READING_DATE) -> DataFrame:
    """Adds ``fold``: the block of contiguous calendar dates that holds the row's date."""
    return join_small(df, date_blocks(df, k, date_col), date_col)


def greedy_turns(sizes: list[tuple[int, int]], k: int) -> list[tuple[int, int, list[int]]]:
    """Balance groups over k folds, given (rows per group, number of such groups).

    Largest groups first, each into the fold with the fewest rows so far (lowest fold
    number on ties). Groups of one size take the folds in turn until a fuller fold joins
    in, so at most k rows per size say it all: (size, first group, folds), where group g
    (from 0) of that size, up to the next row's first group, goes to
    ``folds[(g - first) % len(folds)]``.
    """
    groups = sum(m for _, m in sizes)
    if groups < k:
        raise ValueError(f"Cannot make {k} spatial folds from {groups} station groups")
    load = dict.fromkeys(range(1, k + 1), 0)
    turns = []
    for size, m in sorted(sizes, reverse=True):
        first = 0
        while first < m:
            order = sorted(load, key=lambda f: (load[f], f))
            lowest = order[0]
            # In this cycle: the folds whose turn comes before the lowest one's next.
            active = [f for f in order if (load[f], f) < (load[lowest] + size, lowest)]
            waiting = [(load[f] - load[lowest], f) for f in order[len(active):]]
            cycles = min((d // size - (d % size == 0 and f < lowest) for d, f in waiting), default=m)
            n = min(m - first, cycles * len(active))
            turns.append((size, first, active))
            for i, f in enumerate(active):
                load[f] += size * (n // len(active) + (i < n % len(active)))
            first += n
    return turns


def station_folds(df: DataFrame, k: int = C.N_FOLDS, group_col: str = STATION_KEY) -> DataFrame:
    """(group, fold) for whole station groups, balanced greedily by row count.

    Groups of equal size take their turns in descending order of their name. Only the
    number of groups of each size reaches the driver.
    """
    groups = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_size"))
    groups = cut_lineage(groups.repartitionByRange("_size", F.desc(group_col)).withColumn("_b", F.spark_partition_id()))
    sizes = [(r[0], r[1]) for r in groups.groupBy("_size").count().collect()]
    turns = df.sparkSession.createDataFrame(greedy_turns(sizes, k), "_size long, _first long, _folds array<int>")
    turns = turns.groupBy("_size").agg(F.sort_array(F.collect_list(F.struct("_first", "_folds"))).alias("_turns"))
    ranked = join_small(_numbered(groups, ["_size"], [F.desc(group_col)], "rank"), turns, "_size")
    place = F.col("rank") - 1
    turn = F.element_at(F.filter("_turns", lambda t: t["_first"] <= place), -1)
    folds = turn["_folds"]
    fold = F.element_at(folds, ((place - turn["_first"]) % F.size(folds) + 1).cast("int"))
    return ranked.select(group_col, fold.alias("fold"))


def spatial_folds(df: DataFrame, k: int = C.N_FOLDS, group_col: str = STATION_KEY) -> DataFrame:
    """Adds ``fold``: every row of a station group gets its group's fold."""
    return join_small(df, station_folds(df, k, group_col), group_col)


def fold_roles(df: DataFrame, k: int = C.N_FOLDS) -> DataFrame:
    """One row per held-out fold and row: role is validation in its own fold, else train."""
    return df.withColumn("held_out", F.explode(F.sequence(F.lit(1), F.lit(k)))).withColumn(
        "role", F.when(F.col("fold") == F.col("held_out"), "validation").otherwise("train")
    )


def fold_profile(df: DataFrame, extra: str | None = None) -> DataFrame:
    """Per fold: n_train, n_validation, and for ``extra='dates'`` the validation date
    range, for ``extra='stations'`` the number of distinct station groups."""
    aggs = [F.count(F.lit(1)).alias("n_validation")]
    if extra == "dates":
        aggs += [F.min(READING_DATE).alias("date_from"), F.max(READING_DATE).alias("date_to")]
    if extra == "stations":
        aggs += [F.count_distinct(STATION_KEY).alias("n_validation_site_locations")]
    per_fold = df.groupBy("fold").agg(*aggs)
    total = F.sum("n_validation").over(Window.partitionBy(F.lit(1)))
    return per_fold.withColumn("n_train", total - F.col("n_validation"))
