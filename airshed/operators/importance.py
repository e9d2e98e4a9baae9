"""Permutation importance: the rise in mean squared error when one feature's values
are shuffled among the rows, other columns unchanged.

Each feature gets its own seeded permutation: recipients are ranked by one row
hash, donors by a per-feature hash, and rank r receives the value of the donor
ranked r. All features are scored in one pass, each row once per feature, without
copies of the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators.splits import hash_rank
from airshed.session import join_small

# Donors are ranked in small buckets, of which there are about this many at most over all features.
LEAST_BUCKET_ROWS, MOST_BUCKETS = 2_000, 400_000

Scorer = Callable[[DataFrame], DataFrame]


def permuted_values(df: DataFrame, features, seed: int = C.SEED, row_id: str = C.ROW_ID) -> DataFrame:
    """(row id, feature, value): the value each row receives in that feature's permutation."""
    given = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_v{i}").alias("value")) for i, f in enumerate(features)])
    return permuted_rows(df, features, seed, row_id).select(row_id, F.explode(given).alias("s")).select(row_id, "s.*")


def permuted_rows(df: DataFrame, features, seed: int = C.SEED, row_id: str = C.ROW_ID) -> DataFrame:
    """(row id, ``_v0``, ``_v1``...): what each row receives in the permutation of each feature.

    A row has one rank as recipient for all features, so the donors of a rank are put together
    first and only one row per reading is joined."""
    n = df.count()
    recipients = hash_rank(df.select(row_id), seed, "recipient", row_id, rank_col="rank", n_rows=n)
    long = df.select(
        row_id,
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{f}`").cast("double").alias("value"))
                            for i, f in enumerate(features)])).alias("s"),
    ).select(row_id, "s.*")
    names = [f"_v{i}" for i in range(len(features))]
    donors = _rank_per_feature(long, features, seed, row_id, n).groupBy("rank").agg(
        *[F.max(F.when(F.col("i") == i, F.col("value"))).alias(name) for i, name in enumerate(names)])
    return recipients.join(donors, "rank").groupBy(row_id).agg(*[F.max(name).alias(name) for name in names])


def _rank_per_feature(long: DataFrame, features, seed: int, row_id: str, n: int) -> DataFrame:
    """Ranks the donors of each feature ``i``. Features go by number, as names make the sort slow."""
    salt = F.get(F.array(*[F.lit(f"donor:{f}") for f in features]), F.col("i"))
    rows_per_bucket = max(LEAST_BUCKET_ROWS, n * len(features) // MOST_BUCKETS)
    return hash_rank(long, seed, salt, row_id, by=["i"], rank_col="rank", n_rows=n, rows_per_bucket=rows_per_bucket)


def permutation_importance(df: DataFrame, features, scorer: Scorer, target: str = C.TARGET,
                           seed: int = C.SEED, row_id: str = C.ROW_ID) -> DataFrame:
    """One row per feature: inc_mse = permuted MSE - baseline MSE (may be negative).

    ``scorer`` adds a ``predicted`` column to a DataFrame of feature columns. The
    difference is taken per row before averaging, so a feature the model ignores
    gives exactly 0.
    """
    features = list(features)
    base = scorer(df).select(row_id, target, *[f"`{f}`" for f in features], F.col("predicted").alias("_p0"))
    rows, e0 = base.join(permuted_rows(df, features, seed, row_id), row_id), F.col(target) - F.col("_p0")
    for i, f in enumerate(features):
        e1 = F.col(target) - F.col("predicted")
        scored = scorer(rows.withColumnsRenamed({f: "_own", f"_v{i}": f}))
        rows = scored.withColumn(f"_rise{i}", e1 * e1 - e0 * e0).drop("predicted", f).withColumnRenamed("_own", f)
    rises = rows.agg(*[F.avg(f"_rise{i}").alias(f) for i, f in enumerate(features)])
    return rises.unpivot([], [f"`{f}`" for f in features], "feature", "inc_mse")


def importance_ranking(importance: DataFrame, labels: DataFrame | None = None, top: int | None = None) -> DataFrame:
    """Adds display names (falling back to the feature name) and a rank by inc_mse
    rounded to 9 decimals, descending, ties by feature."""
    out = importance.withColumn("inc_mse", F.round("inc_mse", 9))
    if labels is not None:
        out = join_small(out, labels.select("feature", "display_name"), "feature", "left")
    else:
        out = out.withColumn("display_name", F.lit(None).cast("string"))
    out = out.withColumn("display_name", F.coalesce("display_name", "feature"))
    w = Window.orderBy(F.desc("inc_mse"), F.asc("feature"))
    out = out.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "feature", "display_name", "inc_mse")
    return out.where(F.col("rank") <= top) if top else out
