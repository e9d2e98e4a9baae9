"""Readings whose weather was copied from another station, as a faulty join upstream does."""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators.clean import coerce_numbers, nonfinite_to_null
from airshed.session import cut_lineage, join_small, spread_if_narrow

# So many weather values may differ or be missing in a copy.
MAY_DIFFER = 2
# Stations closer than this, in both directions, may share a cell of the weather grid.
CELL_DEGREES = 0.25
# The weather of suspected copies is compared in so many blocks.
BLOCKS = 4

PLACE = ["latitude", "longitude"]


def _apart(rows: DataFrame, by: str, *more: Column) -> DataFrame:
    """The values of ``by`` that occur at places too far apart for one grid cell, with more aggregates."""
    spread = rows.groupBy(by).agg(*[(F.max(c) - F.min(c)).alias(c) for c in PLACE], *more)
    return spread.where(" OR ".join(f"{c} > {CELL_DEGREES}" for c in PLACE)).drop(*PLACE)


def _wide_hash(*columns) -> Column:
    """A hash of 128 bits, wide enough to stand for the values themselves."""
    return F.struct(*[F.xxhash64(F.lit(i), *columns).alias(f"h{i}") for i in range(2)])


def _sharing(rows: DataFrame, choices) -> DataFrame:
    """The rows that share all values of one of ``choices`` (positions in ``weather``) with a place too
    far away for one grid cell; a row comes once for each such choice."""
    keys = []
    for number, chosen in enumerate(choices):
        values = [F.get("weather", F.lit(i)) for i in chosen]
        whole = sum((v.isNull().cast("int") for v in values), F.lit(0)) == 0
        keys.append(F.when(whole, F.xxhash64(F.lit(number), *values)))
    keyed = rows.select("*", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    return join_small(keyed, cut_lineage(_apart(keyed, "key")), "key", "left_semi").drop("key")


def _least_elsewhere(rows: DataFrame, by: str) -> DataFrame:
    """Adds ``match``: the least ``first`` among the rows with the same ``by`` that lie more than a
    cell away, or null. Needs one row per ``by`` and place.

    A row lies elsewhere if it is far enough to the south, north, west or east. Along each direction
    a running minimum up to the cell's border gives the answer, so no pairs are formed."""
    steps = []
    for way, at in enumerate((F.col("latitude"), -F.col("latitude"), F.col("longitude"), -F.col("longitude"))):
        # A border stands before the rows that lie on it, since they are not beyond it.
        steps.append(F.struct(F.lit(way).alias("way"), (at - CELL_DEGREES).alias("at"), F.lit(False).alias("row"), F.lit(None).cast("long").alias("seen")))
        steps.append(F.struct(F.lit(way).alias("way"), at.alias("at"), F.lit(True).alias("row"), F.col("first").alias("seen")))
    walked = rows.select(by, *PLACE, F.explode(F.array(*steps)).alias("step")).select(by, *PLACE, "step.*")
    along = Window.partitionBy(by, "way").orderBy("at", "row").rowsBetween(Window.unboundedPreceding, 0)
    return walked.withColumn("match", F.min("seen").over(along)).where("NOT row").groupBy(by, *PLACE).agg(F.min("match").alias("match"))


def copied_weather(readings: DataFrame, features=C.WEATHER_FEATURES, row_id: str = C.ROW_ID) -> DataFrame:
    """(row id, ``match_row_index``) for each reading that has the weather of a reading elsewhere: all
    but MAY_DIFFER of ``features`` are present in both and equal, and the latitudes or the longitudes
    differ by more than CELL_DEGREES. The match is the least row id among such readings.

    Missing and non-finite values equal nothing; readings without finite coordinates match nothing.

    Two copies agree in at least one of three whole blocks of values; readings that share no such block
    with a distant place are left out first, by one aggregate of hashes. The others count as one where
    weather and place are the same, and must share two of four blocks. What remains is grouped by every
    choice of values that a copy must share, so a group holds copies only, and its rows are no more than
    there are places."""
    features = list(features)
    n, columns = len(features), [*features, *PLACE]
    typed = nonfinite_to_null(coerce_numbers(readings.select(row_id, *columns), columns), columns)
    present = sum((F.col(f"`{f}`").isNotNull().cast("int") for f in features), F.lit(0))
    rows = typed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (present >= n - MAY_DIFFER)).select(
        F.col(row_id).cast("long").alias(row_id), F.array(*[f"`{f}`" for f in features]).alias("weather"), *PLACE)
    rows = cut_lineage(spread_if_narrow(rows))
    # Neighbouring columns are often alike, such as the cloud covers, so each of these blocks takes every third.
    likely = _sharing(rows, [range(i, n, MAY_DIFFER + 1) for i in range(MAY_DIFFER + 1)])
    spots = cut_lineage(likely.groupBy("weather", *PLACE).agg(F.min(row_id).alias("first")))

    blocks = [range(i * n // BLOCKS, (i + 1) * n // BLOCKS) for i in range(BLOCKS)]
    suspects = _sharing(spots, [[*chain(*chosen)] for chosen in combinations(blocks, BLOCKS - MAY_DIFFER)]).distinct()
    # They are few, but each is compared under every choice of values, so all cores take part.
    tasks = 4 * readings.sparkSession.sparkContext.defaultParallelism
    suspects = cut_lineage(suspects.repartition(tasks).withColumn("spot", F.monotonically_increasing_id()))

    left_out = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(n), MAY_DIFFER)])
    shared = F.filter("weather", lambda _, at: (at != F.col("out.i")) & (at != F.col("out.j")))
    choices = (suspects.select("*", F.explode(left_out).alias("out")).withColumn("shared", shared)
               .where(~F.exists("shared", lambda v: v.isNull()))
               .select("spot", "first", *PLACE, _wide_hash("out", "shared").alias("key")))
    # Full copies meet under every choice; of groups with the same members one is enough.
    members = [F.bit_xor(F.xxhash64(F.lit(i), "spot")).alias(f"members{i}") for i in range(2)]
    groups = _apart(choices, "key", *members).groupBy("members0", "members1").agg(F.min("key").alias("key")).select("key")
    choices = cut_lineage(join_small(choices, cut_lineage(groups), "key", "left_semi"))
    found = _least_elsewhere(choices.groupBy("key", *PLACE).agg(F.min("first").alias("first")), "key").where("match IS NOT NULL")
    least = choices.join(found, ["key", *PLACE]).groupBy("spot").agg(F.min("match").alias("match_row_index"))
    copies = suspects.join(least, "spot").select("weather", *PLACE, "match_row_index")
    return join_small(rows, cut_lineage(copies), ["weather", *PLACE]).select(row_id, "match_row_index")
