"""Exact and approximate quantiles with linear interpolation.

The exact form never buffers the whole column in one aggregate: it narrows a
value bracket around the wanted ranks with approximate quantiles (verified by
counting) until the bracket holds few rows, then numbers those rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that may be numbered in one task once the bracket is narrow enough.
LOCAL_ROWS = 200_000
APPROX_ACCURACY = 10_000


def _values(df: DataFrame, col: str) -> DataFrame:
    v = F.col(col).cast("double")
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def _nth_values(vals: DataFrame, ranks: list[int]) -> dict[int, float]:
    """Values at 0-based ranks of a small DataFrame (numbered in one task)."""
    wanted = sorted(set(ranks))
    rn = F.row_number().over(Window.orderBy("v")) - 1
    rows = vals.withColumn("r", rn).where(F.col("r").isin(wanted)).collect()
    return {int(r["r"]): float(r["v"]) for r in rows}


def _from_histogram(hist: DataFrame, q: float, by: list[str]) -> DataFrame:
    """Per group of ``by``: the linear q quantile from a (value ``v``, count ``c``) histogram."""
    w = Window.partitionBy(*by).orderBy("v")
    total = Window.partitionBy(*by)
    cum = hist.withColumns({
        "_hi": F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("c").over(total),
    }).withColumn("_lo", F.col("_hi") - F.col("c"))
    pos = F.lit(q) * (F.col("_n") - 1)
    lo_r = F.floor(pos)
    hi_r = F.least(lo_r + 1, F.col("_n") - 1)
    picked = cum.withColumns({"_pos": pos, "_lr": lo_r, "_hr": hi_r})
    at = lambda r: F.min(F.when((F.col("_lo") <= F.col(r)) & (F.col(r) < F.col("_hi")), F.col("v")))
    agg = picked.groupBy(*by).agg(at("_lr").alias("_vl"), at("_hr").alias("_vh"),
                                  F.first("_pos").alias("_pos"), F.first("_lr").alias("_lr"))
    frac = F.col("_pos") - F.col("_lr")
    return agg.select(*by, (F.col("_vl") + (F.col("_vh") - F.col("_vl")) * frac).alias("quantile"))


def histogram_quantiles(values: DataFrame, q: float, by: list[str]) -> DataFrame:
    """Exact q quantile per group from a histogram of the groups' values (rows ``v``
    plus the ``by`` columns); cheap when values repeat, as rounded readings do."""
    hist = values.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c"))
    return _from_histogram(hist, q, by)


def complement_quantiles(df: DataFrame, col: str, group_col: str, groups: list[int], q: float,
                         max_distinct: int = LOCAL_ROWS) -> dict[int, float | None]:
    """For each group g: the exact q quantile of the column over the rows outside g.

    One pass builds a (group, value) histogram; the complement of g is the total
    histogram minus g's, so no row is copied per group. If values hardly repeat,
    each complement is computed on its own.
    """
    vals = df.select(F.col(group_col).alias("_g"), F.col(col).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    hist = vals.groupBy("_g", "v").agg(F.count(F.lit(1)).alias("c")).persist()
    if hist.count() > max_distinct * max(1, len(groups)):
        hist.unpersist()
        return {g: exact_quantile(df.where(F.col(group_col) != g), col, q) for g in groups}
    totals = hist.groupBy("v").agg(F.sum("c").alias("t"))
    spread = totals.withColumn("held_out", F.explode(F.array(*[F.lit(g) for g in groups])))
    own = hist.select(F.col("_g").alias("held_out"), "v", F.col("c").alias("own"))
    comp = spread.join(own, ["held_out", "v"], "left").select(
        "held_out", "v", (F.col("t") - F.coalesce("own", F.lit(0))).alias("c")).where(F.col("c") > 0)
    out = {r["held_out"]: r["quantile"] for r in _from_histogram(comp, q, ["held_out"]).collect()}
    hist.unpersist()
    return {g: out.get(g) for g in groups}


def exact_quantile(df: DataFrame, col: str, q: float, local_rows: int = LOCAL_ROWS) -> float | None:
    """The q quantile of a column (nulls and NaN ignored), interpolating linearly
    between the order statistics around position q (n - 1).

    Repeating values are answered from a histogram in one pass; otherwise a value
    bracket is narrowed until it holds at most ``local_rows`` rows.
    """
    vals = _values(df, col)
    hist = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    probe = hist.limit(local_rows + 1).count()
    if probe <= local_rows:
        row = _from_histogram(hist.withColumn("_all", F.lit(1)), q, ["_all"]).first()
        return None if row is None else row["quantile"]
    n = vals.count()
    pos = q * (n - 1)
    lo_r = int(math.floor(pos))
    hi_r = min(lo_r + 1, n - 1)
    frac = pos - lo_r
    low, high, below, inside = None, None, 0, n
    accuracy = APPROX_ACCURACY
    while inside > local_rows:
        sub = vals if low is None else vals.where(F.col("v").between(low, high))
        span = max(inside - 1, 1)
        slack = 3.0 / accuracy
        f_lo = max(0.0, (lo_r - below) / span - slack)
        f_hi = min(1.0, (hi_r - below) / span + slack)
        a, b = sub.agg(F.percentile_approx("v", [f_lo, f_hi], accuracy)).first()[0]
        c = sub.agg(
            F.count_if(F.col("v") < a).alias("lt"),
            F.count_if(F.col("v").between(a, b)).alias("in"),
        ).first()
        new_below, new_inside = below + c["lt"], c["in"]
        if a == b and new_below <= lo_r and new_below + new_inside - 1 >= hi_r:
            return float(a)
        if new_below <= lo_r and new_below + new_inside - 1 >= hi_r and new_inside < inside:
            low, high, below, inside = a, b, new_below, new_inside
        else:
            accuracy *= 4
            if accuracy > 10_000_000:
                break
    sub = vals if low is None else vals.where(F.col("v").between(low, high))
    got = _nth_values(sub, [lo_r - below, hi_r - below])
    v_lo, v_hi = got[lo_r - below], got[hi_r - below]
    return v_lo + (v_hi - v_lo) * frac


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = APPROX_ACCURACY) -> float | None:
    """An actual value of the column whose rank is within n / accuracy of the exact
    position; one pass, bounded memory."""
    row = _values(df, col).agg(F.percentile_approx("v", q, accuracy)).first()
    return None if row[0] is None else float(row[0])
