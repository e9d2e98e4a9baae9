"""Accuracy metrics and the numbers behind the observed-versus-predicted plot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed import config as C
from airshed.operators.quantiles import approx_quantile, exact_quantile

OBSERVED = "observed"
PREDICTED = "predicted"


def metric_aggregates(y: str = OBSERVED, p: str = PREDICTED) -> list[Column]:
    """Partial aggregates; combine them with :func:`metric_columns`."""
    e = F.col(y) - F.col(p)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("_mae"),
        F.var_pop(F.col(y)).alias("_vy"),
        F.max(F.abs(e)).alias("_maxe"),
    ]


def metric_columns() -> list[Column]:
    """n, r2 = 1 - SSE/SST, rmse, mae and rse = sqrt(SSE/SST).

    With a constant target r2 is 1 when every error is 0, else 0, and rse is null;
    with one row r2 is null.
    """
    r2 = (
        F.when(F.col("n") <= 1, F.lit(None).cast("double"))
        .when(F.col("_vy") == 0, F.when(F.col("_maxe") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_mse") / F.col("_vy"))
    )
    rse = F.when(F.col("_vy") > 0, F.sqrt(F.col("_mse") / F.col("_vy")))
    return [
        F.col("n").cast("long").alias("n"),
        r2.alias("r2"),
        F.sqrt("_mse").alias("rmse"),
        F.col("_mae").alias("mae"),
        rse.alias("rse"),
    ]


def regression_metrics(df: DataFrame, y: str = OBSERVED, p: str = PREDICTED) -> DataFrame:
    """One row: n, r2, rmse, mae, rse (unweighted)."""
    return df.agg(*metric_aggregates(y, p)).select(*metric_columns())


def fold_metrics(df: DataFrame, y: str = OBSERVED, p: str = PREDICTED, fold_col: str = "fold",
                 extra: list[Column] | None = None) -> DataFrame:
    """Metrics per fold, each about its own mean, plus the pooled row (fold 0,
    fold_label overall) over all rows, in one pass by rollup."""
    aggs = metric_aggregates(y, p) + (extra or [])
    rolled = df.rollup(fold_col).agg(*aggs)
    label = F.when(F.col(fold_col).isNull(), "overall").otherwise(F.concat(F.lit("fold_"), F.col(fold_col).cast("string")))
    extra_names = [c for c in rolled.columns if c not in {fold_col, "n", "_mse", "_mae", "_vy", "_maxe"}]
    return rolled.select(
        F.coalesce(F.col(fold_col), F.lit(0)).cast("int").alias("fold"),
        label.alias("fold_label"),
        *metric_columns(),
        *extra_names,
    )


def calibration_line(df: DataFrame, y: str = OBSERVED, p: str = PREDICTED) -> DataFrame:
    """Least-squares line of predicted on observed: n, slope, intercept (null when
    the observed values are constant)."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(y).alias("_vy"),
        F.regr_slope(F.col(p), F.col(y)).alias("_slope"),
        F.regr_intercept(F.col(p), F.col(y)).alias("_intercept"),
    )
    ok = F.col("_vy") > 0
    return row.select(
        F.col("n").cast("long"),
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
    )


def pooled_values(df: DataFrame, y: str = OBSERVED, p: str = PREDICTED) -> DataFrame:
    """Observed and predicted values in one column (2n rows)."""
    return df.select(F.explode(F.array(F.col(y), F.col(p))).alias("v"))


def plot_range(df: DataFrame, y: str = OBSERVED, p: str = PREDICTED, approximate: bool = False) -> float:
    """hi = max(1, 1.05 q) with q the 0.998 quantile of observed and predicted pooled."""
    pooled = pooled_values(df, y, p)
    q = approx_quantile(pooled, "v", C.PLOT_QUANTILE) if approximate else exact_quantile(pooled, "v", C.PLOT_QUANTILE)
    if q is None:
        return 1.0
    return max(1.0, C.PLOT_MARGIN * q)


def scatter_summary(df: DataFrame, y: str = OBSERVED, p: str = PREDICTED, approximate: bool = False,
                    with_metrics: bool = True) -> DataFrame:
    """hi, the fitted line at 0 and at hi, and (optionally) r2, rmse and mae."""
    hi = plot_range(df, y, p, approximate)
    aggs = metric_aggregates(y, p) + [
        F.var_pop(y).alias("_vx"),
        F.regr_slope(F.col(p), F.col(y)).alias("_slope"),
        F.regr_intercept(F.col(p), F.col(y)).alias("_intercept"),
    ]
    row = df.agg(*aggs)
    ok = F.col("_vx") > 0
    intercept = F.when(ok, F.col("_intercept"))
    slope = F.when(ok, F.col("_slope"))
    cols = [
        F.lit(hi).alias("hi"),
        intercept.alias("line_at_0"),
        (intercept + slope * F.lit(hi)).alias("line_at_hi"),
    ]
    out = row.select(*cols, *metric_columns())
    keep = ["hi", "line_at_0", "line_at_hi"] + (["r2", "rmse", "mae"] if with_metrics else [])
    return out.select(*keep)
