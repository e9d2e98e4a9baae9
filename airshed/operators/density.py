"""Gaussian kernel density of (observed, predicted) pairs, as in the density-coloured
scatter plot.

Bandwidth is Scott's rule with the full sample covariance: H = m^(-1/3) C, and
density_i = mean_j exp(-d' H^-1 d / 2) / (2 pi sqrt(det H)), d = x_i - x_j, j = i
included. Points are whitened so that d' H^-1 d is a plain squared distance, cut
into blocks, and every (probe block, source block) pair is one cogrouped task
that sums kernels with NumPy; no pair of rows is ever materialised. The work is
quadratic in the number of points, which callers bound by sampling.

``grid_density`` takes any number of points. Each one is shared out among the four corners
of its grid cell, kernels are summed between corners, and a point's density is interpolated
from its own corners. The grid is cut into tiles that only need their neighbours, so a task
holds a bounded number of corners however many points there are.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from airshed import config as C
from airshed.session import cut_lineage, join_small

# Ship this module's task functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grid lines per bandwidth, and bandwidths per tile side. Kernels further than a tile away are
# left out; they add less than 0.1% of the greatest density.
GRID_STEPS = 50
TILE_SIDE = 5

BLOCK_ROWS = 4000
KERNEL_TASKS = 200
# Cells of a kernel matrix computed at once, few enough to stay in a processor's cache.
CHUNK_CELLS = 40_000


def _bandwidth(df: DataFrame, x: str, y: str):
    s = df.agg(
        F.count(F.lit(1)).alias("m"),
        F.var_samp(x).alias("vx"),
        F.var_samp(y).alias("vy"),
        F.covar_samp(x, y).alias("cxy"),
    ).first()
    m = int(s["m"])
    if m < 2 or s["vx"] is None or s["vy"] is None:
        return m, None
    scale = m ** (-1.0 / 3.0)
    a, b, c = s["vx"] * scale, s["cxy"] * scale, s["vy"] * scale
    det = a * c - b * b
    if not (det > 1e-12 * max(a * c, 1e-300)) or a <= 0:
        return m, None
    inv = (c / det, -b / det, a / det)
    return m, (det, inv)


def _kernel_sums(key, probe: pd.DataFrame, source: pd.DataFrame) -> pd.DataFrame:
    if probe.empty or source.empty:
        return pd.DataFrame({"rid": pd.Series([], dtype="int64"), "s": pd.Series([], dtype="float64")})
    p1, p2 = probe["u1"].to_numpy(), probe["u2"].to_numpy()
    s1, s2 = source["s1"].to_numpy(), source["s2"].to_numpy()
    step = max(1, CHUNK_CELLS // max(1, len(s1)))
    out = np.empty(len(p1))
    for i in range(0, len(p1), step):
        d1 = p1[i:i + step, None] - s1[None, :]
        d2 = p2[i:i + step, None] - s2[None, :]
        d1 *= d1
        d2 *= d2
        d1 += d2
        d1 *= -0.5
        out[i:i + step] = np.exp(d1, out=d1).sum(axis=1)
    return pd.DataFrame({"rid": probe["rid"].to_numpy(), "s": out})


def _whitening(band) -> tuple[float, float, float]:
    """(l11, l21, l22) of L with L L' = H^-1, so that |L'x_i - L'x_j|^2 = d' H^-1 d."""
    ia, ib, ic = band[1]
    l11 = math.sqrt(ia)
    l21 = ib / l11
    return l11, l21, math.sqrt(max(ic - l21 * l21, 0.0))


def kernel_density(df: DataFrame, x: str = "observed", y: str = "predicted", row_id: str = C.ROW_ID,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``density`` to every row of ``df`` (null when the covariance is singular)."""
    m, band = _bandwidth(df, x, y)
    if band is None:
        return df.withColumn("density", F.lit(None).cast("double"))
    l11, l21, l22 = _whitening(band)
    norm = m * 2.0 * math.pi * math.sqrt(band[0])
    blocks = max(1, math.ceil(m / block_rows))
    pts = df.select(
        F.col(row_id).alias("rid"),
        (F.lit(l11) * F.col(x) + F.lit(l21) * F.col(y)).alias("u1"),
        (F.lit(l22) * F.col(y)).alias("u2"),
        F.pmod(F.xxhash64(F.lit(C.SEED), F.col(row_id)), F.lit(blocks)).alias("blk"),
    )
    spread = pts.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    probe = spread.select("rid", "u1", "u2", (F.col("blk") * blocks + F.col("other")).alias("task"))
    # Both sides come from the same points: columns of their own keep Spark from taking one for the other.
    source = spread.select(F.col("u1").alias("s1"), F.col("u2").alias("s2"), (F.col("other") * blocks + F.col("blk")).alias("task"))
    # The rows are few but the work on them is not: with a number given, Spark leaves the partitions apart.
    parts = min(blocks * blocks, KERNEL_TASKS)
    sums = (
        probe.repartition(parts, "task").groupBy("task").cogroup(source.repartition(parts, "task").groupBy("task"))
        .applyInPandas(_kernel_sums, "rid long, s double")
        .groupBy("rid").agg(F.sum("s").alias("s"))
    )
    dens = sums.select(F.col("rid").alias(row_id), (F.col("s") / F.lit(norm)).alias("density"))
    return df.join(dens, row_id, "left")


def _tile_sums(key: tuple, corners: pd.DataFrame) -> pd.DataFrame:
    """Kernel sums at the corners of one tile, from those of it and its neighbours."""
    size, (i, j) = GRID_STEPS * TILE_SIDE, (int(k) for k in key)
    a, b = corners["a"].to_numpy() - (i - 1) * size, corners["b"].to_numpy() - (j - 1) * size
    weights = np.zeros((3 * size, 3 * size))
    weights[a, b] = corners["w"].to_numpy()
    kernel = np.exp(-0.5 * ((np.arange(size, 2 * size)[:, None] - np.arange(3 * size)[None, :]) / GRID_STEPS) ** 2)
    own = (a >= size) & (a < 2 * size) & (b >= size) & (b < 2 * size)
    sums = (kernel @ weights @ kernel.T)[a[own] - size, b[own] - size]
    return pd.DataFrame({"a": corners["a"].to_numpy()[own], "b": corners["b"].to_numpy()[own], "s": sums})


def grid_density(df: DataFrame, x: str = "observed", y: str = "predicted") -> DataFrame:
    """Adds ``density`` to every row of ``df``, for any number of rows and without sampling
    (null for all when the covariance is singular, and for rows without both values).

    Sharing a point out among its corners and interpolating between them are linear
    interpolations of the kernel K, two along each axis. Each is off by at most h^2/8 of its
    second derivative for grid lines h bandwidths apart. A unit square with n points gives one
    of them a kernel sum of n/e at least, so the second derivatives of all points add up to less
    than 40 times the greatest sum. With h = 1/GRID_STEPS, every density is therefore within
    4 * h^2/8 * 40 = 0.8% of the greatest one from its exact value."""
    m, band = _bandwidth(df.where(F.col(x).isNotNull() & F.col(y).isNotNull()), x, y)
    if band is None:
        return df.withColumn("density", F.lit(None).cast("double"))
    l11, l21, l22 = _whitening(band)
    u, v = (F.lit(l11) * F.col(x) + F.lit(l21) * F.col(y)) * GRID_STEPS, F.lit(l22) * F.col(y) * GRID_STEPS
    placed = df.withColumns({"cell_a": F.floor(u), "cell_b": F.floor(v), "part_a": u - F.floor(u), "part_b": v - F.floor(v)})
    # How much of a point belongs to the corner that is (p, q) grid lines up from its cell.
    share = lambda p, q: ((F.col("part_a") if p else 1 - F.col("part_a")) * (F.col("part_b") if q else 1 - F.col("part_b")))
    steps = [(p, q) for p in (0, 1) for q in (0, 1)]
    cells = (placed.where("cell_a IS NOT NULL AND cell_b IS NOT NULL").groupBy("cell_a", "cell_b")
             .agg(*[F.sum(share(p, q)).alias(f"w{p}{q}") for p, q in steps]))
    corners = cells.select(F.explode(F.array(*[F.struct((F.col("cell_a") + p).alias("a"), (F.col("cell_b") + q).alias("b"), F.col(f"w{p}{q}").alias("w"))
                                               for p, q in steps])).alias("c")).select("c.*").groupBy("a", "b").agg(F.sum("w").alias("w"))
    size = GRID_STEPS * TILE_SIDE
    around = F.array(*[F.struct((F.floor(F.col("a") / size) + p).alias("i"), (F.floor(F.col("b") / size) + q).alias("j"))
                       for p in (-1, 0, 1) for q in (-1, 0, 1)])
    sums = (corners.withColumn("tile", F.explode(around)).groupBy("tile.i", "tile.j").applyInPandas(_tile_sums, "a long, b long, s double"))
    found = (sums.select("s", F.explode(F.array(*[F.struct((F.col("a") - p).alias("cell_a"), (F.col("b") - q).alias("cell_b"), F.lit(f"s{p}{q}").alias("corner"))
                                                  for p, q in steps])).alias("c")).groupBy("c.cell_a", "c.cell_b")
             .agg(*[F.max(F.when(F.col("c.corner") == f"s{p}{q}", F.col("s"))).alias(f"s{p}{q}") for p, q in steps]))
    total = sum((share(p, q) * F.col(f"s{p}{q}") for p, q in steps), F.lit(0.0))
    joined = join_small(placed, cut_lineage(found), ["cell_a", "cell_b"], "left")
    return joined.select(*[f"`{c}`" for c in df.columns], (total / (m * 2.0 * math.pi * math.sqrt(band[0]))).alias("density"))
