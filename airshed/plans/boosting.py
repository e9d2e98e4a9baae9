"""Weighted squared-error gradient-boosted regression trees, grown one by one from MLlib trees.

Every row keeps its running prediction. A round fits one MLlib tree to what is left of the
target, then adds the tree's answer, times the learning rate, to the running prediction;
validation rows go along, so each round also gives the validation error. After every few
trees the finished ones and the running predictions are saved. A fit that stopped goes on
from there, and gets the same model as one that never stopped, since both go through the
saved state.

Mapping from the usual boosting settings to MLlib: max_depth -> maxDepth; min_child_weight ->
minWeightFractionPerNode (its share of the total weight, below 0.5); subsample -> rows chosen by
a hash of row id and round; colsample_bytree -> featureSubsetStrategy (drawn per node in MLlib);
reg_alpha and reg_lambda have no counterpart and are reported.
"""

from __future__ import annotations

import hashlib
import logging
import math
import posixpath
import random
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import config as C
from airshed.functions.hashing import row_hash
from airshed.operators import metrics as M
from airshed.session import durable_root
from airshed.sources.sinks import complete_versions, mark_complete, new_version

log = logging.getLogger("airshed.boosting")

FEATURES_VECTOR = "features_vector"
UNSUPPORTED = ("reg_alpha", "reg_lambda")
FEWEST_PARTITIONS = 8
ROWS_PER_PARTITION = 200_000
# A stop loses at most this many trees.
SAVE_EVERY = 25
# Memory for the statistics of one tree level; levels beyond it take more passes.
NODE_MEMORY_MB = 1024


def report_unsupported(params: C.TreeParams) -> list[str]:
    notes = [f"{name}={getattr(params, name)} is not supported by MLlib boosted trees and was not applied"
             for name in UNSUPPORTED]
    for n in notes:
        log.warning(n)
    return notes


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """One prediction per row, in column ``predicted``; the vector column is dropped."""
    return model.transform(df).drop(FEATURES_VECTOR)


@dataclass
class EarlyStop:
    best_round: int
    validation_rmse: float
    rounds_grown: int
    curve: list


def patience_rule(rmse: list[float], patience: int) -> tuple[int, int | None]:
    """(best round from 1, round at which the rule fires or None). Ties keep the earliest."""
    best, best_val = 0, math.inf
    for i, v in enumerate(rmse):
        if v < best_val:
            best, best_val = i, v
        elif i - best >= patience:
            return best + 1, i + 1
    return best + 1, None


def ensemble(features, trees: list, rates: list[float]) -> PipelineModel:
    """An assembler and MLlib trees with their weights as one model, which saves and reloads as a unit."""
    context = SparkContext._active_spark_context
    regression = context._jvm.org.apache.spark.ml.regression
    grown = context._gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = context._gateway.new_array(context._jvm.double, len(trees))
    for i, (tree, rate) in enumerate(zip(trees, rates, strict=True)):
        grown[i], weights[i] = tree._java_obj, float(rate)
    model = GBTRegressionModel(regression.GBTRegressionModel(f"gbtr_{uuid.uuid4().hex[:12]}", grown, weights))
    model._resetUid(model._java_obj.uid())
    model = model._set(featuresCol=FEATURES_VECTOR, predictionCol=M.PREDICTED)
    return PipelineModel([VectorAssembler(inputCols=list(features), outputCol=FEATURES_VECTOR, handleInvalid="keep"), model])


def first_trees(model: PipelineModel, n: int) -> PipelineModel:
    """The model with only its first ``n`` trees, as if boosting had ended there."""
    assembler, gbt = model.stages
    return ensemble(assembler.getInputCols(), gbt.trees[: n + 1], gbt.treeWeights[: n + 1])


def tree_count(model: PipelineModel) -> int:
    """Boosted trees of a model; the constant that boosting starts from is not one."""
    return model.stages[-1].getNumTrees - 1


def _fit_stamp(rows: DataFrame, features, params: C.TreeParams) -> str:
    """A name for one fit: its rows, on either side, and all settings but the number of trees."""
    found = rows.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "held_out", "target", "weight", "features_hash"))).first()
    return hashlib.sha256(repr((tuple(found), list(features), params.replace(n_estimators=0))).encode()).hexdigest()[:16]


def grow(train: DataFrame, features, params: C.TreeParams, n_trees: int, val: DataFrame | None = None, patience: int | None = None,
         target: str = C.TARGET, weight_col: str = "weight", row_id: str = C.ROW_ID, seed: int = C.SEED,
         saved: str | None = None, save_every: int = SAVE_EVERY) -> tuple[PipelineModel, list[float]]:
    """Boost up to ``n_trees`` trees and return the model with the validation RMSE after each.

    With ``val`` and ``patience``, growth ends once that many rounds bring no lower error.
    Finished trees are saved under ``saved`` every ``save_every`` rounds, in a folder for these
    rows and settings; a later call with the same ones continues from the last complete save and
    grows no saved tree again. Without ``saved`` the fit uses a folder of its own. ``row_id`` must
    tell rows apart, and ``train`` must have rows."""
    spark = train.sparkSession
    side = lambda df, held_out: df.select(
        F.col(row_id).alias("id"), F.lit(held_out).alias("held_out"), F.col(target).cast("double").alias("target"),
        (F.lit(1.0) if held_out else F.col(weight_col).cast("double")).alias("weight"), F.xxhash64(*features).alias("features_hash"), *features)
    both = side(train, False) if val is None else side(train, False).union(side(val, True))
    folder = posixpath.join(saved or posixpath.join(durable_root(spark), "airshed", "fits", uuid.uuid4().hex), _fit_stamp(both, features, params))
    parts = max(FEWEST_PARTITIONS, both.count() // ROWS_PER_PARTITION + 1)
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_VECTOR, handleInvalid="keep")
    base = assembler.transform(both).select("id", "held_out", "target", "weight", FEATURES_VECTOR)
    total = both.where("NOT held_out").agg(F.sum("weight")).first()[0]
    learner = RandomForestRegressor(
        featuresCol=FEATURES_VECTOR, labelCol="rest", weightCol="weight", predictionCol="answer", numTrees=1, bootstrap=False, maxBins=int(params.max_bins),
        minWeightFractionPerNode=min(float(params.min_child_weight) / total, 0.49), maxMemoryInMB=NODE_MEMORY_MB, cacheNodeIds=True,
        featureSubsetStrategy="all" if params.colsample_bytree >= 1.0 else repr(float(params.colsample_bytree)))

    trees, rates, curve, running = [], [], [], None
    for done in complete_versions(spark, folder):
        part = GBTRegressionModel.load(posixpath.join(done, "trees"))
        # A save holds the trees since the one before it; of two that follow the same one, the first counts.
        if int(posixpath.basename(done).split("-")[0]) == len(trees) + part.getNumTrees - 1:
            trees, rates = trees + part.trees, rates + part.treeWeights
            curve += [r["rmse"] for r in spark.read.parquet(posixpath.join(done, "curve")).orderBy("round").collect()]
            running = posixpath.join(done, "running")
    if trees:
        log.info("%s saved trees taken up again", len(trees) - 1)

    over = lambda: len(trees) > n_trees or (patience is not None and patience_rule(curve, patience)[1] is not None)
    while not over():
        # Rows lie by their ids alone, whatever came before, so the same rows give the same trees.
        known = base.withColumn("running", F.lit(0.0)) if running is None else base.join(spark.read.parquet(running), ["id", "held_out"])
        rows = known.repartition(parts, "id").sortWithinPartitions("id", "held_out").persist()
        fresh = len(trees)
        while not over() and len(trees) - fresh < save_every + (fresh == 0):
            first = not trees
            chosen = F.lit(True) if first or params.subsample >= 1 else F.pmod(row_hash("id", seed, str(len(trees))), F.lit(1 << 30)) < int(params.subsample * (1 << 30))
            sample = rows.where(~F.col("held_out") & chosen).withColumn("rest", F.col("target") - F.col("running"))
            # Boosting starts from the weighted mean, which is a tree without a split.
            tree = learner.copy({learner.maxDepth: 0 if first else int(params.max_depth), learner.seed: seed + len(trees)}).fit(sample).trees[0]
            rate = 1.0 if first else float(params.learning_rate)
            tree._set(featuresCol=FEATURES_VECTOR, predictionCol="answer")
            after = tree.transform(rows).withColumn("running", F.col("running") + rate * F.col("answer")).drop("answer").persist()
            error = after.agg(F.sqrt(F.avg(F.when(F.col("held_out"), F.pow(F.col("target") - F.col("running"), 2))))).first()[0]
            rows.unpersist()
            rows = after
            trees.append(tree)
            rates.append(rate)
            if not first:
                curve.append(error if val is not None else math.nan)
        version = new_version(folder, len(trees) - 1)
        ensemble(features, trees[fresh:], rates[fresh:]).stages[-1].save(posixpath.join(version, "trees"))
        spark.createDataFrame([(i + 1, curve[i]) for i in range(max(fresh - 1, 0), len(curve))], "round int, rmse double").write.parquet(posixpath.join(version, "curve"))
        running = posixpath.join(version, "running")
        rows.select("id", "held_out", "running").write.parquet(running)
        rows.unpersist()
        mark_complete(spark, version)
    return first_trees(ensemble(features, trees, rates), n_trees), curve[:n_trees]


def fit(train: DataFrame, features, params: C.TreeParams, n_trees: int | None = None,
        budget: C.Budget = C.FULL_BUDGET, target: str = C.TARGET, weight_col: str = "weight", saved: str | None = None) -> PipelineModel:
    """Fit ``n_trees`` (default params.n_estimators) weighted trees on scaled rows; see ``grow`` for ``saved``."""
    trees = int(n_trees if n_trees is not None else params.n_estimators)
    return grow(train, features, params, trees, target=target, weight_col=weight_col, saved=saved)[0]


def fit_early_stopped(train: DataFrame, val: DataFrame, features, params: C.TreeParams,
                      budget: C.Budget = C.FULL_BUDGET, target: str = C.TARGET, saved: str | None = None) -> tuple[PipelineModel, EarlyStop]:
    """Grow trees until the unweighted validation RMSE has not improved for ``budget.patience``
    rounds (at most ``min(params.n_estimators, budget.max_rounds)``); keep the best count."""
    cap = max(1, min(int(params.n_estimators), int(budget.max_rounds)))
    model, curve = grow(train, features, params, cap, val, budget.patience, target, saved=saved)
    best, fired = patience_rule(curve, budget.patience)
    return first_trees(model, best), EarlyStop(best, curve[best - 1], fired or len(curve), curve)


def run_concurrently(fn, items, parallelism: int) -> list:
    """Apply ``fn`` to every item with up to ``parallelism`` driver threads submitting
    Spark jobs at once; results keep the items' order, the first error is raised."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def draw_params(rng: random.Random, base: C.TreeParams = C.DEFAULT_TREE_PARAMS) -> C.TreeParams:
    """One random setting of the seven tuned parameters from the search space."""
    values = {}
    for name, (lo, hi, log_scale) in C.SEARCH_SPACE.items():
        if isinstance(lo, int) and isinstance(hi, int) and not log_scale:
            values[name] = rng.randint(lo, hi)
        elif log_scale:
            values[name] = math.exp(rng.uniform(math.log(lo), math.log(hi)))
        else:
            values[name] = rng.uniform(lo, hi)
    return base.replace(n_estimators=3000, **values)


TRIAL_SCHEMA = (
    "number int, value double, learning_rate double, max_depth int, min_child_weight double, "
    "subsample double, colsample_bytree double, reg_alpha double, reg_lambda double, "
    "best_iteration int, state string"
)


def tune(train: DataFrame, val: DataFrame, features, n_trials: int, budget: C.Budget = C.FULL_BUDGET,
         seed: int = C.SEED, target: str = C.TARGET, parallelism: int = 4, saved: str | None = None) -> list[dict]:
    """Seeded random search: each trial is early-stopped and scored by validation R2.

    Settings are drawn in trial order before any fit, so running trials
    concurrently does not change them. Trials save their trees under ``saved``: a
    restarted search only scores finished trials again and continues the others.
    """
    rng = random.Random(seed)
    drawn = [draw_params(rng) for _ in range(max(0, n_trials))]

    def trial(number: int) -> dict:
        p = drawn[number]
        model, stop = fit_early_stopped(train, val, features, p, budget, target, saved)
        scored = predict(model, val).withColumn(M.OBSERVED, F.col(target))
        r2 = M.regression_metrics(scored).first()["r2"]
        log.info("trial %s r2=%.5f best_round=%s", number, r2, stop.best_round)
        return {
            "number": number, "value": r2, "learning_rate": p.learning_rate, "max_depth": int(p.max_depth),
            "min_child_weight": float(p.min_child_weight), "subsample": p.subsample,
            "colsample_bytree": p.colsample_bytree, "reg_alpha": p.reg_alpha, "reg_lambda": p.reg_lambda,
            "best_iteration": stop.best_round - 1, "state": "COMPLETE",
        }

    trials = run_concurrently(trial, range(len(drawn)), parallelism)
    for params in drawn:
        report_unsupported(params)
    return trials


def best_trial(trials: list[dict], defaults: C.TreeParams = C.DEFAULT_TREE_PARAMS) -> tuple[dict | None, C.TreeParams]:
    """The trial with the highest value (lowest number on ties) laid over the defaults;
    its tree count is best_iteration + 1. Without trials, the defaults."""
    if not trials:
        return None, defaults
    best = sorted(trials, key=lambda t: (-(t["value"] if t["value"] is not None else -math.inf), t["number"]))[0]
    params = defaults.replace(
        n_estimators=int(best["best_iteration"]) + 1,
        **{k: best[k] for k in ("learning_rate", "max_depth", "min_child_weight", "subsample",
                                 "colsample_bytree", "reg_alpha", "reg_lambda")},
    )
    return best, params
