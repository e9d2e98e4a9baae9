"""Mixing documents so that the domains reach target shares of the words.

A document rarely belongs to one domain alone. A classifier learned from a labelled table
gives every document its domain probabilities, and nonnegative rates (how often a document
is used on average) are fitted so that the expected words of each domain match the targets.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.scratch import Scratch, free_name
from airshed.sources.tables import read_table

log = logging.getLogger("airshed.mixing")

# Shares of the words by language; one language may stand for any set of domains.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
# The classifier is fitted to at most this many labelled documents.
LABELLED_SAMPLE = 20_000
FEATURES = 1 << 14
# Fitting stops when every domain is this close to its target, relative to all words.
TOLERANCE = 1e-6
MOST_STEPS = 50


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds ``words``, the lower-cased runs between white space; null texts have none."""
    words = F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+")
    return docs.withColumn("words", F.filter(words, lambda w: w != ""))


def fit_domains(labelled: DataFrame, domain_col: str, text_col: str = "text", id_col: str = "doc_id",
                sample: int = LABELLED_SAMPLE) -> PipelineModel | None:
    """A naive Bayes classifier of texts into the domains of ``domain_col``, fitted to the
    labelled rows or a repeatable random sample of ``sample`` of them; None without any."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(domain_col).alias("domain"))
    rows = rows.where("domain IS NOT NULL AND text IS NOT NULL")
    total = rows.count()
    if not total:
        return None
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / total))
    chosen = chosen if total > sample and not chosen.isEmpty() else rows
    # Normalised counts keep the probabilities of long documents soft.
    return Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
        Normalizer(inputCol="counts", outputCol="features"), NaiveBayes(smoothing=0.1)]).fit(_with_words(chosen, "text"))


def _weighted(chances: Column, factors: np.ndarray) -> Column:
    return sum((chances[i] * float(f) for i, f in enumerate(factors)), F.lit(0.0))


def mixing_rates(docs: DataFrame, model: PipelineModel | None, shares: Mapping[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``domain`` (the likeliest) and ``rate``.

    The rates are the nonnegative least-squares fit, by projected gradient steps that start
    from equal rates, of the expected words per domain to ``shares``. The total is the
    smallest at which no domain has to be thinned out, so a rate below 1 is rare. Shares
    are taken relative to their sum. A domain that has none keeps its present part of the
    words, and the others share the rest; a share that is given must be above zero.

    Texts without words follow the classifier's prior. Without a classifier (no labelled
    rows) or without any words, every rate is 1. Repeated rows each count.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    if model is None:
        return _with_words(docs, text_col).select(id_col, F.size("words").cast("long").alias("n_words"),
                                                  F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"))
    domains = list(model.stages[0].labels)
    if wrong := [d for d in domains if not shares.get(d, 1) > 0]:
        raise ValueError(f"the share of {', '.join(wrong)} must be above zero")
    scored = PipelineModel(model.stages[1:]).transform(_with_words(docs.select(id_col, text_col), text_col))
    table = scratch.keep(scored.select(id_col, F.size("words").cast("long").alias("n_words"),
                                       vector_to_array("probability").alias("chances")))

    n, chances, k = F.col("n_words"), F.col("chances"), len(domains)
    sums = table.agg(*(F.sum(n * chances[i]) for i in range(k)),
                     *(F.sum(n * chances[i] * chances[j]) for i in range(k) for j in range(k))).first()
    sums = np.array([x or 0.0 for x in sums])
    now, together = sums[:k], sums[k:].reshape(k, k)
    listed, present = np.array([d in shares for d in domains]), now / max(now.sum(), 1e-9)
    given = np.array([shares.get(d, 0.0) for d in domains])
    wanted = np.where(listed, given / max(given.sum(), 1e-9) * present[listed].sum(), present)
    wanted = wanted * np.divide(now, wanted, out=np.zeros(k), where=wanted > 0).max()
    rate = F.lit(1.0)
    # Steps are scaled by how much the domains overlap, so few are needed.
    for step in range(1, MOST_STEPS + 1):
        gap = wanted - now
        if np.abs(gap).max() <= TOLERANCE * max(wanted.sum(), 1):
            break
        if step == MOST_STEPS:
            log.warning("shares are still off by %.2g of all words", np.abs(gap).max() / max(wanted.sum(), 1))
        rate = F.greatest(F.lit(0.0), rate + _weighted(chances, np.linalg.lstsq(together, gap, rcond=1e-9)[0]))
        now = np.array(table.agg(*(F.sum(rate * n * chances[i]) for i in range(k))).first())
    likeliest = F.array_position(chances, F.array_max(chances)).cast("int")
    return table.select(id_col, "n_words", F.element_at(F.array(*map(F.lit, domains)), likeliest).alias("domain"), rate.alias("rate"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages reach their shares of the words."""
    docs = read_table(spark, folder, "documents")
    return mixing_rates(docs, fit_domains(docs, "lang"), LANGUAGE_SHARES)


def mixed(docs: DataFrame, model: PipelineModel | None, shares: Mapping[str, float], id_col: str = "doc_id") -> DataFrame:
    """The documents in the wanted mix: each appears ``rate`` times on average and at least
    once, numbered from 1 by a new column ``copy`` (``copy_`` where that is taken). The fraction of
    a rate is drawn from the id, so runs repeat. Rows without an id appear once."""
    rate, copy = free_name(docs, "rate"), free_name(docs, "copy")
    rates = mixing_rates(docs, model, shares, id_col).where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("rate").alias(rate))
    draw = F.pmod(F.xxhash64(F.lit("mix"), id_col), F.lit(1_000_000)) / 1_000_000
    copies = F.greatest(F.lit(1), F.floor(F.coalesce(rate, F.lit(1.0)) + draw)).cast("int")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return docs.join(rates, id_col, "left").select(*kept, rate, F.explode(F.sequence(F.lit(1), copies)).alias(copy))
