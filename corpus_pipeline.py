"""Preparation of a document table for training, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the stage before it
kept and returns those it keeps; the last one returns them in the wanted mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.llm import decontamination, exact_duplicates, mixing, near_duplicates, toxicity
from airshed.llm.scratch import Scratch, cleaned_up
from airshed.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that a model trained on the labelled ones rejects."""
    model = toxicity.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps each text once."""
    return exact_duplicates.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold benchmark passages."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents until the languages reach their shares of the words."""
    return mixing.mixed(docs, mixing.fit_domains(docs, "lang"), mixing.LANGUAGE_SHARES)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("language mix", mix_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the folder's documents, each written before the next reads it.
    Tables that a stage needed on its way, and its input, are deleted once its output is written."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        with cleaned_up():
            kept = scratch.keep(stage(spark, docs, folder))
        scratch.drop(docs)
        docs = kept
    return docs
