"""Exact duplicates by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.scratch import Scratch, free_name
from airshed.session import join_small
from airshed.sources.tables import read_table


def ascii_lower(text: Column | str) -> Column:
    """The text with A-Z in lower case and everything else unchanged; null is empty."""
    text = F.coalesce(text, F.lit(""))
    # Without characters beyond ASCII both ways give the same text, and lower is much faster.
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the id that stays of all documents with
    the same text), ``group_size``, ``kept`` and ``text_sha256`` of the compared text.

    Texts are equal when they are the same bytes after lower-casing A-Z; null counts as
    empty. ``keep`` names which id of a group stays, "smallest" or "largest". Rows without
    an id stay only if no equal text has one; repeated rows share the fate of their id.

    Texts are grouped by their 128-bit hash and their bytes together, so a collision cannot
    join different texts, and copies are combined before the shuffle. The way back to the
    documents joins on hashes alone.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(text_col).alias("body"))
    texts = texts.withColumn("hash", F.unhex(F.md5("body")))
    groups = (texts.groupBy("hash", "body").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", F.unhex(F.sha2("body", 256)).alias("sha"), "keep_id", "group_size"))
    return (texts.select("id", "hash", F.unhex(F.sha2("body", 256)).alias("sha")).join(groups, ["hash", "sha"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def latest_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return duplicate_groups(read_table(spark, folder, "documents"), keep="largest")


def without_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents that stay when each text is kept once. Rows go by id and text together, so
    other texts under the same id stay; of rows that repeat both, one stays."""
    sha = lambda: F.unhex(F.sha2(ascii_lower("text"), 256))
    gone, same_text = free_name(docs, "gone"), free_name(docs, "sha")
    scratch = Scratch(docs.sparkSession, "copies")
    rows = duplicate_groups(docs, keep=keep).groupBy(F.col("doc_id").alias(gone), F.unhex("text_sha256").alias(same_text)).agg(
        F.max("kept").alias("kept_"), F.count("*").alias("rows_"))
    rows = scratch.keep(rows.where("NOT kept_ OR rows_ > 1"))
    same = F.col("doc_id").eqNullSafe(F.col(gone)) & (sha() == F.col(same_text))
    once = join_small(docs, rows.select(gone, same_text), same, "left_anti")
    repeated = join_small(docs, rows.where("kept_").select(gone, same_text), same, "left_semi")
    return once.unionByName(repeated.withColumn(same_text, sha()).dropDuplicates(["doc_id", same_text]).select(docs.columns))
