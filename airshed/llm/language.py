"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A text belongs to the
language whose order its own most frequent n-grams match best: the out-of-place distance
adds up how many ranks each one is away, and the full length for one that is missing.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.toxicity import held_out
from airshed.sources.tables import read_table

PROFILE_LENGTH = 300
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def gram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of lower-cased letters in some texts, packed exactly into 64 bits,
    and how often each occurs. Everything between words is one space."""
    text = _NO_LETTERS.sub(" ", " ".join(t for t in texts if t).lower()).strip()
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    return np.unique(np.concatenate([one[one != 32], two, two[:-1] << 21 | one[2:]]), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    return grams[np.lexsort((grams, -counts))[:length]]


def profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """Per language the most frequent n-grams over all its texts, most frequent first.
    Rows without a language are not used."""
    def count(batches):
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist()), batch.column(1).to_pylist()
            for lang in np.unique(langs):
                rows = np.flatnonzero(langs == lang)
                for part in np.array_split(rows, len(rows) // 200 + 1):
                    grams, counts = gram_counts([texts[i] for i in part])
                    yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                     ["lang", "gram", "n"])

    counted = (docs.where(F.col(lang_col).isNotNull()).select(lang_col, text_col).mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length).collect()
    found: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        found.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in found.items()}


def identify(docs: DataFrame, known: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
             length: int = PROFILE_LENGTH) -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, 1 for a perfect match of
    the profile and 0 for none. Texts without letters, and all texts when no language is
    known, are ``und`` with score 0. Of languages that match equally, the first by name wins."""
    tables = [(lang, np.sort(grams), np.argsort(grams)) for lang, grams in sorted(known.items())]

    def one(text: str | None) -> tuple[str, float]:
        grams = _ranked(*gram_counts([text]), length)
        if not len(grams) or not tables:
            return UNKNOWN, 0.0
        places = np.arange(len(grams))
        best = (UNKNOWN, np.inf)
        for lang, sorted_grams, ranks in tables:
            at = np.minimum(np.searchsorted(sorted_grams, grams), len(sorted_grams) - 1)
            away = np.where(sorted_grams[at] == grams, np.abs(ranks[at] - places), length).sum()
            best = min(best, (lang, away), key=lambda x: x[1])
        return best[0], 1 - float(best[1]) / (length * len(grams))

    def judge(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                langs, scores = zip(*map(one, part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), text_col)
            .mapInArrow(judge, "id long, lang_pred string, score double").withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles of three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, profiles(docs.where(~held_out("doc_id", 4, 2))))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
