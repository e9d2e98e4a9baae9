"""Toxic documents and the sentences that make them so, learned from document labels.

Multiple-instance learning: labels say only whether a document is toxic. Each sentence
gets a probability from its words, the document's score is their noisy-or (the chance that
at least one sentence is toxic), and training fits the words' weights to the labels through
that. The sentence scores then tell where the offence is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import text as T
from airshed.llm.scratch import without_found
from airshed.sources.tables import read_table

# Training uses at most this many labelled documents of either label.
SAMPLE_PER_LABEL = 2000
FEATURE_BITS = 20
# Besides the whole word, its beginnings of these lengths in bytes are features.
PREFIXES = (4, 5, 6)
# Features are kept for training when they mark toxic documents of the sample at least so often.
FEWEST_DOCUMENTS = 4
ROUNDS = 400

_STOPS = np.frombuffer(b".!?\n", np.uint8)


@dataclass
class ToxicityModel:
    """A bias for every sentence and a weight for each hashed word feature."""

    bias: float
    weights: np.ndarray


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: its features (one column per kind), sentence number and row."""
    data = T.LOWER_ASCII[data]
    starts, lengths = T.find_words(data, offsets, T.ALPHANUMERIC)
    kinds = [T.hash_words(data, starts, lengths)]
    kinds += [T.hash_words(data, starts, np.minimum(lengths, n)) + np.uint64(n) for n in PREFIXES]
    features = (T.mix(np.stack(kinds, axis=1)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    row = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.searchsorted(np.flatnonzero(np.isin(data, _STOPS)), starts)
    fresh = (np.diff(stops, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
    return features, np.cumsum(fresh) - 1, row


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> ToxicityModel:
    """Fit to documents given as (label, sentence of each word, features word by word)."""
    labels = np.array([e[0] for e in examples], float)
    size = 1 << FEATURE_BITS
    toxic, clean = np.zeros(size), np.zeros(size)
    for label, _, features in examples:
        (toxic if label else clean)[np.unique(features)] += 1
    odds = (toxic + 0.1) / (labels.sum() + 1) / ((clean + 0.1) / (len(labels) - labels.sum() + 1))
    chosen = np.flatnonzero((toxic >= FEWEST_DOCUMENTS) & (odds > 3))
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))

    # One row per sentence; a sentence without a chosen feature has only the bias.
    sentence, column, owner, at = [], [], [], 0
    for i, (_, where, features) in enumerate(examples):
        n = int(where.max(initial=-1)) + 1
        used = np.flatnonzero(place[features] >= 0)
        keep = np.unique(np.stack([where[used // (len(PREFIXES) + 1)], place[features[used]]]), axis=1)
        sentence.append(keep[0] + at)
        column.append(keep[1])
        owner.append(np.full(n, i))
        at += n
    sentence, column, owner = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (sentence, column, owner))

    theta, mean, square = np.append(np.zeros(len(chosen)), -6.0), 0.0, 0.0
    balance = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    for step in range(1, ROUNDS + 1):
        logit = np.clip(np.bincount(sentence, theta[column], at) + theta[-1], -30, 12)
        chance = 1 / (1 + np.exp(-logit))
        clear = np.bincount(owner, np.log1p(-chance), len(labels))
        score = np.clip(-np.expm1(clear), 1e-9, 1 - 1e-9)
        slope = (balance * (labels * (1 - score) / score - (1 - labels)))[owner] * chance
        gradient = np.append(np.bincount(column, slope[sentence], len(chosen)), slope.sum()) - 1e-5 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta = theta + 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    weights = np.zeros(size, np.float32)
    weights[chosen] = theta[:-1]
    return ToxicityModel(float(theta[-1]), weights)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          sample_per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit a model to the labelled documents, or a repeatable random sample of at most
    ``sample_per_label`` of either label. Rows without a label are not used; without any
    labelled toxic document every score is close to zero."""
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL")
    parts = [chosen.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample_per_label) for y in (0, 1)]

    def read(batches):
        for batch in batches:
            for first, last, data, offsets in T.slices(batch.column(1)):
                features, sentence, row = _sentences(data, offsets)
                bounds = np.searchsorted(row, np.arange(last - first + 1))
                packed = [((sentence[a:b] - sentence[a]).astype(np.int32).tobytes(), features[a:b].astype(np.int32).tobytes()) if b > a else (b"", b"")
                          for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first),
                                                  *(pa.array(x, pa.binary()) for x in zip(*packed, strict=True))],
                                                 ["label", "sentence", "feature"])

    rows = (docs.select(F.col(id_col).alias("id"), text_col).join(F.broadcast(parts[0].union(parts[1])), "id")
            .select("label", text_col).mapInArrow(read, "label int, sentence binary, feature binary").collect())
    return fit([(r[0], np.frombuffer(r[1], np.int32), np.frombuffer(r[2], np.int32)) for r in sorted(rows)])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and
    ``offending``, the numbers of its sentences that are toxic by themselves. Sentences are
    counted from 0 and only where they have words. Texts without words score 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def judge(batches):
        bias, weights = shared.value
        for batch in batches:
            for first, last, data, offsets in T.slices(batch.column(1)):
                features, sentence, row = _sentences(data, offsets)
                n = int(sentence[-1]) + 1 if len(sentence) else 0
                pairs = np.unique((sentence[:, None] << FEATURE_BITS | features)[weights[features] != 0])
                logit = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], n)[:n] + bias
                chance = 1 / (1 + np.exp(-np.clip(logit, -30, 12)))
                begins = np.flatnonzero(np.diff(sentence, prepend=-1))
                owner = row[begins]
                total = -np.expm1(np.bincount(owner, np.log1p(-chance), last - first)[: last - first])
                bad = np.flatnonzero(chance >= 0.5)
                number = bad - np.searchsorted(owner, owner[bad])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner[bad], np.arange(last - first + 1)).astype(np.int32)), pa.array(number.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.clip(total, 0.0, 1.0)),
                     pa.array((total >= 0.5).astype(np.int32)), lists], ["id", "score", "predicted", "offending"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), text_col)
            .mapInArrow(judge, "id long, score double, predicted int, offending array<int>").withColumnRenamed("id", id_col))


def held_out(id_col: str, folds: int, fold: int):
    """Whether a row belongs to the part kept back from training, by the CRC of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.where(~held_out("doc_id", 5, 0)))
    scored = score(docs, model)
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted", "offending")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model does not predict to be toxic."""
    return without_found(docs, lambda keyed: score(keyed, model).where("predicted = 1"))
