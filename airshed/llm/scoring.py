"""Masked pseudo-likelihood of documents under a small bidirectional window network.

The network predicts each word from the two words on either side of it. A document's score
is the sum of the log-probabilities of all its words, each predicted with itself masked.

The vocabulary comes from counts over all documents and grows with them. The commonest words
have a token each; the others share one per length. The network predicts the token, and a word
that shares its token then has its own part of it, by how often the documents use the word.

Every task trains its own copy of the network on every word of all documents it holds, from the
same start; the copies are averaged in Spark, weighted by what they saw.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import text as T
from airshed.sources.tables import read_table

TOKENS = 256
# Words without a token of their own share one per length, up to this one.
LENGTHS = 24
# Words used less often than this are not listed; those of a length count as equally frequent.
LEAST_USES = 5
REACH = 2
WIDTH = 16
BATCH = 512
STEP = 0.05
# Bytes of text that are counted together, and that one learning or scoring step takes.
COUNTED_BYTES = 16_000_000
LEARNED_BYTES = 4_000_000
# The network travels in pieces, so that averaging is spread over tasks.
PIECES = 64


@dataclass
class WindowNetwork:
    """Word hashes (sorted) with their tokens and log-shares of them, the log-share of an
    unlisted word of each length, and the weights: one table of word vectors per place in
    the window, the output vectors and their biases."""

    words: np.ndarray
    tokens: np.ndarray
    shares: np.ndarray
    unlisted: np.ndarray
    inputs: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = T.LOWER_ASCII[data]
    starts, lengths = T.find_words(data, offsets, T.ALPHANUMERIC)
    return T.hash_words(data, starts, lengths).view(np.int64), lengths, T.words_per_row(starts, offsets)


def count_words(docs: DataFrame, text_col: str = "text") -> pa.Table:
    """How often (n) all documents use each word, given by its hash and length. Words below
    LEAST_USES are one row per length without a hash; ``different`` says how many they are."""
    def count(batches):
        for batch in batches:
            for _, _, data, offsets in T.slices(batch.column(0), COUNTED_BYTES):
                hashes, lengths, _ = _hashes(data, offsets)
                words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.minimum(lengths[first], LENGTHS)), pa.array(counts)],
                                                 ["word", "length", "n"])

    counted = (docs.select(text_col).mapInArrow(count, "word long, length long, n long")
               .groupBy("word").agg(F.min("length").alias("length"), F.sum("n").alias("n")))
    return (counted.groupBy(F.when(F.col("n") >= LEAST_USES, F.col("word")).alias("word"), "length")
            .agg(F.sum("n").alias("n"), F.count("*").alias("different")).toArrow())


def start_network(counted: pa.Table) -> WindowNetwork:
    """An untrained network, the same for the same word counts."""
    word, length, n, different = (counted.column(c) for c in ("word", "length", "n", "different"))
    rare = word.is_null().to_numpy()
    length, n, different = (x.to_numpy() for x in (length, n, different))
    words, uses = word.drop_null().to_numpy(), n[~rare]
    own = np.lexsort((words, -uses))[: TOKENS - LENGTHS]
    size = len(own) + LENGTHS
    tokens = len(own) + length[~rare] - 1
    tokens[own] = np.arange(len(own))

    # A word that no document uses counts as one more unlisted word of its length.
    rare_uses, rare_words = np.ones(LENGTHS), np.ones(LENGTHS)
    rare_uses[length[rare] - 1] += n[rare]
    rare_words[length[rare] - 1] += different[rare]
    total = np.bincount(tokens, uses, size).astype(float)
    total[len(own):] += rare_uses
    shares = np.log(uses / total[tokens]).astype(np.float32)

    random, order = np.random.default_rng(11), np.argsort(words)
    return WindowNetwork(words[order], tokens[order].astype(np.int16), shares[order],
                         np.log(rare_uses / rare_words / total[len(own):]).astype(np.float32),
                         random.normal(0, 0.3, (2 * REACH, size + 1, WIDTH)).astype(np.float32),
                         random.normal(0, 0.3, (WIDTH, size)).astype(np.float32), np.zeros(size, np.float32))


def _windows(network: WindowNetwork, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's token and log-share of it, its neighbours' tokens (the last row of the
    inputs stands for none), and the word bounds of the rows."""
    hashes, lengths, bounds = _hashes(data, offsets)
    lengths = np.minimum(lengths, LENGTHS) - 1
    tokens, shares = len(network.bias) - LENGTHS + lengths, network.unlisted[lengths]
    if len(network.words):
        at = np.minimum(np.searchsorted(network.words, hashes), len(network.words) - 1)
        listed = network.words[at] == hashes
        tokens, shares = np.where(listed, network.tokens[at], tokens), np.where(listed, network.shares[at], shares)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    around = np.full((len(tokens), 2 * REACH), len(network.bias))
    for place, shift in enumerate(s for s in range(-REACH, REACH + 1) if s):
        here = np.arange(max(0, -shift), len(tokens) - max(0, shift))
        here = here[row[here] == row[here + shift]]
        around[here, place] = tokens[here + shift]
    return tokens, shares, around, bounds


def _forward(network: WindowNetwork, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(sum(network.inputs[i][around[:, i]] for i in range(2 * REACH)))
    return hidden, np.clip(hidden @ network.outputs + network.bias, -60, 60)


def learn(network: WindowNetwork, tokens: np.ndarray, around: np.ndarray, slopes: list[np.ndarray]) -> None:
    """One Adagrad pass over the words, in place; ``slopes`` keeps the squared
    gradients between calls."""
    for at in range(0, len(tokens), BATCH):
        target, near = tokens[at : at + BATCH], around[at : at + BATCH]
        hidden, logits = _forward(network, near)
        error = np.exp(logits)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ network.outputs.T) * (1 - hidden**2)
        inputs = np.zeros_like(network.inputs)
        # Sums per word vector over sorted places.
        places = (near + np.arange(2 * REACH) * inputs.shape[1]).ravel()
        order = np.argsort(places, kind="stable")
        first = np.flatnonzero(np.diff(places[order], prepend=-1))
        inputs.reshape(-1, WIDTH)[places[order[first]]] = np.add.reduceat(back[order // (2 * REACH)], first)
        for weights, gradient, slope in zip((network.inputs, network.outputs, network.bias),
                                            (inputs, hidden.T @ error, error.sum(axis=0)), slopes, strict=True):
            slope += gradient**2
            weights -= STEP * gradient / (np.sqrt(slope) + 1e-6)


def train(docs: DataFrame, text_col: str = "text") -> WindowNetwork:
    """A network trained on all documents; without words it stays untrained."""
    network = start_network(count_words(docs, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    shapes = [network.inputs.shape, network.outputs.shape, network.bias.shape]
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])

    def train_copy(batches):
        random, seen, start = np.random.default_rng(5), 0, shared.value
        own = replace(start, inputs=start.inputs.copy(), outputs=start.outputs.copy(), bias=start.bias.copy())
        slopes = [np.zeros(s, np.float32) for s in shapes]
        for batch in batches:
            for _, _, data, offsets in T.slices(batch.column(0), LEARNED_BYTES):
                tokens, _, around, _ = _windows(own, data, offsets)
                order = random.permutation(len(tokens))
                learn(own, tokens[order], around[order], slopes)
                seen += len(tokens)
        if seen:
            flat = np.concatenate([x.ravel() for x in (own.inputs, own.outputs, own.bias)]).astype(np.float64) * seen
            pieces = [p.tobytes() for p in np.array_split(flat, PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([seen] * PIECES, pa.int64()),
                                              pa.array(pieces, pa.binary())], ["piece", "seen", "total"])

    def average(table: pa.Table) -> pa.Table:
        seen = sum(table.column("seen").to_pylist())
        total = sum(np.frombuffer(x, np.float64) for x in table.column("total").to_pylist())
        return pa.table({"piece": table.column("piece")[:1], "mean": pa.array([(total / seen).tobytes()], pa.binary())})

    rows = (docs.select(text_col).mapInArrow(train_copy, "piece int, seen long, total binary")
            .groupBy("piece").applyInArrow(average, "piece int, mean binary").collect())
    if rows:
        flat = np.concatenate([np.frombuffer(r["mean"], np.float64) for r in sorted(rows)]).astype(np.float32)
        network.inputs, network.outputs, network.bias = (
            x.reshape(s) for x, s in zip(np.split(flat, cuts[:-1]), shapes, strict=True))
    return network


def log_likelihoods(docs: DataFrame, network: WindowNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``log_likelihood`` (the sum over all its
    words) and ``mean_log_likelihood``. Texts without words have sum 0 and no mean."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judge(batches):
        network = shared.value
        for batch in batches:
            for first, last, data, offsets in T.slices(batch.column(1), LEARNED_BYTES):
                tokens, shares, around, bounds = _windows(network, data, offsets)
                each = np.zeros(len(tokens) + 1)
                for at in range(0, len(tokens), 2048):
                    target = tokens[at : at + 2048]
                    _, logits = _forward(network, around[at : at + 2048])
                    right = logits[np.arange(len(target)), target]
                    each[at + 1 : at + 1 + len(target)] = right - np.log(np.exp(logits, out=logits).sum(axis=1))
                each[1:] += shares
                total, n = np.diff(np.cumsum(each)[bounds]), np.diff(bounds)
                mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(n), pa.array(total), mean],
                                                 ["id", "n_tokens", "log_likelihood", "mean_log_likelihood"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), text_col)
            .mapInArrow(judge, "id long, n_tokens long, log_likelihood double, mean_log_likelihood double").withColumnRenamed("id", id_col))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document fits the word patterns of the whole collection."""
    docs = read_table(spark, folder, "documents")
    return log_likelihoods(docs, train(docs))
