"""Which tokens of two tokenizers cover the same bytes.

Both tokenizers cut a text into tokens that join to the same bytes. Where tokens of both
end at the same byte, the text is cut into groups; inside a group, tokens whose bytes
overlap are linked. Cuts are found by divide and conquer: find a common end near the
middle by bisecting the other tokenizer's ends, go on with both halves, and leave an
interval without a common end as one group. All intervals of many documents are halved at
once with NumPy. How often two ids are linked in the whole corpus tells which links to
trust, for example when embeddings move from one vocabulary to another.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm import text as T
from airshed.llm.scratch import Scratch, by_use
from airshed.sources.tables import read_table

# How byte-level BPE vocabularies split a text before merging.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# At most this many of the commonest id pairs are broadcast; the others are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

COLUMNS = ("id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pair_a array<int>, pair_b array<int>, uses array<int>")


@dataclass
class Tokenizers:
    """Both encoders, and the bytes and byte lengths of their ids."""

    encode_a: object
    encode_b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    def __post_init__(self) -> None:
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in t], np.int64) for t in (self.bytes_a, self.bytes_b))
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        # Every id as text, followed by each separator.
        self.names = pa.array([f"{i}{after}" for after in (",", "|", ";", "") for i in range(self.size)])


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for
    themselves, the others from U+0100 on in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def load_tokenizers(byte_bpe: bytes, piece_bpe: bytes) -> Tokenizers:
    """Read a byte-level BPE vocabulary (JSON, ids in order of merging) and a BPE piece
    model with byte fallback from the contents of their files; once per worker process."""
    spec, alphabet = json.loads(byte_bpe), _byte_alphabet()
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    tokens_a = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens_a[i] = token
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
    tokens_b = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
                for i in range(pieces.get_piece_size())]
    bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
    return Tokenizers(bpe.encode_ordinary, lambda texts: pieces.encode(texts, num_threads=1), tokens_a, tokens_b)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Numbers of the tokens in ``ends_a`` that end where a token of ``ends_b`` ends too.

    Tokens ``first[i]`` to ``last[i]`` make up document i, whose last end is common. Each
    round looks for a common end inside every open interval, from its middle outwards,
    and splits the interval there."""
    found = [last]
    while len(first := first[(wide := last > first)]):
        last = last[wide]
        cut = np.full(len(first), -1)
        open_, middle, step = np.arange(len(first)), (first + last - 1) // 2, 0
        while len(open_):
            for at in {step, -step}:
                tried = middle[open_] + at
                fits = np.flatnonzero((tried >= first[open_]) & (tried < last[open_]))
                place = ends_a[tried[fits]]
                same = fits[ends_b[np.searchsorted(ends_b, place)] == place]
                cut[open_[same]] = tried[same]
                open_ = open_[cut[open_] < 0]
            step += 1
            open_ = open_[(middle[open_] - step >= first[open_]) | (middle[open_] + step < last[open_])]
        split = cut >= 0
        found.append(cut[split])
        first, last = np.concatenate([first[split], cut[split] + 1]), np.concatenate([cut[split], last[split]])
    return np.sort(np.concatenate(found))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([0, *map(len, lists)], np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), np.cumsum(sizes)


def align_texts(texts: list[str | None], known: Tokenizers) -> list[pa.Array]:
    """The columns after ``id`` in COLUMNS, for some texts."""
    spaced = [f" {t}" if t else "" for t in texts]
    both = [[known.encode_a(t) for t in spaced], known.encode_b([t or "" for t in texts])]
    for i, text in enumerate(spaced):
        raw = text.encode()
        if any(b"".join(map(names.__getitem__, side[i])) != raw for side, names in zip(both, (known.bytes_a, known.bytes_b), strict=True)):
            both[0][i], both[1][i] = [], []
    (a, docs_a), (b, docs_b) = map(_flat, both)
    ends_a, ends_b = np.cumsum(known.lengths_a[a]), np.cumsum(known.lengths_b[b])

    full = np.flatnonzero(np.diff(docs_a))
    cut_a = common_ends(ends_a, ends_b, docs_a[full], docs_a[full + 1] - 1)
    over_a = np.searchsorted(ends_b, ends_a)
    cut_b = over_a[cut_a]
    groups = np.searchsorted(cut_a, docs_a)

    # A group's tokens of one side stand before those of the other.
    names = np.zeros(len(a) + len(b), np.int64)
    after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    after_a[cut_a], after_b[cut_b], after_b[docs_b[full + 1] - 1] = 1, 2, 3
    names[np.arange(len(a)) + np.repeat(np.append(0, cut_b[:-1] + 1)[: len(cut_b)], np.diff(cut_a, prepend=-1))] = after_a * known.size + a
    names[np.arange(len(b)) + np.repeat(cut_a + 1, np.diff(cut_b, prepend=-1))] = after_b * known.size + b
    written = pc.binary_join(pa.ListArray.from_arrays(pa.array((docs_a + docs_b).astype(np.int32)), known.names.take(pa.array(names))), "")

    # Every end of either side closes the overlap of one token of each.
    inner = np.ones(len(b), bool)
    inner[cut_b] = False
    inner = np.flatnonzero(inner)
    linked_a = np.concatenate([np.arange(len(a)), np.searchsorted(ends_a, ends_b[inner])])
    linked_b = np.concatenate([over_a, inner])
    doc = np.searchsorted(docs_a, linked_a, side="right") - 1
    pairs, uses = np.unique((doc * known.size + a[linked_a]) * known.size + b[linked_b], return_counts=True)
    bounds = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * known.size**2).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pairs // known.size % known.size, pairs % known.size, uses)]
    n_a, n_b, n_groups = np.diff(docs_a), np.diff(docs_b), np.diff(groups)
    return [*map(pa.array, (n_a, n_b, n_groups, n_a + n_b - n_groups)), written, *lists]


def aligned_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, its numbers of tokens, groups and links, ``groups``
    (the ids of both sides, ``a1,a2|b1;a3|b2,b3``) and its distinct linked id pairs
    (``pair_a``, ``pair_b``) with their ``uses``.

    The two arguments are paths of a byte-level vocabulary and a piece model that the
    driver can read; their contents, a few megabytes, are sent to the tasks. The text is encoded with a
    space before it and without special tokens. Null and empty texts, and those that one
    side does not give back byte for byte, have no tokens, groups or links."""
    shared = docs.sparkSession.sparkContext.broadcast((Path(byte_bpe).read_bytes(), Path(piece_bpe).read_bytes()))

    def encode(batches):
        known = load_tokenizers(*shared.value)
        for batch in batches:
            for first, last, _, _ in T.slices(batch.column(1)):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column(0), *align_texts(part.column(1).to_pylist(), known)],
                                                 [c.split()[0] for c in COLUMNS.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(encode, COLUMNS)


def link_counts(pairs: DataFrame) -> DataFrame:
    """Per id pair how often it is linked (``n``) and whether no other pair with the same
    ``b`` is linked more often (``best``)."""
    counts = pairs.groupBy("a", "b").agg(F.sum("uses").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def link_support(pairs: DataFrame, counts: DataFrame, limit: int = BROADCAST_PAIRS) -> DataFrame:
    """Per ``row``: ``n_best``, its links whose pair is the best of its ``b``, and
    ``count_sum``, the corpus counts of all its links. The ``limit`` commonest pairs, which
    hold most links, are looked up in a broadcast table; only links of rarer ones are shuffled."""
    common, rare = by_use(counts, limit)
    found = pairs.join(F.broadcast(common), ["a", "b"])
    if rare is not None:
        found = found.unionByName(pairs.join(F.broadcast(common), ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("uses") * F.col("n")).alias("count_sum"))


def supported_alignments(docs: DataFrame, byte_bpe: str, piece_bpe: str, limit: int = BROADCAST_PAIRS) -> DataFrame:
    """One row per document with the size of its alignment, its links' support in the whole
    corpus and the SHA-256 of its groups (empty without tokens). Repeated ids stay apart."""
    scratch = Scratch(docs.sparkSession, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = scratch.keep(aligned_tokens(docs, byte_bpe, piece_bpe).select(
        F.monotonically_increasing_id().alias("row"), "id", "n_a", "n_b", "n_groups", "n_links", digest, "pair_a", "pair_b", "uses"))
    pairs = (rows.select("row", F.explode(F.arrays_zip("pair_a", "pair_b", "uses")).alias("pair"))
             .select("row", F.col("pair.pair_a").alias("a"), F.col("pair.pair_b").alias("b"), "pair.uses"))
    support = link_support(pairs, scratch.keep(link_counts(pairs)), limit)
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rows.join(support, "row", "left").select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
                                                    zero("n_best"), zero("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document. The
    vocabulary files lie in the folder that the environment variable TOKENIZER_DIR names."""
    at = os.environ["TOKENIZER_DIR"]
    return supported_alignments(read_table(spark, folder, "documents"), os.path.join(at, "byte_bpe_50k.json"), os.path.join(at, "piece_bpe_32k.model"))
