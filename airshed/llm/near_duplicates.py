"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; documents that agree on a whole band meet in a
bucket and are candidates. A candidate pair counts only after its full n-gram sets were
compared. Similar documents form groups.

Documents with equal n-gram sets are one class from the start. Buckets are never expanded
into all their pairs: each class is first compared with the leading class of its buckets,
which joins most near copies at once. Of the pairs that still lie in different groups, only
those that the first comparison does not rule out are compared. So two similar candidates
always end in the same group, however large it is.

Links are counted afterwards, between all texts of a group. Large groups are cut into blocks,
so that each task compares two blocks and no table ever lists the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import text as T
from airshed.llm.scratch import Scratch, without
from airshed.session import join_small
from airshed.sources.tables import read_table

GRAM_WORDS = 5
SIMILARITY = 0.8
# Chance that a pair just at the wanted similarity shares a bucket.
RECALL = 0.999
MOST_HASHES = 160
# Texts of a group, and their bytes, that one block holds when links are counted.
BLOCK_TEXTS = 1000
BLOCK_BYTES = 8_000_000
# N-grams whose occurrences are multiplied at a time.
BLOCK_GRAMS = 4096


def banding(similarity: float, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows per band): as many rows as the number of hashes allows, which keeps
    unlike documents apart, and enough bands for the recall."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 1 - 1e-9))), 1)
    for rows in range(2, most_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 1 - 1e-9) ** rows)))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def gram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-grams of lower-cased words. A text of
    fewer words is one n-gram; a text without words has none."""
    for _, _, data, offsets in T.slices(column):
        data = T.LOWER_ASCII[data]
        starts, lengths = T.find_words(data, offsets, T.ALPHANUMERIC)
        bounds = T.words_per_row(starts, offsets)
        hashes = T.hash_words(data, starts, lengths)
        grams = T.rolling(hashes, words)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            short = T.rolling(hashes[a:b], b - a) if 0 < b - a < words else grams[a : max(a, b - words + 1)]
            yield np.unique(short)


def _signature(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1024):
        np.minimum(least, (grams[at : at + 1024, None] * factors).min(axis=0), out=least)
    return least


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int, rows: int) -> DataFrame:
    """Per document: a 128-bit key of its n-gram set and one hash per band (none for a
    text without words)."""
    factors = np.random.default_rng(7).integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salt = T.mix(np.arange(1, bands + 1, dtype=np.uint64))

    def sketch(batches):
        for batch in batches:
            keys, hashes = [], []
            for grams in gram_sets(batch.column(1), words):
                keys.append(np.array([grams.sum(), T.mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(), len(grams)],
                                     np.uint64).tobytes())
                band = _signature(grams, factors).reshape(bands, rows)
                total = salt.copy()
                for i in range(rows):
                    total = T.mix(total ^ band[:, i])
                hashes.append(total.view(np.int64) if len(grams) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(keys, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                ["id", "key", "bands"])

    return (docs.select(F.col(id_col).cast("long"), text_col)
            .mapInArrow(sketch, "id long, key binary, bands array<long>").where("id IS NOT NULL"))


def _compare(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Compares the full n-gram sets of pairs (a, b): whether they are ``similar`` enough,
    how many n-grams a has (``size``) and shares with b (``common``), and a's ``own`` ones."""
    def compare(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows, seen = [], {}
                left = list(gram_sets(part.column("text_a"), words))
                for i, b in enumerate(part.column("b").to_pylist()):
                    if b not in seen:
                        seen[b] = next(gram_sets(part.column("text_b").slice(i, 1), words))
                    own = np.setdiff1d(left[i], seen[b], assume_unique=True)
                    size, common = len(left[i]), len(left[i]) - len(own)
                    rows.append((common >= similarity * (size + len(seen[b]) - common), size, common, own.view(np.int64)))
                similar, size, common, own = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(similar, pa.bool_()), pa.array(size, pa.int64()),
                     pa.array(common, pa.int64()), pa.array(own, pa.list_(pa.int64()))],
                    ["a", "b", "similar", "size", "common", "own"])

    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long, similar boolean, size long, common long, own array<long>"))


def _undecided(met: DataFrame, groups: DataFrame, first: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of a bucket that lie in different groups and could be similar.

    Two classes that were compared with the same leader and share none of the n-grams that
    it lacks have at most their common parts with it in common. That rules out most pairs
    of differently edited copies without a comparison, so they are never listed.
    """
    known = (met.select("bucket", "id").join(groups, "id")
             .join(first.select(F.col("a").alias("id"), F.col("b").alias("leader"), "size", "common", "own"), "id", "left"))
    parts = known.groupBy("bucket", "grp").agg(F.count("*").alias("m"))
    mixed = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max_by("grp", "m").alias("main")).where("parts > 1")
    known = known.join(mixed.select("bucket", "main"), "bucket")
    one = known.where("grp <> main").select([F.col(c).alias(f"{c}_1" if c != "bucket" else c) for c in known.columns])
    two = known.select([F.col(c).alias(f"{c}_2" if c != "bucket" else c) for c in known.columns])
    shared = F.least("common_1", "common_2")
    ruled_out = ((F.col("leader_1") == F.col("leader_2")) & ~F.arrays_overlap("own_1", "own_2")
                 & (shared < similarity * (F.col("size_1") + F.col("size_2") - shared)))
    return (one.join(two, (one["bucket"] == two["bucket"]) & (F.col("grp_1") != F.col("grp_2")) & ~F.coalesce(ruled_out, F.lit(False)))
            .select(F.greatest("id_1", "id_2").alias("a"), F.least("id_1", "id_2").alias("b")).distinct())


def _merge_groups(scratch: Scratch, groups: DataFrame, links: DataFrame) -> DataFrame:
    """Join groups (id, grp) that links (a, b) connect. Each group points to the smallest
    other group it is linked with, if that is smaller, and pointers are followed to their ends."""
    ends = (links.join(groups.toDF("a", "grp_a"), "a").join(groups.toDF("b", "grp_b"), "b")
            .select(F.greatest("grp_a", "grp_b").alias("grp"), F.least("grp_a", "grp_b").alias("to"))
            .where("grp <> to"))
    ends = scratch.keep(ends.distinct())
    while True:
        to = scratch.keep(ends.groupBy("grp").agg(F.min("to").alias("to")))
        while True:
            further = to.join(to.select(F.col("grp").alias("to"), F.col("to").alias("end")), "to", "left")
            jumped = scratch.keep(further.select("grp", F.coalesce("end", "to").alias("to"), F.col("end").isNotNull().alias("moved")))
            to = jumped.select("grp", "to")
            if jumped.where("moved").isEmpty():
                break
        groups = scratch.keep(groups.join(to, "grp", "left").select("id", F.coalesce("to", "grp").alias("grp")))
        named = (ends.join(to.toDF("grp", "new"), "grp", "left").withColumn("one", F.coalesce("new", "grp"))
                 .drop("new", "grp").join(to.toDF("to", "new"), "to", "left").withColumn("two", F.coalesce("new", "to")))
        ends = scratch.keep(named.where("one <> two")
                            .select(F.greatest("one", "two").alias("grp"), F.least("one", "two").alias("to")).distinct())
        if ends.isEmpty():
            return groups


def _similar(grams: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which n-gram sets are similar to which, as a square matrix."""
    sizes = np.array([len(g) for g in grams])
    _, column, holders = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    # An n-gram of a single set is common to no pair.
    shared = holders > 1
    row, column = (x[shared[column]] for x in (np.repeat(np.arange(len(grams)), sizes), column))
    column = (np.cumsum(shared) - 1)[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(grams), len(grams)), np.float32)
    for start in range(0, int(shared.sum()), BLOCK_GRAMS):
        low, high = np.searchsorted(column, [start, start + BLOCK_GRAMS])
        held = np.zeros((len(grams), column[high - 1] + 1 - start), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    return common >= similarity * (sizes[:, None] + sizes - common)


def _count_links(classes: DataFrame, groups: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Per class (rep), the number of documents in similar other classes (links).

    Similar candidates share a group, so all pairs of classes inside each group are compared,
    each pair in one task only: the one for the two blocks that hold it.
    """
    def count(table: pa.Table) -> pa.Table:
        block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
        similar = _similar(list(gram_sets(table.column("text"), words)), similarity)
        np.fill_diagonal(similar, False)
        if table.column("one")[0] != table.column("two")[0]:
            similar &= block[:, None] != block
        return pa.table({"rep": table.column("id"), "links": pa.array(similar @ copies)})

    sizes = (groups.join(texts.select("id", F.octet_length("text").alias("bytes")), "id").groupBy("grp")
             .agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).where("n > 1")
             .select("grp", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).alias("blocks")))
    placed = (groups.join(sizes, "grp").join(classes.select(F.col("rep").alias("id"), "copies"), "id")
              .withColumn("block", F.expr("pmod(xxhash64(id), blocks)")).join(texts, "id")
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    return (placed.select("grp", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                          "id", "block", "copies", "text")
            .groupBy("grp", "one", "two").applyInArrow(count, "rep long, links long")
            .groupBy("rep").agg(F.sum("links").alias("links")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = GRAM_WORDS,
                          similarity: float = SIMILARITY, recall: float = RECALL, links: bool = True) -> DataFrame:
    """One row per document: its id, ``group_id`` (the smallest id of its group; its own if
    nothing is similar) and ``n_links``, the number of other documents similar to it.

    Two documents are similar when the Jaccard similarity of their sets of ``words``-grams
    reaches ``similarity``; groups are what similar pairs connect. Counting links compares all
    texts of a group with each other; ``links=False`` saves that and leaves ``n_links`` out.

    Ids are integers; rows without an id are left out, repeated rows count once, and texts
    without words (null ones too) stay alone.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near_duplicates")
    bands, rows = banding(similarity, recall)
    sketch = scratch.keep(sketches(docs, id_col, text_col, words, bands, rows).dropDuplicates(["id"]))
    classes = scratch.keep(sketch.where("size(bands) > 0").groupBy("key")
                           .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.min_by("bands", "id").alias("bands")))
    met = classes.select(F.col("rep").alias("id"), F.explode("bands").alias("bucket"))
    sizes = met.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("lead")).where("n > 1")
    met = scratch.keep(met.join(sizes, "bucket"))

    members = met.select("id").distinct()
    texts = scratch.keep(join_small(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                                    members, "id").dropDuplicates(["id"]))
    groups = scratch.keep(members.select("id", F.col("id").alias("grp")))

    leads = met.groupBy(F.col("id").alias("a")).agg(F.min("lead").alias("b")).where("a <> b")
    first = scratch.keep(_compare(leads, texts, words, similarity))
    groups = _merge_groups(scratch, groups, first.where("similar").select("a", "b"))
    rest = _compare(_undecided(met, groups, first, similarity), texts, words, similarity)
    groups = _merge_groups(scratch, groups, scratch.keep(rest.where("similar").select("a", "b")))
    named = classes.select("key", "rep", "copies").join(groups.toDF("rep", "grp"), "rep", "left")
    columns = [F.col("id").alias(id_col), F.when(F.col("size") > 0, F.col("group_id")).otherwise(F.col("id")).alias("group_id")]
    if links:
        named = named.join(scratch.keep(_count_links(classes, groups, texts, words, similarity)), "rep", "left")
        columns.append(F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))
    named = named.withColumn("group_id", F.coalesce("grp", "rep"))
    result = scratch.keep(sketch.select("id", "key", F.size("bands").alias("size")).join(named, "key", "left").select(columns))
    scratch.drop(texts, met, sketch, first)
    return result


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The documents that stay when each near-duplicate group keeps its smallest id. Rows
    without an id stay, and so do those that share an id, since their texts may differ."""
    several = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    gone = near_duplicate_groups(docs, links=False, **settings).where("group_id <> doc_id")
    return without(docs, gone.join(several, "doc_id", "left_anti"))
