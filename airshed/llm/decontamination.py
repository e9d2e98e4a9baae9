"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

Items and documents are compared word by word. The automaton does not hold every window of
an item, only consecutive blocks of half a window: each window contains a whole block, and
the item's words around a found block tell how far the passage goes. So it grows with the
number of benchmark words, and every document is scanned once.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import text as T
from airshed.llm.scratch import without_found
from airshed.sources.tables import read_table

WINDOW_WORDS = 13
# A document is contaminated when at least one in this many of its words is hit.
WORDS_PER_HIT = 20

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NORMAL = bytes(b if T.ALPHANUMERIC[b] else 32 for b in T.LOWER_ASCII.tolist())
# Characters that stand for words: all but surrogates. The last one is for words of no item.
_LETTERS = [*range(1, 0xD800), *range(0xE000, 0x10FFFF)]
_OTHER = chr(0x10FFFF)


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters (A-Z lower-cased) and all beyond ASCII."""
    return (text or "").encode().translate(_NORMAL).split()


class Benchmark:
    """The words of all items, and an automaton of their blocks with one character per word.

    A benchmark of more distinct words than there are characters, about a million, shares
    characters between words, so blocks are compared by their words once found."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int) -> None:
        self.length, self.codes = length, {}
        self.items: list[tuple[str | None, list[bytes]]] = []
        blocks, step = defaultdict(list), (length + 1) // 2
        for key, words in dict.fromkeys((k, tuple(normal_words(t))) for k, t in items):
            if not words:
                continue
            coded = "".join(self.codes.setdefault(w, chr(_LETTERS[len(self.codes) % len(_LETTERS)])) for w in words)
            for at in range(0, len(words) - step + 1, step) if len(words) >= length else (0,):
                blocks[coded[at : at + step] if len(words) >= length else coded].append((len(self.items), at))
            self.items.append((key, list(words)))
        self.automaton = ahocorasick.Automaton()
        for block, places in blocks.items():
            self.automaton.add_word(block, (len(block), places))
        if blocks:
            self.automaton.make_automaton()

    def passages(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The word ranges that lie in an occurrence of a window, merged, and the ids of the windows' items."""
        coded = "".join(map(self.codes.get, words, [_OTHER] * len(words)))
        ranges, keys, done = [], set(), {}
        for last, (size, places) in self.automaton.iter(coded) if len(self.automaton) else ():
            for number, at in places:
                key, item = self.items[number]
                shift = last - size + 1 - at
                if done.get((number, shift), 0) > last:
                    continue
                low, high = last - size + 1, last + 1
                if words[low:high] != item[at : at + size]:
                    continue
                # How far document and item agree on both sides of the block.
                while low > max(0, shift) and words[low - 1] == item[low - 1 - shift]:
                    low -= 1
                while high < min(len(words), shift + len(item)) and words[high] == item[high - shift]:
                    high += 1
                done[number, shift] = high
                if high - low >= min(self.length, len(item)):
                    ranges.append((low, high))
                    keys.add(key)
        merged: list[list[int]] = []
        for low, high in sorted(ranges):
            if merged and low <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], high)
            else:
                merged.append([low, high])
        return [tuple(r) for r in merged], keys - {None}


@lru_cache(maxsize=1)
def _benchmark(items: tuple, length: int) -> Benchmark:
    """Built once per worker process."""
    return Benchmark(list(items), length)


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                   text_col: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hits`` (passages that lie inside an occurrence
    of a window: words ``first`` to ``end``, characters ``start`` to ``stop`` of the original text,
    the ends exclusive), ``n_hit`` (words in them), ``items`` (ids, as sorted strings, of items with
    an occurring window) and ``contaminated``.

    A window is ``length`` consecutive words of an item, or all words of a shorter one.
    Both tables name their text column ``text_col``. Texts without words, null ones too,
    have no hits and no windows; items without an id are searched but not listed. Repeated
    items count once, repeated documents each have a row. The items are sent to every task: a
    benchmark is a table that people wrote, and takes about 100 bytes a word there.
    """
    held = items.select(F.col(item_col).cast("string"), text_col).where(F.col(text_col).isNotNull()).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted((tuple(r) for r in held.collect()), key=repr)))
    names = ["id", "n_words", "hits", "n_hit", "items"]
    passage = pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "end", "start", "stop")]))

    def search(batches):
        benchmark = _benchmark(shared.value, length)
        for batch in batches:
            for first, last, _, _ in T.slices(batch.column(1)):
                sizes, hits, found = [], [], []
                for text in batch.column(1).slice(first, last - first).to_pylist():
                    words = normal_words(text)
                    ranges, keys = benchmark.passages(words)
                    where = [m.span() for m in _WORD.finditer(text.translate(_LOWER))] if ranges else []
                    sizes.append(len(words))
                    hits.append([{"first": a, "end": b, "start": where[a][0], "stop": where[b - 1][1]} for a, b in ranges])
                    found.append(sorted(keys))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(sizes, pa.int64()), pa.array(hits, passage),
                    pa.array([sum(h["end"] - h["first"] for h in x) for x in hits], pa.int64()), pa.array(found, pa.list_(pa.string()))], names)

    found = docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        search, "id long, n_words long, hits array<struct<first:int,end:int,start:int,stop:int>>, n_hit long, items array<string>")
    return found.select(F.col("id").alias(id_col), *names[1:],
                        ((F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated by benchmark items."""
    return without_found(docs, lambda keyed: benchmark_hits(keyed, items).where("contaminated"))
