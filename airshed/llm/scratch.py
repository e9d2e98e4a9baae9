"""Intermediate tables of one run, written to the cluster's shared folder."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.session import delete_path, durable_root, join_small


_inside: ContextVar[list | None] = ContextVar("scratch_inside", default=None)


@contextmanager
def cleaned_up():
    """Delete, at the end of the block, all tables that were written by ``Scratch`` objects made
    inside it. Everything that reads them must have run by then."""
    made: list[Scratch] = []
    token = _inside.set(made)
    try:
        yield
    finally:
        _inside.reset(token)
        for scratch in made:
            delete_path(scratch.spark, scratch.folder)


class Scratch:
    """Writes tables under a fresh folder and reads them back, so that a lost executor
    costs only the tasks it was running and no later step repeats earlier ones."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = posixpath.join(durable_root(spark), "airshed", job, uuid.uuid4().hex)
        self.made: list[tuple[DataFrame, str]] = []
        if _inside.get() is not None:
            _inside.get().append(self)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read from its files."""
        path = posixpath.join(self.folder, str(len(self.made)))
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of tables that this run wrote and no longer reads."""
        for path in [p for made, p in self.made if any(made is t for t in tables)]:
            delete_path(self.spark, path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as keep it apart from the table's columns."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def without(docs: DataFrame, gone: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents whose id is not in ``gone`` (a table of one column, written first);
    rows without an id stay. A small ``gone`` is broadcast, so the texts are not shuffled."""
    gone = Scratch(docs.sparkSession, "dropped").keep(gone.select(id_col).where(f"`{id_col}` IS NOT NULL").distinct())
    return join_small(docs, gone, id_col, "left_anti")


def without_found(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``find`` does not return. It gets their texts under ids made from id and
    text together, so different texts that share an id, or have none, are judged apart."""
    key, name = lambda: F.xxhash64("doc_id", "text"), free_name(docs, "gone")
    found = find(docs.select(key().alias("doc_id"), "text")).select(F.col("doc_id").alias(name)).distinct()
    gone = Scratch(docs.sparkSession, "dropped").keep(found)
    return join_small(docs, gone, key() == F.col(name), "left_anti")


def by_use(counts: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Split a table of counts (written first) into at most ``limit`` rows with the largest
    ``n`` and the others, or None if there are none. Rows with about the same ``n`` stay
    together: only a histogram of ``n`` is gathered, never rows."""
    step = F.floor(F.log2("n") * 16)
    kept = 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        if (kept := kept + row["count"]) > limit:
            return counts.where(step > row["step"]), counts.where(step <= row["step"])
    return counts, None
