"""Removal of word passages that an earlier document already holds.

Every window of consecutive words gets a Rabin-Karp hash. The hashes are dealt over
buckets and counted there; a window whose words also start in a document with a smaller
id is repeated, and overlapping repeated windows merge into maximal spans to remove.

Hashes travel packed, a few hundred in a row, because one row per window would shuffle
several times the size of the texts. Each task first settles the windows that repeat
within its own slice of documents, so a passage that very many documents share reaches
its bucket once per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import text as T
from airshed.sources.tables import read_table

WINDOW_WORDS = 13
# A bucket holds about this many windows, which bounds the memory of the task that counts it.
BUCKET_WINDOWS = 2_000_000
FEWEST_BUCKETS = 1024
# Repeated windows of a document meet in one of this many times fewer homes.
BUCKETS_PER_HOME = 8
# Bytes of text whose windows are packed together; larger slices make fewer, fuller messages.
SLICE_BYTES = 8_000_000

_packer = pa.Codec("zstd", compression_level=1)


def _pack(*columns: np.ndarray) -> bytes:
    """Equally long 64-bit columns as one compressed value, byte planes side by side."""
    planes = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)
    return len(planes).to_bytes(8, "little") + _packer.compress(planes, asbytes=True)


def _unpack(value: bytes, columns: int) -> list[np.ndarray]:
    size = int.from_bytes(value[:8], "little")
    planes = np.frombuffer(_packer.decompress(value[8:], size, asbytes=True), dtype=np.uint8)
    return [np.ascontiguousarray(p.reshape(8, -1).T).reshape(-1).view(np.uint64) for p in np.split(planes, columns)]


def _deltas(ids: np.ndarray) -> np.ndarray:
    return np.diff(ids.view(np.uint64), prepend=np.uint64(0))


def _share_out(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with the positions that have it, in order."""
    order = np.argsort(keys, kind="stable")
    edges = np.flatnonzero(np.diff(keys[order], prepend=-1))
    for at, part in zip(edges, np.split(order, edges[1:]), strict=True) if len(order) else ():
        yield int(keys[order[at]]), part


def _homes(ids: np.ndarray, buckets: int) -> np.ndarray:
    """Where the repeated windows of each document meet."""
    return (T.mix(ids.view(np.uint64)) % np.uint64(buckets // BUCKETS_PER_HOME)).astype(np.int64)


def _messages(batch: pa.RecordBatch, length: int, buckets: int) -> Iterator[list[tuple[int, bytes]]]:
    """For each slice of the batch, packed windows by bucket; under -1 - home, those
    already known to be repeated."""
    batch = batch.filter(batch.column(0).is_valid())
    ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
    for first, last, _, _ in T.slices(batch.column(1), SLICE_BYTES):
        rows = np.argsort(ids[first:last], kind="stable") + first
        data, offsets = T.buffers(batch.column(1).take(pa.array(rows)))
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        starts, lengths = T.find_words(data, offsets, T.SPACED)
        bounds = T.words_per_row(starts, offsets)
        hashes = T.rolling(T.hash_words(data, starts, lengths), length)
        at = np.flatnonzero(T.inside_rows(bounds, length, len(hashes)))
        if not len(at):
            continue
        hashes = hashes[at]
        row = np.searchsorted(bounds, at, side="right") - 1
        doc, position = ids[rows[row]], (at - bounds[row]).astype(np.uint64)
        order = np.argsort(hashes, kind="stable")
        fresh = np.diff(hashes[order], prepend=~hashes[order[0]]) != 0
        earliest = np.empty(len(order), np.int64)
        earliest[order] = doc[order][np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        known = earliest < doc
        out = []
        for home, part in _share_out(_homes(doc[known], buckets)):
            part = np.flatnonzero(known)[part]
            out.append((-1 - home, _pack(_deltas(doc[part]), position[part])))
        ask = np.flatnonzero(~known)
        for bucket, part in _share_out((hashes[ask] % np.uint64(buckets)).astype(np.int64)):
            part = ask[part]
            out.append((bucket, _pack(hashes[part] // np.uint64(buckets), _deltas(doc[part]), position[part])))
        yield out


def _gather(batches: Iterator[pa.RecordBatch], columns: int) -> list[np.ndarray]:
    parts = [_unpack(v, columns) for b in batches for v in b.column("packed").to_pylist()]
    for p in parts:
        p[columns - 2] = np.cumsum(p[columns - 2], dtype=np.uint64)
    return [np.concatenate(x) for x in zip(*parts, strict=True)]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = WINDOW_WORDS) -> DataFrame:
    """The maximal word spans of each document that earlier documents already hold.

    A window is ``length`` consecutive words (runs without ASCII white space) of one
    text. It is repeated if the same words also start a window in a document with a
    smaller id. Returns one row per document with repeated windows: the id, ``starts``
    and ``ends`` (word positions, end exclusive, ascending, never touching).

    Ids are integers and identify texts; equal rows get equal spans. Documents without
    an id are not compared. Null and short texts have no windows.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(FEWEST_BUCKETS, 1 << int(size / 6 / BUCKET_WINDOWS).bit_length())

    def send(batches):
        for batch in batches:
            for rows in _messages(batch, length, buckets):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.binary())],
                    ["bucket", "packed"])

    def count(key, batches):
        if key[0].as_py() < 0:
            homes = [-1 - key[0].as_py()]
            doc, position = _gather(batches, 2)
            shares = [(homes[0], np.argsort(doc.view(np.int64), kind="stable"))]
        else:
            hashes, doc, position = _gather(batches, 3)
            order = np.argsort(hashes, kind="stable")
            edges = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[0]]))
            earliest = np.minimum.reduceat(doc.view(np.int64)[order], edges)
            counts = np.diff(edges, append=len(order))
            later = order[doc.view(np.int64)[order] > np.repeat(earliest, counts)]
            later = later[np.argsort(doc.view(np.int64)[later], kind="stable")]
            doc, position = doc[later], position[later]
            shares = list(_share_out(_homes(doc, buckets)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in shares], pa.int64()),
             pa.array([_pack(_deltas(doc[p]), position[p]) for _, p in shares], pa.binary())], ["home", "packed"])

    def merge(key, batches):
        doc, position = _gather(batches, 2)
        doc, position = doc.view(np.int64), position.astype(np.int64)
        order = np.lexsort((position, doc))
        doc, position = doc[order], position[order]
        new_doc = np.diff(doc, prepend=~doc[0]) != 0
        opens = np.flatnonzero(new_doc | (np.diff(position, prepend=0) > length))
        ends = position[np.append(opens[1:], len(doc)) - 1] + length
        by_doc = np.append(np.flatnonzero(new_doc[opens]), len(opens)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(by_doc), pa.array(x.astype(np.int32))) for x in (position[opens], ends)]
        yield pa.RecordBatch.from_arrays([pa.array(doc[new_doc]), *lists], [id_col, "starts", "ends"])

    return (docs.select(id_col, text_col).mapInArrow(send, "bucket long, packed binary")
            .groupBy("bucket").applyInArrow(_streamed(count), "home long, packed binary")
            .groupBy("home").applyInArrow(_streamed(merge), f"`{id_col}` long, starts array<int>, ends array<int>"))


def _streamed(step):
    """Annotated so that Spark hands over a group in batches, not as one table."""
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(key, batches)
    run.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch],
                           "return": Iterator[pa.RecordBatch]}
    return run


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = WINDOW_WORDS) -> DataFrame:
    """Every document's id with ``n_words``, ``n_removed`` and ``kept``: the words outside
    its repeated spans, joined by one space (empty for null texts)."""
    spans = repeated_spans(docs, id_col, text_col, length)
    schema = f"`{id_col}` long, n_words long, n_removed long, kept string"

    def cut(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                out = []
                for text, starts, ends in zip(*(part.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                    words = (text or "").encode().split()
                    kept, at = [], 0
                    for begin, end in zip(starts or (), ends or (), strict=True):
                        kept += words[at:begin]
                        at = end
                    kept += words[at:]
                    out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.string())], [id_col, "n_words", "n_removed", "kept"])

    return (docs.select(id_col, text_col).join(spans, id_col, "left")
            .select(id_col, text_col, "starts", "ends").mapInArrow(cut, schema))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of earlier documents are removed: word
    counts and the SHA-256 of the remaining words."""
    kept = remove_repeated(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
