"""Secrets in texts: strings of known forms, and novel strings where a secret is expected.

Known forms are values assigned to names like ``password``, cloud access keys and long
hexadecimal strings. Passwords and keys of other forms have no pattern, but they are new
to any reader: a compressor that already knows the surrounding text and the common
identifiers of the corpus must still spend about a byte on each of their characters. So a
string near a sensitive word is reported when its marginal compressed size is high.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import text as T
from airshed.llm.scratch import Scratch, by_use
from airshed.sources.tables import read_table

# Kinds of spans, in the order of those that start together.
KINDS = ("assign", "access", "hex", "novel")

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
SHORTEST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Words that announce a secret.
SENSITIVE = ("password", "passwd", "passphrase", "pwd", "secret", "token", "apikey", "api_key", "api-key", "access key", "private key",
             "credential", "authorization", "bearer", "signature", "connectionstring", "account key")
_SENSITIVE = re.compile("|".join(SENSITIVE), re.ASCII | re.IGNORECASE)
_ASSIGNABLE = ("passw", "secret", "token", "apikey", "api_key")
# A candidate begins at most this many characters after a sensitive word.
REACH = 48
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=~.-])[A-Za-z0-9+/_=~.-]{12,}")
# Strings of letters alone are candidates only with capitals inside.
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
# Characters on either side of a candidate that the compressor knows besides the dictionary.
SURROUNDINGS = 64
# A candidate is novel when each of its characters adds at least this many bytes.
NOVEL_BYTES = 0.75
# Size of the identifier dictionary.
DICTIONARY_BYTES = 64_000
# What stands where a secret should be filled in, and names that configuration files share.
PLACEHOLDERS = ("example", "sample", "placeholder", "changeme", "change_me", "insert", "your", "here", "dummy", "default", "undefined", "xxxxxxxx",
                "username", "hostname", "localhost", "database", "config", "settings", "environment", "getenv", "process.env", "os.environ",
                "access_token", "refresh_token", "client_secret", "private_key", "public_key", "api_key", "authorization", "credentials",
                "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

# Parts of longer strings are left out, since they may come from secrets.
_IDENTIFIER = re.compile(r"(?<![^\W_])[^\W\d_]{4,24}(?![^\W_])")
_MOST_COUNTED = 200_000


def common_identifiers(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY_BYTES) -> bytes:
    """The words that most texts use (two at least), commonest last, in at most ``size`` bytes."""
    def count(batches):
        seen: Counter = Counter()

        def flush():
            table = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
            seen.clear()
            return table

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(set(_IDENTIFIER.findall(text or "")))
                if len(seen) > _MOST_COUNTED:
                    yield flush()
        yield flush()

    words = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    common, _ = by_use(Scratch(docs.sparkSession, "identifiers").keep(words), size // 5)
    kept, used = [], 0
    for row in sorted(common.collect(), key=lambda r: (-r["n"], r["word"])):
        used += len(row["word"].encode()) + 1
        if used > size:
            break
        kept.append(row["word"])
    return " ".join(reversed(kept)).encode()


@lru_cache(maxsize=1)
def _compressor(identifiers: bytes) -> zstandard.ZstdCompressor:
    content = identifiers + b" " + " ".join(PLACEHOLDERS).encode()
    primed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed.precompute_compress(level=19)
    return zstandard.ZstdCompressor(dict_data=primed, write_content_size=False)


def novelty(text: str, start: int, end: int, identifiers: bytes) -> float:
    """Bytes that each character of ``text[start:end]`` adds to its compressed surroundings."""
    press = _compressor(identifiers).compress
    around = f"{text[max(0, start - SURROUNDINGS) : start]}\n{text[end : end + SURROUNDINGS]}\n".encode()
    return (len(press(around + text[start:end].encode())) - len(press(around))) / (end - start)


def known_forms(text: str, lower: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings of the known forms; each kind is searched by itself
    from left to right. ``lower`` is the text in lower case."""
    found = [(m.start(), 2, m.end()) for m in HEX_STRING.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    if any(word in lower for word in _ASSIGNABLE):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end() - m.start(2) >= SHORTEST_VALUE]
    return sorted(found)


def novel_strings(text: str, lower: str, known: list[tuple[int, int, int]], identifiers: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) of incompressible strings near sensitive words that touch no known span."""
    if not any(word in lower for word in SENSITIVE):
        return []
    found, done = [], 0
    for word in _SENSITIVE.finditer(text):
        for m in CANDIDATE.finditer(text, max(done, word.end())):
            if m.start() > word.end() + REACH:
                break
            done = m.end()
            start, end = m.start(), m.start() + len(m[0].rstrip(".="))
            if (end - start >= 12 and _MIXED.search(m[0]) and not any(a < end and start < b for a, _, b in known)
                    and novelty(text, start, end, identifiers) >= NOVEL_BYTES):
                found.append((start, 3, end))
    return found


def secret_spans(docs: DataFrame, identifiers: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans`` (``kind``, ``start``, ``end`` in code
    points, the end exclusive), by start and then in the order of KINDS.

    An ``assign`` span runs from the name to the end of its value. ``novel`` spans never
    overlap others. Null and empty texts have no spans; repeated rows are searched alike."""
    shared = docs.sparkSession.sparkContext.broadcast(identifiers)
    kind = "id long, spans array<struct<kind:string,start:long,end:long>>"

    def search(batches):
        dictionary = shared.value
        for batch in batches:
            for first, last, _, _ in T.slices(batch.column(1)):
                part, spans = batch.slice(first, last - first), []
                for text in part.column(1).to_pylist():
                    lower = (text or "").lower()
                    known = known_forms(text or "", lower)
                    both = sorted(known + novel_strings(text or "", lower, known, dictionary))
                    spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in both])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(search, kind).withColumnRenamed("id", id_col)


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each known form."""
    docs = read_table(spark, folder, "documents")
    found = secret_spans(docs, common_identifiers(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
