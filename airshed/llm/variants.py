"""Groups of spelling variants: words one edit apart, led by the common form.

Two words are near when one inserted, deleted or replaced character turns one into the
other. The edit lies in one half of the word, so the other half is the same in both. An
FM-index over the delimited vocabulary finds them: match one half exactly, which leaves an
interval of suffix ranks, and extend it across the other half, allowing one error.

Both directions are indexed. A search that starts from the left half runs on reversed
words, one from the right half on words as they are; neither ever turns back, so each
direction has its own tasks. Words meet in a task by the half that must match, which keeps
every index small however large the vocabulary is.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import text as T
from airshed.llm.scratch import Scratch
from airshed.sources.tables import read_table

SHORTEST_WORD = 7
FEWEST_USES = 2
# A near word is a word's form when it is used at least so many times as often.
FORM_RATIO = 10
# One in so many words of a document gets a made-up slip.
SLIP_EVERY = 31
# About so many words are indexed in one task, and so many searched at a time.
WORDS_PER_INDEX = 50_000
SEARCHED_AT_ONCE = 5_000

_LETTERS = np.zeros(256, bool)
_LETTERS[list(string.ascii_letters.encode())] = True
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (_CRC >> np.uint32(1))


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[start:end]``, each continued from its own seed."""
    out = ~seeds
    left, at = np.flatnonzero(ends - starts <= T.LONG_WORD), 0
    while len(left := left[ends[left] - starts[left] > at]):
        out[left] = _CRC[(out[left] ^ data[starts[left] + at]) & np.uint32(255)] ^ (out[left] >> np.uint32(8))
        at += 1
    for i in np.flatnonzero(ends - starts > T.LONG_WORD):
        out[i] = ~np.uint32(zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(seeds[i])))
    return ~out


def slipped_words(ids: list, data: np.ndarray, offsets: np.ndarray, shortest: int = SHORTEST_WORD, every: int = SLIP_EVERY) -> pa.Array:
    """The words of some texts (UTF-8 bytes and offsets) that have at least ``shortest`` letters.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. A word loses a
    letter when ``every`` divides the CRC-32 of ``<id>:<word>``: the one at that CRC modulo
    its length. So typing slips of known origin are in the vocabulary, the same ones each time."""
    # All letters beyond ASCII are two bytes long and begin with 0xC3.
    second = np.append(False, data[:-1] == 0xC3)[: len(data)]
    inside = _LETTERS[data] | (data == 0xC3) | second
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & ~(np.append(False, inside[:-1])[: len(data)] & ~edge[:-1]))
    ends = np.flatnonzero(inside & ~(np.append(inside[1:], False)[: len(data)] & ~edge[1:])) + 1
    letters = np.append(0, np.cumsum(inside & ~second))
    size = letters[ends] - letters[starts]
    starts, ends, size = (x[size >= shortest] for x in (starts, ends, size))

    data = T.LOWER_ASCII[data]
    seeds = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], np.uint32)
    code = _crc32(data, starts, ends, seeds[np.searchsorted(offsets, starts, side="right") - 1]).astype(np.int64)
    slip = code % every == 0
    kept = np.zeros(len(data) + 1, np.int64)
    kept[starts] += 1
    kept[ends] -= 1
    kept = np.cumsum(kept[:-1]) > 0
    lost = np.searchsorted(letters, letters[starts[slip]] + code[slip] % size[slip], side="right") - 1
    kept[lost] = False
    kept[lost[data[lost] == 0xC3] + 1] = False
    short = slip & (size == shortest)
    for a, b in zip(starts[short], ends[short], strict=True):
        kept[a:b] = False
    before = np.append(0, np.cumsum(kept))
    bounds = np.append(before[starts[~short]], before[-1]).astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data[kept]))


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fewest: int = FEWEST_USES) -> DataFrame:
    """Every word (see ``slipped_words``) that all texts together use at least ``fewest`` times, and ``n``, its uses."""
    def count(batches):
        for batch in batches:
            for first, last, data, offsets in T.slices(batch.column(1)):
                found = pc.value_counts(slipped_words(batch.column(0).slice(first, last - first).to_pylist(), data, offsets))
                yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    return docs.select(id_col, text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


class WordIndex:
    """FM-index of distinct words, searched from their ends to their beginnings.

    Row i of the index is the i-th suffix in order, each with its word's closing delimiter
    (code 0); equal suffixes follow the order of the words. ``steps`` holds (letter before
    the suffix, row) in order, so that the place of (c, row) in it is where the suffixes
    that begin with c and then continue like those from ``row`` on stand."""

    def __init__(self, words: list[str]) -> None:
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        alphabet, codes = np.unique(points, return_inverse=True)
        self.alphabet, self.n, self.count = alphabet, len(codes), len(words)
        closing = np.cumsum(sizes) - 1
        owner = np.repeat(np.arange(len(words)), sizes)
        order = self._order(codes, closing[owner] - np.arange(self.n) + 1, int(len(alphabet)).bit_length())
        before = codes[np.where(order == (closing - sizes + 1)[owner[order]], closing[owner[order]], order - 1)]
        by_letter = np.argsort(before, kind="stable")
        self.before = before
        self.steps = before[by_letter] * self.n + by_letter
        self.previous = np.full(self.n, -1)
        same = np.flatnonzero(np.diff(before[by_letter]) == 0)
        self.previous[by_letter[same + 1]] = by_letter[same]
        self.first_word = owner[order[by_letter[: self.count]]]

    @staticmethod
    def _order(codes: np.ndarray, left: np.ndarray, bits: int) -> np.ndarray:
        """Suffixes in order: ranks by as many letters as fit into 63 bits, then by twice as many each round."""
        width = 63 // bits
        top = bits * (width - 1)
        key = codes << top
        for _ in range(width - 1):
            key = codes << top | np.where(codes > 0, np.append(key[1:], 0) >> bits, 0)
        while True:
            rank = np.unique(key, return_inverse=True)[1]
            if width >= left.max(initial=0):
                return np.argsort(rank, kind="stable")
            more = np.flatnonzero(left > width)
            key = rank * (len(codes) + 1)
            key[more] += rank[more + width] + 1
            width *= 2

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after putting a letter before what the rows ``[low, high)`` begin with."""
        return np.searchsorted(self.steps, letter * self.n + low), np.searchsorted(self.steps, letter * self.n + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each interval its number, every distinct letter before it, and the interval after that letter."""
        apart, same = np.unique(low * (self.n + 1) + high, return_inverse=True)
        first, last = apart // (self.n + 1), apart % (self.n + 1)
        owner = np.repeat(np.arange(len(apart)), last - first)
        row = np.arange(len(owner)) + (first - np.append(0, np.cumsum(last - first))[:-1])[owner]
        new = (self.previous[row] < first[owner]) & (self.before[row] > 0)
        owner, letter = owner[new], self.before[row[new]]
        begin, end = self.extend(letter, first[owner], last[owner])
        bounds = np.searchsorted(owner, np.arange(len(apart) + 1))
        number = np.diff(bounds)[same]
        asked = np.repeat(np.arange(len(low)), number)
        at = np.arange(len(asked)) + (bounds[same] - np.append(0, np.cumsum(number))[:-1])[asked]
        return asked, letter[at], begin[at], end[at]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, indexed word) one edit apart whose last ``exact[i]`` letters are the same.

        An edit inside a run of equal letters is placed at the run's beginning, so no pair is found twice."""
        size = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(size + 1) - 1
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        codes = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        # Letters that no indexed word has lead to empty intervals.
        codes = np.where(self.alphabet[codes] == points, codes, len(self.alphabet))
        letter = lambda word, done: codes[start[word] - 1 - done]

        word, done = np.arange(len(words)), 0
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.count)
        clean, spoilt, found = [], [], []
        while len(word):
            ready = exact[word] == done
            clean.append((word[ready], low[ready], high[ready], np.full(ready.sum(), done)))
            word, low, high = word[~ready], low[~ready], high[~ready]
            low, high = self.extend(letter(word, done), low, high)
            alive = high > low
            word, low, high, done = word[alive], low[alive], high[alive], done + 1
        word, low, high, done = map(np.concatenate, zip(*clean, strict=True))
        bad = tuple(np.zeros(0, np.int64) for _ in range(4))
        while len(word) or len(bad[0]):
            # One error from here: an extra letter, another letter, or one letter less.
            more = done < size[word]
            current = np.where(more, letter(word, np.minimum(done, size[word] - 1)), -1)
            asked, put, begin, end = self.letters_before(low, high)
            other = put != current[asked]
            asked, begin, end = asked[other], begin[other], end[other]
            swap = more[asked]
            following = np.where(done + 1 < size[word], letter(word, np.minimum(done + 1, size[word] - 1)), -1)
            skip = more & (following != current)
            spoilt = [(word[asked], begin, end, done[asked]), (word[asked][swap], begin[swap], end[swap], done[asked][swap] + 1),
                      (word[skip], low[skip], high[skip], done[skip] + 1)]
            # No error yet: the next letter must match.
            word, low, high, done, current = (x[more] for x in (word, low, high, done, current))
            low, high = self.extend(current, low, high)
            word, low, high, done = (x[high > low] for x in (word, low, high, done + 1))
            # After the error everything else must match, up to the delimiter.
            owner, begin, end, used = map(np.concatenate, zip(bad, *spoilt, strict=True))
            over = used == size[owner]
            begin, end = self.extend(np.where(over, 0, letter(owner, np.minimum(used, size[owner] - 1))), begin, end)
            hit = over & (end > begin)
            found.append((owner[hit], self.first_word[begin[hit]]))
            bad = tuple(x[~over & (end > begin)] for x in (owner, begin, end, used + 1))
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else bad[:2]


def _right(text: Column, length: Column) -> Column:
    return F.substr(text, F.length(text) - length + 1)


def near_words(words: DataFrame, indexes: int) -> DataFrame:
    """One or two rows per word: ``word``, ``n``, ``n_near`` (near words that the row counts) and
    ``best``, the one of them with the largest ``n`` (then the first in code-point order) as (-n, word).

    Words of three letters and more are complete; ``indexes`` is the number of tasks for either direction."""
    length = F.length("word")
    # The half that must match: the right one (direction 0) or, reversed, the left one (1).
    half = lambda side, size: F.floor((size + 1 - side) / 2)
    sides = [(0, F.col("word")), (1, F.reverse("word"))]
    rows = []
    for side, oriented in sides:
        # A near word may be a letter shorter or longer, and then has another middle.
        tasks = [F.pmod(F.xxhash64(F.lit(side), _right(oriented, half(side, length + more))), F.lit(indexes)) * 2 + side for more in (0, -1, 1)]
        others = F.array_except(F.array(*tasks[1:]), F.array(tasks[0]))
        rows.append(F.concat(F.array(F.struct(tasks[0].alias("task"), F.lit(True).alias("asks"))),
                             F.transform(others, lambda t: F.struct(t.alias("task"), F.lit(False).alias("asks")))))
    dealt = words.select("word", "n", F.explode(F.concat(*rows)).alias("to")).select("to.task", "to.asks", "word", "n")

    def search(table: pa.Table) -> pa.Table:
        side = table["task"][0].as_py() % 2
        known, uses = table["word"].to_pylist(), table["n"].to_numpy()
        index = WordIndex([w[::-1] for w in known] if side else known)
        asking = np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False))
        number, best = np.zeros(len(asking), np.int64), [None] * len(asking)
        for at in range(0, len(asking), SEARCHED_AT_ONCE):
            asked = [known[i] for i in asking[at : at + SEARCHED_AT_ONCE]]
            size = np.array([len(w) for w in asked])
            owner, other = index.near([w[::-1] for w in asked] if side else asked, (size + 1 - side) // 2)
            if side:
                # Where both halves can match, the other direction counts the pair.
                once = np.array([not known[b].endswith(asked[a][size[a] // 2 :]) for a, b in zip(owner, other, strict=True)], bool)
                owner, other = owner[once], other[once]
            number[at : at + len(asked)] = np.bincount(owner, minlength=len(asked))
            order = np.lexsort((-uses[other], owner))
            owner, other = owner[order], other[order]
            most = uses[other[np.searchsorted(owner, owner)]] == uses[other] if len(owner) else np.zeros(0, bool)
            for a, b in zip(owner[most], other[most], strict=True):
                here = (-int(uses[b]), known[b])
                best[at + a] = min(best[at + a] or here, here)
        kind = pa.struct([("less", pa.int64()), ("form", pa.string())])
        return pa.table({"word": table["word"].take(pa.array(asking)), "n": pa.array(uses[asking]), "n_near": pa.array(number),
                         "best": pa.array([b and {"less": b[0], "form": b[1]} for b in best], kind)})

    return dealt.groupBy("task").applyInArrow(search, "word string, n long, n_near long, best struct<less:long,form:string>")


def variant_groups(words: DataFrame, ratio: int = FORM_RATIO, words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """One row per word of a vocabulary (``word``, ``n``; each word once): its ``form``, which is its
    commonest near word (the first in code-point order of several) if that is used ``ratio`` times as
    often, else null; ``root``, the last word that forms lead to; ``n``, ``n_near`` and ``form_n``."""
    scratch = Scratch(words.sparkSession, "variants")
    words = scratch.keep(words)
    found = near_words(words, words.count() // words_per_index + 1)
    found = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    formed = -F.col("best.less") >= ratio * F.col("n")
    found = scratch.keep(found.select("word", F.when(formed, F.col("best.form")).alias("form"), "n", "n_near", F.when(formed, -F.col("best.less")).alias("form_n")))

    # Each round doubles how far a root looks ahead; uses grow by the ratio with every step, so few are needed.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
    return found.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, some with made-up slips, grouped under their common forms."""
    return variant_groups(vocabulary(read_table(spark, folder, "documents")))
