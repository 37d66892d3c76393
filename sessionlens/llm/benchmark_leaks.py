"""Benchmark passages inside documents, with small edits, by counting the short strings that edits leave intact.

Documents and items are compared as lower-case words with single spaces.  Every short string (gram) that a document shares
with an item implies a place where the item would start.  Within a passage of few edits these places differ by no more than the
number of edits, so a passage is a candidate where enough grams imply nearly the same start, and its exact edit distance decides.
How many are enough follows from the wanted recall at the largest number of edits allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.byte_pairs import ragged
from sessionlens.llm.frames import quoted, table, without_ids
from sessionlens.llm.textbytes import IS_PUNCTUATION, LOWER, chunks, words

#: Edits allowed for each hundred characters of an item.
PERCENT = 20
LEAST_WORDS = 5
#: Share of passages with the most edits allowed, at random places, that must become candidates.
RECALL = 0.99
#: Gram lengths.  An item takes the longest of which enough stay intact, or else the shortest.
GRAMS, ENOUGH = (8, 6, 4), 8
_TRIALS, _LONGEST_TRIAL = 2000, 1024
#: Shared grams compared at once.
HITS_AT_ONCE = 1 << 21
#: Items held in memory at once; a larger benchmark is searched in as many passes as it takes.
ITEMS_AT_ONCE = 20_000


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words, each followed by a space: bytes, word starts, word rows, and every byte's place in ``data``."""
    starts, ends, rows = words(data, offsets, IS_PUNCTUATION)
    size = ends - starts + 1
    first = np.cumsum(size) - size
    place = np.repeat(starts - first, size) + np.arange(int(size.sum()))
    lower = np.append(LOWER[data], np.uint8(32))
    lower[1:-1][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 0x20  # accented capitals of Latin-1
    text = lower[place]
    text[first + size - 1] = 32
    return text, first, rows, place


def packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number; zeros follow the text."""
    value = np.append(text, np.zeros(7, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        value = (value[:-width] << np.uint64(8 * width)) | value[width:]
    return value


@lru_cache(maxsize=4096)
def intact_grams(size: int, gram: int, percent: int) -> int:
    """How many grams of a text of ``size`` bytes stay intact in ``RECALL`` of all cases when ``percent`` hundredths are edited."""
    edited = np.zeros((_TRIALS, size), np.int16)
    edited[:, : size * percent // 100] = 1
    edits = np.cumsum(np.random.default_rng(size).permuted(edited, axis=1), axis=1, dtype=np.int16)
    edits = np.pad(edits, ((0, 0), (1, 0)))
    return int(np.quantile((edits[:, gram:] == edits[:, :-gram]).sum(axis=1), 1 - RECALL, method="lower"))


def gram_and_least(size: int, percent: int) -> tuple[int, int]:
    """Gram length for an item of ``size`` bytes, and the number of shared grams that makes a candidate."""
    size = min(size, _LONGEST_TRIAL)
    least = 0
    for gram in GRAMS:
        least = intact_grams(size, gram, percent) if size >= gram else 0
        if least >= ENOUGH:
            break
    return gram, max(1, least)


def best_match(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any substring of ``text``, and where that ends (bit-parallel, by columns)."""
    size = len(pattern)
    mask, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = {}
    for i, byte in enumerate(pattern):
        where[byte] = where.get(byte, 0) | (1 << i)
    up, down, score, best, end = mask, 0, size, size, 0
    for i, byte in enumerate(text):
        match = where.get(byte, 0)
        across = (((match & up) + up) ^ up) | match
        match |= down
        more, less = down | ~(across | up), up & across
        score += bool(more & top) - bool(less & top)
        more, less = more << 1, less << 1
        up, down = (less | ~(match | more)) & mask, more & match & mask
        if score < best:
            best, end = score, i + 1
    return best, end


class Grams:
    """The grams of one length of some items, for lookup."""

    def __init__(self, length: int, text: np.ndarray, items: np.ndarray, start: np.ndarray, size: np.ndarray):
        self.shift = np.uint64(64 - 8 * length)
        many = np.maximum(size[items] - length + 1, 0)
        offset = ragged(np.zeros_like(many), many)
        value = packed(text)[np.repeat(start[items], many) + offset] >> self.shift
        order = np.argsort(value, kind="stable")
        self.item, self.offset = np.repeat(items, many)[order], offset[order]
        self.values, self.first = np.unique(value[order], return_index=True)
        self.first = np.append(self.first, len(value))
        self.bits = min(26, max(16, len(self.values).bit_length() + 4))

    def _slot(self, value: np.ndarray) -> np.ndarray:
        return (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    @cached_property
    def _taken(self) -> np.ndarray:
        taken = np.zeros(1 << self.bits, dtype=bool)
        taken[self._slot(self.values)] = True
        return taken

    def shared(self, eight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions whose gram an item has, and the first and end entry of that gram."""
        value = eight >> self.shift
        at = np.flatnonzero(self._taken[self._slot(value)])
        which = np.minimum(np.searchsorted(self.values, value[at]), len(self.values) - 1)
        found = self.values[which] == value[at]
        return at[found], self.first[which[found]], self.first[which[found] + 1]


class Benchmark:
    """Items with their grams."""

    def __init__(self, items: pd.DataFrame, percent: int = PERCENT):
        self.text, first, rows, _ = next(((plain(data, offsets)) for _, _, data, offsets in chunks(pa.array(items["text"], pa.string()), 1 << 40)),
                                         (np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 3))
        count = np.bincount(rows, minlength=len(items))
        bounds = np.append(first, len(self.text))[np.append(0, np.cumsum(count))]
        self.ids, self.start, self.size = items["item_id"].to_numpy(), bounds[:-1], np.maximum(np.diff(bounds) - 1, 0)
        self.percent, self.slack = percent, self.size * percent // 100
        searched = np.flatnonzero(count >= LEAST_WORDS)
        rule = np.array([gram_and_least(size, percent) for size in self.size.tolist()], np.int64).reshape(-1, 2)
        self.least = rule[:, 1]
        self.grams = [Grams(length, self.text, own, self.start, self.size)
                      for length in GRAMS if len(own := searched[rule[searched, 0] == length])]

    def candidates(self, text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Row, item, and least and greatest implied start of every place where enough grams imply nearly the same start."""
        eight, longest = packed(text), int(self.size.max())
        span = len(text) + 2 * longest + 1
        for grams in self.grams:
            at, low, high = grams.shared(eight)
            total = np.append(0, np.cumsum(high - low))
            begin = 0
            while begin < len(at):
                # The next part begins early enough to hold every passage that this one cuts.
                end = int(np.searchsorted(total, total[begin] + HITS_AT_ONCE))
                end = min(len(at), max(end, int(np.searchsorted(at, at[begin] + 4 * longest))))
                part = slice(begin, end)
                many = high[part] - low[part]
                entry, place = ragged(low[part], many), np.repeat(at[part], many)
                row = np.searchsorted(ends, at[part], side="right") - 1
                pair = np.repeat(row, many) * len(self.size) + grams.item[entry]
                key = np.sort(pair * span + place - grams.offset[entry] + longest)
                pair = key // span
                item = pair % len(self.size)
                last = np.arange(len(key)) + self.least[item] - 1
                near = np.flatnonzero(key[np.minimum(last, len(key) - 1)] - key <= np.where(last < len(key), self.slack[item], -1))
                if len(near):
                    from_, to = key[near], key[last[near]]
                    new = np.append(True, from_[1:] > to[:-1])
                    done = np.append(new[1:], True)
                    own = pair[near][new]
                    yield own // len(self.size), own % len(self.size), from_[new] - own * span - longest, to[done] - own * span - longest
                begin = end if end == len(at) else int(np.searchsorted(at, at[end] - 2 * longest))

    def matches(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """``(row, item, distance, start, end)`` of the best match of each item in each text, in bytes of the text."""
        for low, _, data, offsets in chunks(column):
            text, first, rows, place = plain(data, offsets)
            if not len(rows) or not self.grams:
                continue
            ends = np.append(first, len(text))[np.searchsorted(rows, np.arange(len(offsets)))]
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for found in self.candidates(text, ends):
                for one, i, least, most in zip(*(column.tolist() for column in found)):
                    size, slack = int(self.size[i]), int(self.slack[i])
                    pattern = self.text[self.start[i] : self.start[i] + size].tobytes()
                    from_, to = max(int(ends[one]), least - slack), min(int(ends[one + 1]), most + size + slack)
                    region = text[from_:to].tobytes()
                    distance, end = best_match(pattern, region)
                    if 100 * distance <= self.percent * size and distance < best.get((one, i), (size + 1,))[0]:
                        length = best_match(pattern[::-1], region[:end][::-1])[1]
                        best[one, i] = distance, from_ + end - length, from_ + end
            for (one, i), (distance, a, b) in best.items():
                yield low + one, i, distance, int(place[a] - offsets[one]), int(place[b - 1] + 1 - offsets[one])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id, item_id, distance, start, end``, the best match of each pair.

    A passage matches when its edit distance to the item is at most ``percent`` hundredths of the item's length; case,
    punctuation and spacing don't count.  ``start`` and ``end`` are byte offsets in the text.  Null texts have no match, and
    items with fewer than ``LEAST_WORDS`` words are not searched for.  Repeated items and rows give repeated matches.
    """
    docs = docs.select(quoted(id_column).cast("long").alias("doc_id"), quoted(text_column).cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = "doc_id long, item_id long, distance int, start int, end int"
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))

    def search(part: Benchmark):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.array(list(part.matches(batch.column(1))), dtype=np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found[:, 0])), pa.array(part.ids[found[:, 1]], pa.int64(), from_pandas=True),
                                                  *(pa.array(found[:, i].astype(np.int32)) for i in (2, 3, 4))],
                                                 ["doc_id", "item_id", "distance", "start", "end"])
        return run

    found = None
    for part in range(parts):
        held = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").toPandas()
        leaks = docs.mapInArrow(search(Benchmark(held, percent)), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows with a null id stay."""
    return without_ids(docs, "doc_id", find_leaks(docs, benchmark).select("doc_id"))


def document_leaks(spark, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the passage."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
