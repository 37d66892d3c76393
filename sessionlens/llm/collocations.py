"""Phrases whose words occur together far more often than apart, found by Toivonen's sampling method.

A sample of the texts proposes words and phrases that may be frequent.  One pass over all texts then counts the
proposals and their negative border: every phrase whose shorter parts were all proposed.  If a phrase of the border turns
out to be frequent, longer phrases that hold it were not counted yet; another pass counts just those, until no pass finds
anything new.  A last pass reads the words of the frequent phrases and counts them exactly.

The passes before it count 64-bit keys, which are shuffled as sorted arrays.  Two phrases with one key can only make a rare phrase look
frequent, which the last pass corrects.  What was proposed is kept in a Bloom filter of bounded size; a fuller filter lets
more phrases be counted and changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.frames import quoted, staged, table
from sessionlens.llm.textbytes import LOWER, SpanHasher, chunks, mix, utf8, words

LONGEST = 3
MIN_COUNT, TOP = 10, 2000
SAMPLED_SHARE, SAMPLED_COUNT = 0.125, 2
#: A filter has a 64-bit word for every two keys, and 32 MB at most; each key sets three bits of one word.
KEYS_PER_WORD, MOST_FILTER_WORDS = 2, 1 << 22
#: Text whose phrase keys meet in one group; keys are counted in groups of neighbouring values.
GROUP_BYTES = 8 << 20
#: Counted phrases that a task gathers before it merges equal ones.
HELD_PHRASES = 400_000

_ENDS_PIECE = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_GAP = _ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])


def empty_filter(keys: DataFrame) -> np.ndarray:
    """A filter with room for the rows of a table."""
    return np.zeros(min(MOST_FILTER_WORDS, 1 << (keys.count() // KEYS_PER_WORD).bit_length()), np.uint64)


def _unused_bits(bits: np.ndarray) -> int:
    """How far a key is shifted to leave the number of its word."""
    return 65 - len(bits).bit_length()


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter has each key; now and then it says so of a key that was never put in."""
    mask = reduce(np.bitwise_or, [np.uint64(1) << (keys >> np.uint64(at) & np.uint64(63)) for at in (2, 8, 14)])
    word = (keys >> np.uint64(_unused_bits(bits))).astype(np.int64) if len(bits) > 1 else np.zeros(len(keys), np.int64)
    return bits[word] & mask == mask


def with_keys(bits: np.ndarray, keys: DataFrame) -> np.ndarray:
    """The filter and the column ``key`` of a table; Spark merges the new bits to one row for each word of the filter."""
    bit = lambda at: f"shiftleft(1L, CAST(shiftrightunsigned(key, {at}) & 63 AS INT))"
    word = f"shiftrightunsigned(key, {_unused_bits(bits)})" if len(bits) > 1 else "0L"
    new = (keys.groupBy(F.expr(word).alias("at"))
           .agg(F.expr(f"bit_or({bit(2)} | {bit(8)} | {bit(14)})").alias("bits")).toArrow())
    bits = bits.copy()
    bits[new["at"].to_numpy()] |= new["bits"].to_numpy().view(np.uint64)
    return bits


class Phrases:
    """The phrases of some texts.  ``keys[k - 1][i]`` names that of ``k`` words from word ``i`` on, within its group;
    ``whole[k - 1][i]`` says whether those words are in one piece of one text.  The lowest two bits of a key hold ``k``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: pa.Array):
        self.data = LOWER[data]
        self.starts, self.ends, self.rows = words(self.data, offsets, _GAP)
        piece = np.cumsum(_ENDS_PIECE[self.data], dtype=np.int32)[self.starts]
        follows = (piece[1:] == piece[:-1]) & (self.rows[1:] == self.rows[:-1])
        names, bounds = utf8(groups)
        group = SpanHasher(names).spans(bounds[:-1], bounds[1:])[self.rows]
        word = joined = mix(SpanHasher(self.data).spans(self.starts, self.ends) ^ group)
        keys, self.whole = [word], [np.ones(len(word), bool)]
        for size in range(2, LONGEST + 1):
            joined = mix(joined[:-1] * np.uint64(3) + word[size - 1 :])
            keys.append(joined)
            self.whole.append(follows if size == 2 else self.whole[-1][:-1] & self.whole[-1][1:])
        self.keys = [(one & ~np.uint64(3)) | np.uint64(size) for size, one in enumerate(keys, 1)]

    def countable(self, bits: np.ndarray) -> list[np.ndarray]:
        """The phrases whose shorter parts are all in the filter: those in it, and the border around them."""
        known = [holds(bits, keys) for keys in self.keys[:-1]]
        return [self.whole[0]] + [whole & part[:-1] & part[1:] for whole, part in zip(self.whole[1:], known)]


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, pa.Array]]:
    for batch in batches:
        for low, high, data, offsets in chunks(batch.column(1)):
            groups = batch.column(0).slice(low, high - low)
            yield Phrases(data, offsets, groups), groups


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each range of an array."""
    offsets = pa.array(bounds * values.itemsize, pa.int64())
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _in_groups(keys: np.ndarray, n: np.ndarray, groups_log2: int) -> pa.RecordBatch:
    """Sorted keys and their counts, cut where the leading bits of the keys change."""
    group = (keys >> np.uint64(1) >> np.uint64(63 - groups_log2)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(keys) else np.zeros(0, np.int64)
    bounds = np.append(starts, len(keys))
    return pa.RecordBatch.from_arrays([pa.array(group[starts]), _packed(keys, bounds), _packed(n.astype(np.int64), bounds)], ["part", "keys", "n"])


def frequent_keys(texts: DataFrame, bits: np.ndarray | None, counted: np.ndarray | None, min_count: int, groups_log2: int, name: str) -> DataFrame:
    """Keys of at least ``min_count`` occurrences among what ``bits`` makes countable and ``counted`` did not.

    Without ``bits``, all phrases shorter than the longest are counted.
    """
    send = lambda one: None if one is None else texts.sparkSession.sparkContext.broadcast(one)
    now, before = send(bits), send(counted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, _ in _in_chunks(batches):
            wanted = phrases.countable(now.value) if now else phrases.whole[:-1]
            if before:
                wanted = [new & ~old for new, old in zip(wanted, phrases.countable(before.value))]
            keys = np.concatenate([one[chosen] for one, chosen in zip(phrases.keys, wanted)])
            yield _in_groups(*np.unique(keys, return_counts=True), groups_log2)

    def merge(rows: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (("keys", np.uint64), ("n", np.int64)))
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        frequent = np.add.reduceat(n, first) >= min_count
        return pa.table({"key": keys[first[frequent]].view(np.int64)})

    parts = texts.mapInArrow(count, "part long, keys binary, n binary")
    found = staged(parts.groupBy("part").applyInArrow(merge, "key long"), name)
    for one in filter(None, (now, before)):
        one.destroy()
    return found


def phrase_counts(texts: DataFrame, bits: np.ndarray, min_count: int) -> DataFrame:
    """``(group, phrase, words, n)`` of the frequent phrases in the filter, and a row without phrase for all words of each group."""
    wanted = texts.sparkSession.sparkContext.broadcast(bits)
    names_of = ["group", "phrase", "words", "n"]

    def merged(parts: list[pa.RecordBatch]) -> pa.Table:
        counts = pa.Table.from_batches(parts).group_by(names_of[:3], use_threads=False).aggregate([("n", "sum")])
        return counts.rename_columns(names_of).combine_chunks()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in found_in(batches):
            held.append(part)
            if sum(map(len, held)) > HELD_PHRASES:
                held = merged(held).to_batches()
                if sum(map(len, held)) > HELD_PHRASES // 2:
                    yield from held
                    held = []
        if held:
            yield from merged(held).to_batches()

    def found_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, groups in _in_chunks(batches):
            names, whole, totals = groups.to_pylist(), phrases.data.tobytes(), Counter()
            for name, n in zip(names, np.bincount(phrases.rows, minlength=len(names)).tolist()):
                totals[name] += n
            group, text, size, count = list(totals), [None] * len(totals), [0] * len(totals), list(totals.values())
            for words_in, (keys, fits) in enumerate(zip(phrases.keys, phrases.whole), 1):
                at = np.flatnonzero(fits)
                at = at[holds(wanted.value, keys[at])]
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                first = at[first]
                group.extend(map(names.__getitem__, phrases.rows[first].tolist()))
                spans = zip(phrases.starts[first].tolist(), phrases.ends[first + words_in - 1].tolist())
                text.extend(b" ".join(whole[a:b].split()) for a, b in spans)
                size.extend([words_in] * len(first))
                count.extend(n.tolist())
            yield pa.RecordBatch.from_arrays([pa.array(group, pa.string()), pa.array(text, pa.binary()).cast(pa.string()),
                                              pa.array(size, pa.int32()), pa.array(count, pa.int64())], names_of)

    found = texts.mapInArrow(read, "group string, phrase string, words int, n long")
    counts = found.groupBy("group", "phrase", "words").agg(F.sum("n").alias("n"))
    counts = staged(counts.filter((F.col("n") >= min_count) | F.col("phrase").isNull()), "phrase-counts")
    wanted.destroy()
    return counts


def frequent_phrases(docs: DataFrame, group_column: str = "lang", text_column: str = "text", min_count: int = MIN_COUNT,
                     sampled_share: float = SAMPLED_SHARE, no_group: str = "und") -> DataFrame:
    """``(group, phrase, words, n)`` of all phrases of up to three words that occur ``min_count`` times in their group.

    A-Z are lower-cased.  A phrase lies between two of ``. , ; : ! ?`` and line ends, overlaps count, and its words are
    joined by single spaces.  A row without phrase and with 0 words has the number of all words of a group.  Null texts
    are empty, rows without a group are in ``no_group``, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(quoted(group_column).cast("string"), F.lit(no_group)).alias("group"),
                        F.coalesce(quoted(text_column).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups_log2 = (size // GROUP_BYTES).bit_length()
    sampled = frequent_keys(texts.sample(sampled_share, seed=7), None, None, SAMPLED_COUNT, groups_log2, "sampled-phrases")
    bits, counted, found = with_keys(empty_filter(sampled), sampled), None, None
    while True:
        new = frequent_keys(texts, bits, counted, min_count, groups_log2, "frequent-phrases")
        found = new if found is None else found.unionByName(new)
        grown = with_keys(bits, new.filter(F.col("key").bitwiseAND(F.lit(3)) < LONGEST))
        if (grown == bits).all():
            break
        bits, counted = grown, bits
    return phrase_counts(texts, with_keys(empty_filter(found), found), min_count)


def collocations(counts: DataFrame, top: int = TOP, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each group by how much more often their parts meet than apart, from :func:`frequent_phrases`.

    A phrase of count ``a`` cut in two parts of counts ``l`` and ``r`` scores ``floor(1000000 a a / (l r))``; its weakest
    cut counts, the first of equals.  A phrase inside a longer one that has at least ``covered_percent`` of its count is
    left out.  Columns: ``group, rank, phrase, a, l, r, n, score``; equal scores are ordered by count, then phrase.
    """
    single = counts.filter("phrase IS NOT NULL").select("group", "phrase", "words", "n")
    candidates = single.filter("words > 1").withColumnRenamed("n", "a")
    inner = "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), b -> array_join(slice(split(phrase, ' '), b, s), ' '))))"
    longer = (candidates.filter("words > 2").select("group", "a", F.explode(F.expr(inner)).alias("phrase"))
              .groupBy("group", "phrase").agg(F.max("a").alias("longer")))
    kept = candidates.join(longer, ["group", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {covered_percent} * a")
    part = lambda first, size: F.expr(f"array_join(slice(split(phrase, ' '), {first}, {size}), ' ')")
    cuts = (kept.select("group", "phrase", "words", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
            .withColumns({"left": part("1", "cut"), "right": part("cut + 1", "words - cut")}))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(single.select("group", F.col("phrase").alias(side), F.col("n").alias(name)), ["group", side])
    exact = lambda one, other: f"CAST({one} AS DECIMAL(19, 0)) * CAST({other} AS DECIMAL(19, 0))"
    scored = cuts.withColumn("score", F.expr(f"{exact('a', 'a')} * 1000000 div ({exact('l', 'r')})"))
    weakest = scored.groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("group", "phrase", "a", "weakest.*").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("phrase IS NULL").select("group", "n")
    return ranked.join(totals, "group").select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(frequent_phrases(table(spark, data_dir, "documents"))).withColumnRenamed("group", "lang")
