"""Near duplicates by an inverted join on MinHash signature coordinates.

Texts become sets of word shingles; equal sets are one class.  Each class has a signature of ``COORDINATES`` minimum
hashes, and two sets with similarity 0.8 agree in nearly all of them.  A class is posted under its coordinate values,
rare values first.  Classes that agree in at least ``MATCHES`` coordinates must meet under one of the first
``COORDINATES - MATCHES + 1``, so later postings are skipped.  Each posting list is read as a stream: members are
compared with a few pivots, and a list of near copies costs time in proportion to its length, not to its square.

What agrees enough forms candidate groups.  Within a group, links are settled on the full shingle sets, and linked
texts form components, of which the smallest id stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.components import connected_components
from sessionlens.llm.frames import quoted, staged, table, without_ids
from sessionlens.llm.textbytes import LOWER, SpanHasher, chunks, mix, words

COORDINATES = 40
#: At similarity 0.8, 32 coordinates agree on average; fewer than 22 do for about one pair in ten thousand.
MATCHES = 22
#: A list member this close to a pivot needs no comparisons of its own: what agrees with it also agrees with the pivot in
#: ``MATCHES - PIVOT_RADIUS`` coordinates, as disagreements add up at most.
PIVOT_RADIUS = 8
#: Counters for how common a coordinate value is; they are broadcast, 1 MB whatever the input.
COUNTERS = 1 << 18
#: Texts of a candidate group that one task compares; larger groups are split into pairs of such blocks.
BLOCK_TEXTS = 8192

_SHINGLE_BITS = 50
_ROWS = 1 << (64 - _SHINGLE_BITS)
_RANDOM = np.random.default_rng(1729)
_XOR = _RANDOM.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
_FACTOR = _RANDOM.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, distinct shingle hashes, offsets of the rows in them)`` for chunks of a text column.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A text with fewer than ``size``
    words has its whole word sequence as the only shingle; one without words has none.
    """
    for start in range(0, len(column), _ROWS):
        for low, high, data, offsets in chunks(column.slice(start, _ROWS)):
            starts, ends, rows = words(data, offsets)
            one = SpanHasher(LOWER[data]).spans(starts, ends)
            count = np.bincount(rows, minlength=high - low)
            first = np.cumsum(count) - count
            found_rows, found = [], []
            for length in range(1, size + 1):
                if length < size:
                    at = first[count == length]
                else:
                    at = np.flatnonzero(rows[: max(0, len(rows) - size + 1)] == rows[size - 1 :])
                value = one[at]
                for step in range(1, length):
                    value = mix(value * np.uint64(3) + one[at + step])
                found_rows.append(rows[at])
                found.append(value)
            value = np.concatenate(found) >> np.uint64(64 - _SHINGLE_BITS)
            value |= np.concatenate(found_rows).astype(np.uint64) << np.uint64(_SHINGLE_BITS)
            value.sort()
            value = value[np.append(True, value[1:] != value[:-1])] if len(value) else value
            offsets = np.searchsorted(value >> np.uint64(_SHINGLE_BITS), np.arange(high - low + 1, dtype=np.uint64))
            yield start + low, value & np.uint64((1 << _SHINGLE_BITS) - 1), offsets


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, value, offsets in shingle_sets(batch.column(1), size):
                count = np.diff(offsets)
                full = np.flatnonzero(count)
                at = offsets[full]
                signature = np.zeros((len(count), COORDINATES), dtype=np.uint32)
                sums = np.zeros((len(count), 2), dtype=np.int64)
                if len(full):
                    for i in range(COORDINATES):
                        signature[full, i] = np.minimum.reduceat(((value ^ _XOR[i]) * _FACTOR[i]) >> np.uint64(32), at)
                    sums[full, 0] = np.add.reduceat(mix(value), at).view(np.int64)
                    sums[full, 1] = np.add.reduceat(mix(value ^ np.uint64(0x5DEECE66D)), at).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(count)), pa.array(count.astype(np.int64)), pa.array(sums[:, 0]),
                     pa.array(sums[:, 1]), pa.array([row.tobytes() for row in signature], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _values(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The signatures as a matrix, and a hash of every (coordinate, value)."""
    signature = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return signature, mix((signature.astype(np.uint64) << np.uint64(8)) | np.arange(COORDINATES, dtype=np.uint64))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        total += np.bincount((_values(batch.column(0))[1] % np.uint64(COUNTERS)).astype(np.int64).ravel(), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "total"])


def _post(common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = COORDINATES - MATCHES + 1
        for batch in batches:
            signature, value = _values(batch.column(1))
            order = np.lexsort((value, common.value[(value % np.uint64(COUNTERS)).astype(np.int64)]))[:, :prefix]
            short = (signature ^ (signature >> np.uint32(16))).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.take_along_axis(value, order, axis=1).ravel().view(np.int64)),
                 batch.column(0).take(pa.array(np.repeat(np.arange(len(value)), prefix))),
                 pa.array([row.tobytes() for row in short], pa.binary()).take(pa.array(np.repeat(np.arange(len(value)), prefix)))],
                ["posting", "id", "short"])
    return run


class _PostingList:
    """The pivots of one posting list, and the groups that its members have formed so far."""

    def __init__(self):
        self.ids, self.pivots, self.groups = [], [], []

    def _join(self, links: list, own: np.ndarray, ids: np.ndarray, near: np.ndarray, pivot: int) -> None:
        """Puts the ``near`` members and their groups into the pivot's group, with one link for each that is new there."""
        group, before = self.groups[pivot], own[near]
        new = near[before < 0]
        links.append((self.ids[pivot], ids[new]))
        own[new] = group
        for other in np.unique(before[(before >= 0) & (before != group)]):
            links.append((self.ids[pivot], ids[near[before == other][:1]]))
            own[own == other] = group
            self.groups = [group if one == other else one for one in self.groups]

    def add(self, ids: np.ndarray, short: np.ndarray, links: list) -> None:
        own, left = np.full(len(ids), -1), np.arange(len(ids))
        at = 0
        while at < len(self.pivots) or len(left):
            if at == len(self.pivots):
                self.ids.append(ids[left[0]])
                self.pivots.append(short[left[0]])
                self.groups.append(own[left[0]] if own[left[0]] >= 0 else at)
                own[left[0]] = self.groups[at]
            agree = (short == self.pivots[at]).sum(axis=1)
            self._join(links, own, ids, np.flatnonzero(agree >= MATCHES - PIVOT_RADIUS), at)
            left = left[agree[left] < COORDINATES - PIVOT_RADIUS]
            at += 1


def _agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads posting lists one after another, in order, and links the members that agree, as few times as connects them."""
    posting, members = None, _PostingList()
    for batch in batches:
        key = batch.column(0).to_numpy()
        ids = batch.column(1).to_numpy()
        short = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, COORDINATES)
        bounds = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)) if len(key) else np.zeros(1, int)
        size = np.diff(bounds)
        # Lists of two that lie within the batch, the bulk, are compared at once.
        inside = (bounds[:-1] > 0) & (bounds[1:] < len(key))
        pair = bounds[:-1][inside & (size == 2)]
        pair = pair[(short[pair] == short[pair + 1]).sum(axis=1) >= MATCHES]
        links = []
        for at, end in zip(bounds[:-1][~inside | (size > 2)], bounds[1:][~inside | (size > 2)]):
            if key[at] != posting:
                posting, members = key[at], _PostingList()
            members.add(ids[at:end], short[at:end], links)
        a = np.concatenate([ids[pair], *(np.full(len(others), one) for one, others in links)])
        b = np.concatenate([ids[pair + 1], *(others for _, others in links)])
        found = np.unique(np.stack([a, b])[:, a != b], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, value, offsets in shingle_sets(batch.column(2), size):
                rows = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, rows), batch.column(1).slice(low, rows),
                     pa.array([value[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    ["cell", "id", "shingles"])
    return run


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest id that each set is linked with, over any number of links of ``percent`` similarity or more.

    Every set outside the largest component is compared with all others, so no link between two components is missed.
    """
    size = np.array([len(one) for one in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    offsets = np.cumsum(size) - size
    label, compared = np.arange(len(ids)), np.zeros(len(ids), dtype=bool)
    has = np.zeros(len(shingle), dtype=bool)

    def compare(one: int) -> None:
        own = shingle[offsets[one] : offsets[one] + size[one]]
        has[own] = True
        common = np.add.reduceat(has[shingle], offsets, dtype=np.int64)
        has[own] = False
        linked = np.unique(label[100 * common >= percent * (size[one] + size - common)])
        label[np.isin(label, linked)] = linked[0]
        compared[one] = True

    for one in range(len(ids)):
        if np.count_nonzero(label == label[one]) == 1:
            compare(one)
    largest = np.bincount(label).argmax()
    for one in np.flatnonzero(~compared & (label != largest)):
        compare(one)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return least[label]


def _settle(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            own = np.array(ids, dtype=np.int64)
            return pa.RecordBatch.from_arrays([pa.array(own), pa.array(link_sets(own, sets, percent) if len(own) else own)], ["a", "b"])

        for batch in batches:
            for key, one, shingles in zip(*(column.to_pylist() for column in batch.columns)):
                if key != cell:
                    yield links()
                    cell, ids, sets = key, [], []
                ids.append(one)
                sets.append(np.frombuffer(shingles, np.uint64))
        yield links()
    return run


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """For every row its set size and the component of near copies it belongs to.

    Returns ``doc_id, n_shingles, component_id, kept``.  Two texts are linked when their sets of ``shingle_words``-word
    shingles have a similarity of at least ``percent`` hundredths; the component is the smallest id reachable, and its
    row is kept.  A text without words (or null) is linked with nothing.  Rows that repeat an id count as one document.
    A row with a null id takes the component of its equals, or null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(quoted(id_column).cast("long").alias("doc_id"), quoted(text_column).cast("string").alias("text"))
    signed = staged(docs.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = staged(signed.filter("n_shingles > 0").groupBy(*same)
                     .agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "shingle-sets")

    counts = np.zeros(COUNTERS, dtype=np.int64)
    tallied = classes.select("signature").mapInArrow(_tally, "counter long, total long").groupBy("counter").agg(F.sum("total").alias("total")).toPandas()
    counts[tallied["counter"]] = tallied["total"]
    common = spark.sparkContext.broadcast(counts)
    postings = classes.filter("id is not null").select("id", "signature").mapInArrow(_post(common), "posting long, id long, short binary")
    agreed = postings.repartition("posting").sortWithinPartitions("posting", "id").mapInArrow(_agreements, "a long, b long")
    groups = staged(connected_components(agreed), "candidate-groups")

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (groups.join(sizes, "component").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", F.struct("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("cell")))
    # The hint keeps one plan at every size: a small table of members would be broadcast, which a large one can't be.
    members = docs.join(cells.hint("merge"), docs["doc_id"] == cells["node"]).select(F.to_json("cell").alias("cell"), "doc_id", "text")
    sets = members.mapInArrow(_sets(shingle_words), "cell string, id long, shingles binary")
    links = sets.repartition("cell").sortWithinPartitions("cell").mapInArrow(_settle(percent), "a long, b long")
    linked = connected_components(links)

    found = (classes.join(linked, classes["id"] == linked["node"], "left")
             .select(*same, F.coalesce("component", "id").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.join(found, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of near copies, and the same columns.

    Rows with a null id stay.  See :func:`near_copy_groups` for the other cases.
    """
    groups = near_copy_groups(docs, id_column, text_column, shingle_words, percent)
    return without_ids(docs, id_column, groups.filter("not kept").select("doc_id"))


def document_near_copies(spark, data_dir: str) -> DataFrame:
    """Every document with its component of near copies on two-word shingles."""
    return near_copy_groups(table(spark, data_dir, "documents"), shingle_words=2)
