"""Removal of long byte strings that occur more than once, by interval expansion on a Burrows-Wheeler transform.

Texts are first cut into fragments that can be searched apart.  A fragment is a run of neighbouring ``size``-byte
windows with the same smallest hash of an ``ANCHOR``-byte string inside; equal windows have equal smallest hashes, so they
meet under that key wherever they are.  A fragment alone under its key is done, unless it
holds its anchor twice and so may repeat within itself.  Equal fragments are one class, of
which one text is searched; a class with several members repeats as a whole, and needs no search if no other class has its
key.

A key with more text than the transform takes is split: its windows get finer keys from further hashes of the strings inside,
which equal windows share too, until every key fits.  At last each window is a fragment of its own.

The texts of the other classes are joined and their Burrows-Wheeler transform is built.  Starting from short strings,
breadth-first backward extension finds where neighbouring suffixes part, by increasing common prefix, and stops at
``size``: suffixes that have not parted by then start a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.byte_pairs import ragged
from sessionlens.llm.frames import quoted, staged, table
from sessionlens.llm.textbytes import SpanHasher, chunks, mix, utf8

SIZE = 400
ANCHOR = 64
#: Bytes that are transformed together; the sort packs three ranks of 21 bits into one number.
TRANSFORMED = 1 << 19
MOST_TRANSFORMED = 1 << 21
#: Smallest hashes that make up a window's key each time that a key is split; after these, the hash of the whole window does.
FINER = (1, 4, 16)
_END = 0xFF  # occurs in no UTF-8 text
_PACKED = 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _has_twice(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether ``wanted[i]`` occurs twice or more among ``values[low[i] : high[i] + 1]``; it does once."""
    at = np.flatnonzero(values <= wanted.max())
    distinct, rank = np.unique(values[at], return_inverse=True)
    places = np.sort(rank * len(values) + at)
    block = np.searchsorted(distinct, wanted) * len(values)
    second = np.searchsorted(places, block + low) + 1
    return np.append(places, np.iinfo(np.int64).max)[second] <= block + high


def _finer_keys(anchors: np.ndarray, width: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors hashed anew, the smallest of every ``width`` neighbours, and a key made from ``count`` such smallest hashes."""
    again = [mix(anchors + np.uint64(count * 1000 + i)) for i in range(count)]
    least = _sliding_minimum(again[0], width)
    key = least
    for one in again[1:]:
        key = mix(key * np.uint64(3) + _sliding_minimum(one, width))
    return again[0], least, key


def _ranges(lists: pa.Array, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, end of windows and key of the listed fragments, in order of place."""
    row, flat = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
    at, length, key = (pc.struct_field(flat, name).to_numpy(zero_copy_only=False) for name in ("at", "bytes", "key"))
    begin = offsets[row] + at
    order = np.argsort(begin)
    return begin[order], (begin + length - size + 1)[order], key[order].view(np.uint64)


def _fragments(size: int, finer: int | None = None):
    """Fragments of whole texts; with ``finer``, those of the listed fragments by so many smallest hashes, or 0 for single windows."""
    anchor = min(ANCHOR, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(2)):
                if finer is not None:
                    begin, finish, parent = _ranges(batch.column(3).slice(low, high - low), offsets, size)
                else:
                    long = np.flatnonzero(np.diff(offsets) >= size)
                    begin, finish = offsets[long], offsets[long + 1] - size + 1
                if not len(begin):
                    continue
                hashed = SpanHasher(data)
                anchors = hashed.windows(anchor)
                if finer is None:
                    key = least = _sliding_minimum(anchors, size - anchor + 1)
                elif finer:
                    anchors, least, key = _finer_keys(anchors, size - anchor + 1, finer)
                else:
                    key = hashed.windows(size)
                starts = np.append(True, (key[1:] != key[:-1]) | (finer == 0))
                starts[begin] = True
                inside = np.zeros(len(key) + 1, np.int8)
                np.add.at(inside, begin, 1)
                np.add.at(inside, finish, -1)
                inside = np.cumsum(inside[:-1]) > 0
                first = np.flatnonzero(starts & inside)
                stop = np.append(np.flatnonzero(starts | ~inside), len(key))
                end = stop[np.searchsorted(stop, first, side="right")] + size - 1
                row = np.searchsorted(offsets, first, side="right") - 1
                own = batch.slice(low).select([0, 1]).take(pa.array(row))
                name = key[first] if finer is None else mix(key[first] + parent[np.searchsorted(begin, first, side="right") - 1] * np.uint64(3))
                twice = np.zeros(len(first), dtype=bool) if finer == 0 else _has_twice(anchors, least[first], first, end - anchor)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array((first - offsets[row]).astype(np.int32)), pa.array((end - first).astype(np.int32)),
                     pa.array(name.view(np.int64)), pa.array(hashed.spans(first, end).view(np.int64)), pa.array(twice)],
                    ["doc_id", "text_hash", "at", "bytes", "key", "content", "twice"])
    return run


def _rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The rotations of ``text`` in order of their first ``depth`` bytes at least, and their first eight bytes."""
    size = len(text)
    around = np.concatenate([text, text[:_PACKED]]) if size >= _PACKED else np.resize(text, size + _PACKED)
    packed = np.zeros(size, np.uint64)
    for i in range(_PACKED):
        packed = (packed << np.uint64(8)) | around[i : i + size]
    value, known = packed, _PACKED
    while True:
        order = np.argsort(value)
        new = np.append(False, value[order][1:] != value[order][:-1])
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(new)
        if known >= depth or new.sum() == size - 1:
            return order, packed
        value = (rank << np.uint64(42)) | (np.roll(rank, -known) << np.uint64(21)) | np.roll(rank, -2 * known)
        known *= 3


def repeated_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """For each position of ``text``, read as a ring, whether the ``size`` bytes from there also start elsewhere."""
    count = len(text)
    order, packed = _rotations(text, size)
    before = text[order - 1]
    sorted_ = np.argsort(before, kind="stable")  # backward step: the k-th of a byte leads to the k-th suffix with that byte
    target = np.empty(count, np.int64)
    target[sorted_] = np.arange(count)
    same = before[sorted_][1:] == before[sorted_][:-1]
    following, previous = np.full(count, count), np.full(count, -1)
    following[sorted_[:-1][same]] = sorted_[1:][same]
    previous[sorted_[1:][same]] = sorted_[:-1][same]

    length = min(_PACKED, size)
    shift = np.uint64(8 * (_PACKED - length))
    parted = np.ones(count + 1, dtype=bool)
    parted[1:-1] = (packed[order][1:] >> shift) != (packed[order][:-1] >> shift)
    low = np.flatnonzero(parted[:-1])
    high = np.append(low[1:], count) - 1
    for _ in range(length, size):
        at = ragged(low, high - low + 1)
        left, right = at[previous[at] < np.repeat(low, high - low + 1)], at[following[at] > np.repeat(high, high - low + 1)]
        low, high = np.sort(target[left]), np.sort(target[right])
        new = ~parted[high + 1]
        low, high = low[new], high[new]
        if not len(low):
            break
        parted[high + 1] = True
    repeated = np.empty(count, dtype=bool)
    repeated[order] = ~(parted[:-1] & parted[1:])
    return repeated


def _runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of every run of true values, one after another."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))


def _search(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, group, total, group_total, key = [], [], 0, 0, None

        def found(rows: list) -> pa.RecordBatch:
            runs = []
            if rows:
                text = np.frombuffer(b"".join(one[3] + bytes([_END]) for one in rows), np.uint8)
                flags = repeated_suffixes(text, size)
                at = 0
                for one in rows:
                    runs.append(_runs(flags[at : at + len(one[3]) - size + 1] | one[4]))
                    at += len(one[3]) + 1
            return pa.RecordBatch.from_arrays(
                [*(pa.array([one[i] for one in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32()))),
                 pa.array(runs, pa.list_(pa.int32()))], ["key", "content", "bytes", "runs"])

        for batch in batches:
            for one in zip(*(column.to_pylist() for column in batch.columns)):
                if one[0] != key:
                    if total + group_total > TRANSFORMED:
                        yield found(waiting)
                        waiting, total = [], 0
                    waiting, total = waiting + group, total + group_total
                    key, group, group_total = one[0], [], 0
                group.append(one)
                group_total += len(one[3]) + 1
        if total + group_total > TRANSFORMED:
            yield found(waiting)
            waiting = []
        yield found(waiting + group)
    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the wanted fragments of each document."""
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        data = data.tobytes()
        wanted = [(start + one["at"], one) for start, many in zip(offsets.tolist(), batch.column(1).to_pylist()) for one in many]
        for low in range(0, len(wanted), 2000):
            part = wanted[low : low + 2000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([one["key"] for _, one in part], pa.int64()), pa.array([one["content"] for _, one in part], pa.int64()),
                 pa.array([one["bytes"] for _, one in part], pa.int32()), pa.array([data[at : at + one["bytes"]] for at, one in part], pa.binary()),
                 pa.array([one["copied"] for _, one in part], pa.bool_())], ["key", "content", "bytes", "piece", "copied"])


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, ranges in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        text, merged = text or b"", []
        for start, end in sorted((one["start"], one["end"]) for one in ranges or ()):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        edges = [0, *(edge for one in merged for edge in (one["start"], one["end"])), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append(merged)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                                      ["kept", "spans"])


def _classes(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fragments that may hold a repeated string, and their classes; a class that is ``alone`` repeats as a whole."""
    # A fragment that holds its anchor twice may repeat within itself.
    shared_keys = (fragments.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bool_or("twice").alias("twice"))
                   .filter("n > 1 or twice").select("key"))
    shared = staged(fragments.join(shared_keys, "key", "left_semi"), "shared-fragments")
    classes = staged(shared.groupBy("key", "content", "bytes").agg(F.min(F.struct("doc_id", "text_hash", "at")).alias("example"),
                                                                 (F.count(F.lit(1)) > 1).alias("copied")), "fragment-classes")
    alone = classes.groupBy("key").agg(((F.count(F.lit(1)) == 1) & F.bool_and("copied")).alias("alone"))
    return shared, staged(classes.join(alone, "key"), "fragment-classes")


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SIZE) -> DataFrame:
    """Every text without the bytes that any repeated ``size``-byte string covers.

    Returns ``doc_id, n_bytes, kept, spans``: the length in bytes, the remaining bytes (a cut may split a character) and
    the removed byte ranges.  A string is repeated when it also starts elsewhere, in the same text or another; all
    occurrences go.  Null and short texts are kept as they are; repeated rows are copies of each other.  Other columns are
    ignored.
    """
    docs = docs.select(quoted(id_column).cast("long").alias("doc_id"), F.coalesce(quoted(text_column).cast("string"), F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id long, text_hash long, at int, bytes int, key long, content long, twice boolean"
    same = ["key", "content", "bytes"]
    shared, classes = _classes(staged(docs.mapInArrow(_fragments(size), schema), "fragments"))
    settled = []
    for finer in (*FINER, 0):
        large = classes.filter("not alone").groupBy("key").agg(F.sum(F.col("bytes") + 1).alias("total")).filter(F.col("total") >= MOST_TRANSFORMED).select("key")
        if large.isEmpty():
            break
        large = staged(large, "large-keys")
        settled.append((shared.join(large, "key", "left_anti"), classes.join(large, "key", "left_anti")))
        listed = (shared.join(large, "key", "left_semi").groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
                  .agg(F.collect_set(F.struct("at", "bytes", "key")).alias("listed")))
        texts = docs.join(listed, docs["doc_id"].eqNullSafe(listed["id"]) & (docs["text_hash"] == listed["hash"]))
        parts = texts.select("doc_id", "text_hash", "text", "listed").mapInArrow(_fragments(size, finer), schema)
        shared, classes = _classes(staged(parts, "fragments"))
    for more_shared, more_classes in settled:
        shared, classes = shared.unionByName(more_shared), classes.unionByName(more_classes)

    wanted = (classes.filter("not alone").groupBy(F.col("example.doc_id").alias("id"), F.col("example.text_hash").alias("hash"))
              .agg(F.collect_list(F.struct(*same, "copied", F.col("example.at").alias("at"))).alias("wanted")))
    one_each = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["id"]) & (docs["text_hash"] == wanted["hash"]))
    pieces = one_each.select("text", "wanted").mapInArrow(_cut_out, "key long, content long, bytes int, piece binary, copied boolean")
    searched = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_search(size), "key long, content long, bytes int, runs array<int>")
    whole = classes.filter("alone").select(*same, F.array(F.lit(0), F.col("bytes") - size + 1).alias("runs"))
    repeated = staged(searched.filter(F.size("runs") > 0).dropDuplicates(same).unionByName(whole), "repeated-fragments")

    pairs = F.transform(F.sequence(F.lit(0), F.size("runs") - 2, F.lit(2)), lambda i: F.struct(
        (F.col("at") + F.get("runs", i)).alias("start"), (F.col("at") + F.get("runs", i + 1) + size - 1).alias("end")))
    spans = (shared.join(repeated, same).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), pairs.alias("spans"))
             .groupBy("id", "hash").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    cut = docs.join(spans, docs["doc_id"].eqNullSafe(spans["id"]) & (docs["text_hash"] == spans["hash"]), "left")
    without = F.arrow_udf(_without, "kept binary, spans array<struct<start: int, end: int>>")
    return (cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), without("text", "spans").alias("found"))
            .select("doc_id", "n_bytes", "found.kept", "found.spans"))


def document_passages(spark, data_dir: str) -> DataFrame:
    """Every document without its repeated passages: bytes before, bytes and spans removed, and a digest of the rest."""
    cut = without_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
