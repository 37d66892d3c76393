"""Exact duplicates by two-pass Bloom filtering.

The first pass adds a hash of every text to a Bloom filter and notes in a second filter what was there already.
The second pass tests every row against that second filter.  Rows that cannot have a copy pass straight through;
only the few that may have one are shuffled, by a strong digest of their text, and settled exactly.  The filters
have a fixed size, so they are safe to broadcast: with more rows than they are meant for, more rows are shuffled
and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.frames import free_name, quoted, staged, table

#: The filter consists of blocks; all bits of one text lie in one block (a blocked Bloom filter), 8 MB together.
BLOCKS = 64
BLOCK_BITS = 1 << 20
BITS_PER_TEXT = 3
MERGED_AT_ONCE = 64


def text_digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8; a null counts as the empty text."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def _places(digest: Column) -> tuple[Column, list[Column]]:
    """The block of a text and its bits there, from separate parts of the digest."""
    part = lambda at: F.conv(F.substring(digest, at, 5), 16, 10).cast("int")
    return F.pmod(part(1), F.lit(BLOCKS)), [part(6 + 5 * i) for i in range(BITS_PER_TEXT)]


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, again = (np.zeros(BLOCKS * BLOCK_BITS // 8, np.uint8) for _ in range(2))
    for batch in batches:
        block = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64) * BLOCK_BITS
        for column in batch.columns[1:]:
            bits, count = np.unique(block + column.to_numpy(zero_copy_only=False), return_counts=True)
            at, bit = bits >> 3, np.left_shift(1, bits & 7).astype(np.uint8)
            old = (count > 1) | (seen[at] & bit > 0)
            np.bitwise_or.at(again, at[old], bit[old])
            np.bitwise_or.at(seen, at, bit)
    seen, again = seen.reshape(BLOCKS, -1), again.reshape(BLOCKS, -1)
    used = np.flatnonzero(seen.any(axis=1))
    source = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(used, pa.int32()), "source": pa.array([source] * len(used), pa.int32()),
        "seen": pa.array([seen[i].tobytes() for i in used], pa.binary()),
        "again": pa.array([again[i].tobytes() for i in used], pa.binary())})


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    seen, again = np.zeros(BLOCK_BITS // 8, np.uint8), np.zeros(BLOCK_BITS // 8, np.uint8)
    for new, repeated in zip(rows["seen"], rows["again"]):
        new = np.frombuffer(new, np.uint8)
        again |= np.frombuffer(repeated, np.uint8) | (seen & new)
        seen |= new
    return pd.DataFrame({"block": rows["block"].iloc[:1], "source": rows["source"].iloc[:1] // MERGED_AT_ONCE,
                         "seen": [seen.tobytes()], "again": [again.tobytes()]})


def repeated_filter(digests: DataFrame) -> DataFrame:
    """Blocks ``(block, again)`` of the filter of texts met more than once; ``digests`` has one column."""
    block, bits = _places(digests[digests.columns[0]])
    places = digests.select(block.alias("block"), *(bit.alias(f"bit{i}") for i, bit in enumerate(bits)))
    schema = "block int, source int, seen binary, again binary"
    filters, sources = places.mapInArrow(_fill, schema), places.rdd.getNumPartitions()
    while True:
        group = F.floor(F.col("source") / MERGED_AT_ONCE)
        filters = filters.groupBy("block", group.alias("merged")).applyInPandas(_merge, schema)
        sources = -(-sources // MERGED_AT_ONCE)
        if sources <= 1:
            return filters.select("block", "again")


def with_possible_copies(docs: DataFrame, text_column: str = "text") -> tuple[DataFrame, str, str]:
    """``docs`` with the digest of each text and whether it may have a copy, and the names of both columns.

    Every text with a copy is marked; a few others may be.
    """
    digest = free_name(docs.columns, "text_digest")
    possible = free_name([*docs.columns, digest], "possible_copy")
    key, again = (free_name([*docs.columns, digest, possible], name) for name in ("filter_block", "filter_bits"))
    found = staged(repeated_filter(docs.select(text_digest(quoted(text_column)).alias("digest"))), "repeated-texts")
    block, bits = _places(quoted(digest))
    byte = lambda bit: F.conv(F.hex(F.substring(quoted(again), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = [F.getbit(byte(bit), bit.bitwiseAND(7)) == 1 for bit in bits]
    marked = (docs.withColumn(digest, text_digest(quoted(text_column))).withColumn(key, block)
              .join(F.broadcast(found.select(F.col("block").alias(key), F.col("again").alias(again))), key, "left")
              .withColumn(possible, F.coalesce(reduce(and_, is_set), F.lit(False))))
    return marked.select(*(quoted(name) for name in [*docs.columns, digest, possible])), digest, possible


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal when identical; null counts as
    empty.  The largest id of a group stays; a null id loses to any other.  Repeated rows with that id are all
    marked kept.  An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(quoted(id_column).alias("doc_id"), quoted(text_column).alias("text"))
    marked, digest, possible = with_possible_copies(docs)
    marked = marked.select("doc_id", F.col(digest).alias("text_sha256"), possible)
    repeated, single = marked.filter(possible), marked.filter(~F.col(possible))
    # Written first, so that the join has its own exchanges and Spark can split the rows of a very large group.
    groups = staged(repeated.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                    "copy-groups")
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    single = single.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return single.select(*columns).unionByName(repeated.join(groups, "text_sha256").select(*columns))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each text, that with the largest id, and the same columns.

    Of repeated rows with that id one stays.  Rows that cannot have a copy are not shuffled; copies within a task
    are dropped before the others are.
    """
    marked, digest, possible = with_possible_copies(docs, text_column)
    row = free_name(marked.columns, "row")
    columns = [quoted(name) for name in docs.columns]
    order = F.struct(quoted(id_column).isNotNull(), quoted(id_column))
    best = (marked.filter(quoted(possible)).groupBy(quoted(digest))
            .agg(F.max_by(F.struct(*columns), order).alias(row)).select(f"`{row}`.*"))
    return marked.filter(~quoted(possible)).select(*columns).unionByName(best)


def document_copies(spark, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return copy_groups(table(spark, data_dir, "documents"))
