"""Token counts that follow edits.

A text is cut into leaves at forced token boundaries, and a segment tree holds the leaves' token counts and their sums.
After an edit only the leaves it touches are encoded again, with a neighbour where the edit undid the boundary between
them; the sums above them are updated.  The root is the text's token count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.byte_pairs import PairEncoder, encoder, vocabulary_file
from sessionlens.llm.frames import table
from sessionlens.llm.textbytes import chunks

LEAF_PIECES = 64
TREE = "ends array<int>, sums array<int>"
EDITS = "array<struct<start: int, end: int, text: string>>"
CONTACTS = re.compile(rb"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}")


def _summed(counts: np.ndarray) -> np.ndarray:
    """A tree as one array: the children of node ``i`` are ``2i`` and ``2i + 1``, the root is node 1."""
    width = 1 << max(0, len(counts) - 1).bit_length()
    tree = np.zeros(2 * width, np.int32)
    tree[width : width + len(counts)] = counts
    while width > 1:
        width //= 2
        tree[width : 2 * width] = tree[2 * width : 4 * width : 2] + tree[2 * width + 1 : 4 * width : 2]
    return tree


def build(pairs: PairEncoder, texts: pa.Array) -> pa.Array:
    ends, sums = [], []
    for _, _, data, offsets in chunks(texts):
        starts, _, size = pairs.pieces(data, offsets)
        total, bounds = np.append(0, np.cumsum(size)), np.searchsorted(starts, offsets)
        for row in range(len(offsets) - 1):
            leaf = np.append(np.arange(bounds[row], bounds[row + 1], LEAF_PIECES), bounds[row + 1])
            ends.append(np.append(starts, len(data))[leaf[1:]] - offsets[row])
            sums.append(_summed(np.diff(total[leaf])))
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array(ends, kind), pa.array(sums, kind)], ["ends", "sums"])


def _count(pairs: PairEncoder, text: bytes) -> int:
    data = np.frombuffer(text, np.uint8)
    return int(pairs.pieces(data, np.array([0, len(data)]))[2].sum())


def apply_edits(pairs: PairEncoder, text: bytes, ends: list[int], sums: list[int], edits: list[tuple[int, int, bytes]]) -> tuple[bytes, list[int], list[int], int]:
    """The edited text, its tree, and how many bytes were encoded again.  Edits are byte ranges that do not overlap."""
    ends, sums, encoded = list(ends), list(sums), 0
    for start, end, new in sorted(edits, reverse=True):
        edited = text[:start] + new + text[end:]
        if not ends or pairs.has_special(text) or pairs.has_special(edited):  # special tokens may span boundaries
            text, encoded = edited, encoded + len(edited)
            ends, sums = [len(text)], [0, _count(pairs, text)]
            continue
        first = min(int(np.searchsorted(ends, start, side="right")), len(ends) - 1)
        last = max(first, int(np.searchsorted(ends, end, side="left")))
        grown = len(edited) - len(text)
        low = ends[first - 1] if first else 0
        while first and not pairs.is_boundary(edited, low):
            first -= 1
            low = ends[first - 1] if first else 0
        while last < len(ends) - 1 and not pairs.is_boundary(edited, ends[last] + grown):
            last += 1
        region = edited[low : ends[last] + grown]
        text, encoded = edited, encoded + len(region)
        ends[first:] = [ends[last] + grown] * (last - first + 1) + [one + grown for one in ends[last + 1 :]]
        width = len(sums) // 2
        for leaf in range(first, last + 1):
            node, value = width + leaf, _count(pairs, region) if leaf == first else 0
            change = value - sums[node]
            while node:
                sums[node] += change
                node //= 2
    return text, ends, sums, encoded


def token_tree(text: Column, path: str) -> Column:
    """``struct(ends, sums)`` of a text: where its leaves end, in bytes, and the segment tree; null counts as empty."""
    return F.arrow_udf(lambda texts: build(encoder(path), texts), TREE)(text.cast("string"))


def edited_counts(text: Column, tree: Column, edits: Column, path: str) -> Column:
    """``struct(text, ends, sums, encoded)`` after the edits, an array of ``struct(start, end, text)`` in bytes.

    Null or no edits leave text and tree as they are.
    """
    def run(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        pairs, rows = encoder(path), []
        for one, old, many in zip(texts.cast(pa.binary()).to_pylist(), trees.to_pylist(), changes.to_pylist()):
            found = [(edit["start"], edit["end"], (edit["text"] or "").encode()) for edit in many or ()]
            rows.append(apply_edits(pairs, one or b"", old["ends"], old["sums"], found) if found else (one or b"", old["ends"], old["sums"], 0))
        new, ends, sums, encoded = zip(*rows) if rows else ([], [], [], [])
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array([one.decode("utf-8", "replace") for one in new], pa.string()), pa.array(ends, kind), pa.array(sums, kind), pa.array(encoded, pa.int32())],
                                          ["text", "ends", "sums", "encoded"])

    return F.arrow_udf(run, "text string, ends array<int>, sums array<int>, encoded int")(text.cast("string"), tree, edits)


def contact_edits(text: Column, replacement: str = "<email>") -> Column:
    """Edits that put ``replacement`` in the place of every e-mail address."""
    def run(texts: pa.Array) -> pa.Array:
        found = [[{"start": one.start(), "end": one.end(), "text": replacement} for one in CONTACTS.finditer(text or b"")] if b"@" in (text or b"") else []
                 for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])))

    return F.arrow_udf(run, EDITS)(text.cast("string"))


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Every document's tokens before and after its e-mail addresses are masked, and the bytes encoded again for that."""
    path = vocabulary_file()
    trees = table(spark, data_dir, "documents").select("doc_id", "text", token_tree(F.col("text"), path).alias("tree"), contact_edits(F.col("text")).alias("edits"))
    counted = trees.select("doc_id", F.get("tree.sums", F.lit(1)).cast("long").alias("n_tokens"), F.size("edits").alias("n_edits"),
                           edited_counts(F.col("text"), F.col("tree"), F.col("edits"), path).alias("after"))
    return counted.select("doc_id", "n_tokens", F.get("after.sums", F.lit(1)).cast("long").alias("n_tokens_masked"), "n_edits", F.col("after.encoded").alias("bytes_encoded_again"))
