"""Byte-pair encoding and decoding with forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged, so the text may be cut there: the pieces are
encoded on their own and their ids concatenated.  Most pieces are single words, which recur, so each distinct piece of a
chunk is encoded once and kept for later.  The result equals that of encoding the whole text.

Three rules keep the cuts safe where the tokenizer's own word splitting looks beyond a piece: no cut follows white space,
a cut before an apostrophe needs a letter or digit on its left, and texts that contain a special token are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.frames import quoted, table
from sessionlens.llm.textbytes import IS_SPACE, SpanHasher, chunks

VOCABULARY = "byte_bpe_50k.json"
KEPT_PIECES = 1 << 18

#: Last but one bytes of the white space characters beyond ASCII; a cut after such a byte is not tried.
_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + size`` of every piece, one piece after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class PairEncoder:
    """Encodes and decodes whole Arrow columns with one vocabulary file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self._special = [token["content"].encode() for token in content["added_tokens"]]
        of = _byte_of_character()
        tokens = {i: bytes(of[c] for c in token) for token, i in content["model"]["vocab"].items() if all(c in of for c in token)}
        self._cut = np.ones((256, 256), dtype=bool)
        for token in tokens.values():
            self._cut[list(token[:-1]), list(token[1:])] = False
        self._cut[IS_SPACE, :] = False
        self._cut[0x1C:0x20, :] = False
        self._cut[:, 0x80:0xC0] = False  # inside a character
        self._cut[~_WORD, ord("'")] = False
        tokens |= {token["id"]: token["content"].encode() for token in content["added_tokens"]}
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._bytes = np.frombuffer(b"".join(listed), np.uint8)
        self._length = np.array([*map(len, listed), 0])
        self._start = np.cumsum(self._length) - self._length
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._first, self._size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        found = [one.ids for one in self._tokenizer.encode_batch([piece.decode() for piece in pieces], add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        self._known |= {piece: len(self._size) + i for i, piece in enumerate(pieces)}
        self._first = np.append(self._first, len(self._ids) + np.cumsum(size) - size)
        self._ids = np.append(self._ids, np.fromiter((i for ids in found for i in ids), np.int32, int(size.sum())))
        self._size = np.append(self._size, size)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sorted positions at which pieces start: forced boundaries and the starts of texts that are not empty."""
        start = np.zeros(len(data) + 1, dtype=bool)
        start[1:-1] = self._cut[data[:-1], data[1:]]
        start[2:-1] &= ~((data[1:-1] >= 0x80) & _WIDE_SPACE[data[:-2]])
        whole = data.tobytes()
        for special in self._special:
            at = whole.find(special)
            while at >= 0:
                row = np.searchsorted(offsets, at, side="right") - 1
                start[offsets[row] : offsets[row + 1]] = False
                at = whole.find(special, offsets[row + 1])
        start[offsets] = True
        return np.flatnonzero(start[:-1])

    def has_special(self, text: bytes) -> bool:
        return any(special in text for special in self._special)

    def is_boundary(self, text: bytes, at: int) -> bool:
        """Whether a text without special tokens may be cut at byte ``at``."""
        if at <= 0 or at >= len(text):
            return True
        around = np.frombuffer(text[max(0, at - 2) : at + 1], np.uint8)
        return min(at, 2) in self.cuts(around, np.array([0, len(around)]))

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of each piece, and where its ids are in the list of known ids and how many they are."""
        starts = self.cuts(data, offsets)
        if not len(starts):
            return starts, starts, starts
        ends = np.append(starts[1:], len(data))
        _, first, which = np.unique(SpanHasher(data).spans(starts, ends), return_index=True, return_inverse=True)
        whole = data.tobytes()
        distinct = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if len(self._known) > KEPT_PIECES:
            self._forget()
        if new := [piece for piece in distinct if piece not in self._known]:
            self._learn(new)
        at = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[which]
        return starts, self._first[at], self._size[at]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of every text; a null is encoded as the empty text."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for _, _, data, offsets in chunks(texts):
            starts, first, size = self.pieces(data, offsets)
            bounds = np.append(0, np.cumsum(size))[np.searchsorted(starts, offsets)]
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(self._ids[ragged(first, size)])))
        return pa.concat_arrays(parts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every id list; unknown ids are skipped, broken UTF-8 becomes replacement characters."""
        texts = []
        for one in range(0, len(ids), 256):
            part = ids.slice(one, 256)
            token = np.asarray(part.flatten().fill_null(-1), dtype=np.int64)
            token = np.where((token >= 0) & (token < len(self._length)), token, len(self._length) - 1)
            rows = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(part), 0), dtype=np.int64)
            size = self._length[token]
            whole = self._bytes[ragged(self._start[token], size)].tobytes()
            bounds = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(rows))].tolist()
            texts.extend(whole[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:]))
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def encoder(path: str) -> PairEncoder:
    """One encoder for each vocabulary and process, with the pieces it has met."""
    return PairEncoder(path)


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default that which the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column, as the vocabulary file at ``path`` (present on every machine) gives them."""
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return encoder(path).encode(texts)

    return token_ids(text.cast("string"))


def decode(ids: Column, path: str) -> Column:
    """The text of a column of token ids; null gives the empty text."""
    @F.arrow_udf("string")
    def decoded(tokens: pa.Array) -> pa.Array:
        return encoder(path).decode(tokens)

    return decoded(ids)


def round_trip(text: Column, path: str) -> Column:
    """A struct of the token ids of a text column, ``ids``, and of what they decode to, ``text``.

    One Python worker does both, so a task holds one encoder, and the ids cross to Python once.
    """
    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        ids = encoder(path).encode(texts)
        return pa.StructArray.from_arrays([ids, encoder(path).decode(ids)], ["ids", "text"])

    return both(text.cast("string"))


def with_token_ids(docs: DataFrame, path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text; a column that has that name already is replaced."""
    return docs.withColumn(ids_column, encode(quoted(text_column), path))


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of the ids and of the decoded text."""
    coded = table(spark, data_dir, "documents").select("doc_id", round_trip(F.col("text"), vocabulary_file()).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))
