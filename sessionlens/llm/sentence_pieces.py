"""SentencePiece encoding and decoding for merge-type vocabularies.

A text starts as single characters.  An agenda holds every pair of neighbours that together form a vocabulary piece,
the best score first and the leftmost of equals; merging one pair puts its new neighbours on the agenda.  No piece has a
space mark behind another character, or an ASCII letter beside another ASCII character, so a text may be cut there: every
distinct fragment is merged once and remembered.  The new fragments of each Arrow batch are checked against the
sentencepiece library, so ids that differ from the library's are an error and never a result.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.byte_pairs import ragged
from sessionlens.llm.frames import table
from sessionlens.llm.textbytes import chunks

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Spaces and then a longest run in which no ASCII letter stands beside another ASCII character.
_RUN = rb"(?:[A-Za-z]+|[^A-Za-z\x80-\xff ]+)"
FRAGMENT = re.compile(rb" *(?:%b|(?=[\x80-\xff]))(?:[\x80-\xff]+%b?)*| +" % (_RUN, _RUN))
KEPT_FRAGMENTS, KEPT_BYTES = 1 << 20, 64


class Fragments(dict):
    """Token ids of fragments; what is missing is merged when it is asked for, and short fragments are remembered."""

    def __init__(self, merge):
        self._merge = merge
        self.new: dict[bytes, tuple[int, ...]] = {}  # not checked yet

    def __missing__(self, fragment: bytes) -> tuple[int, ...]:
        ids = self.new[fragment] = self._merge(fragment.decode().replace(" ", SPACE))
        if len(fragment) <= KEPT_BYTES:
            if len(self) >= KEPT_FRAGMENTS:
                self.clear()
            self[fragment] = ids
        return ids


class PieceCoder:
    """Encodes and decodes with one model file, each text closed by the end id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_file=path)
        ids = range(self._library.get_piece_size())
        pieces = [self._library.id_to_piece(i) for i in ids]
        self._bytes = {int(pieces[i][3:5], 16): i for i in ids if self._library.is_byte(i)}
        special = {i for i in ids if self._library.is_control(i) or self._library.is_unknown(i)}
        plain = [i for i in ids if i not in special and not self._library.is_byte(i)]
        self._known = {pieces[i]: (-self._library.get_score(i), i) for i in plain}
        uncut = all(len(FRAGMENT.findall(piece.replace(SPACE, " ").encode())) == 1 for piece in self._known)
        if len(self._bytes) != 256 or not uncut or any(self._library.is_unused(i) for i in ids) or self._library.Normalize("ﬁ  a ") != "▁ﬁ▁▁a▁":
            raise ValueError(f"{path} is not a plain merge-type vocabulary with byte pieces")
        self._end = self._library.eos_id()
        self._fragments = Fragments(self.merge)
        text = {i: pieces[i].replace(SPACE, " ").encode() for i in plain} | {i: bytes([byte]) for byte, i in self._bytes.items()}
        listed = [text.get(i, b"") for i in ids]
        self._text = np.frombuffer(b"".join(listed), np.uint8)
        self._length = np.array([*map(len, listed), 0])
        self._start = np.cumsum(self._length) - self._length

    def merge(self, text: str) -> tuple[int, ...]:
        """Ids of a text in which spaces are marks already, merged by the agenda."""
        symbols, known, agenda = list(text), self._known, []
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        for left, pair in enumerate(map(str.__add__, symbols, symbols[1:])):
            if pair in known:
                agenda.append((known[pair][0], left, left + 1, pair))
        heapq.heapify(agenda)
        symbols.append("")  # ends the row of neighbours
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != piece:
                continue  # one of the two was merged with another neighbour
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if symbols[following]:
                before[following] = left
                if (pair := piece + symbols[following]) in known:
                    heapq.heappush(agenda, (known[pair][0], left, following, pair))
            leading = before[left]
            if leading >= 0 and (pair := symbols[leading] + piece) in known:
                heapq.heappush(agenda, (known[pair][0], leading, left, pair))
        ids = []
        for symbol in filter(None, symbols):
            found = known.get(symbol)
            ids.extend([found[1]] if found else (self._bytes[byte] for byte in symbol.encode()))
        return tuple(ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text and the end id; a null is the empty text."""
        kind = pa.list_(pa.int32())
        parts = [pa.array([], kind)]
        ids_of = self._fragments.__getitem__
        for _, _, data, offsets in chunks(texts):
            whole, rows = data.tobytes(), []
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = whole[low:high].replace(SPACE.encode(), b" ")
                fragments = FRAGMENT.findall(b" " + text) if text else ()
                rows.append(np.fromiter(chain(chain.from_iterable(map(ids_of, fragments)), (self._end,)), np.int32))
            self._check()
            bounds = np.append(0, np.cumsum([len(row) for row in rows]))
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(rows))))
        return pa.concat_arrays(parts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every id list without the space that encoding puts first; ids without text give nothing."""
        texts = []
        for one in range(0, len(ids), 256):
            part = ids.slice(one, 256)
            token = np.asarray(part.flatten().fill_null(-1), dtype=np.int64)
            token = np.where((token >= 0) & (token < len(self._length)), token, len(self._length) - 1)
            rows = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(part), 0), dtype=np.int64)
            size = self._length[token]
            whole = self._text[ragged(np.append(self._start, 0)[token], size)].tobytes()
            bounds = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(rows))].tolist()
            texts.extend(whole[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:]))
        return pa.array(texts, pa.string())

    def _check(self) -> None:
        """Compares the fragments merged since the last check with the library, which puts a space before every text.

        A line feed is never merged with anything, so one in front of a fragment keeps the two apart.
        """
        found, self._fragments.new = self._fragments.new, {}
        texts = ["\n" + fragment.decode() for fragment in found]
        for text, ids, expected in zip(texts, found.values(), self._library.encode(texts, num_threads=1)):
            if list(ids) != expected[2:]:
                raise ValueError(f"{text[1:]!r} has the ids {expected[2:]} in the sentencepiece library, not {ids}")


@lru_cache(maxsize=2)
def coder(path: str) -> PieceCoder:
    """One coder for each model file and process, with the fragments it has met."""
    return PieceCoder(path)


def model_file(folder: str | None = None) -> str:
    """The model's path in ``folder``, by default that which the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def piece_round_trip(text: Column, path: str) -> Column:
    """A struct of a text's token ids, ``ids``, and of what they decode to, ``text``.

    Null is encoded as the empty text, which has only the end id.  The model file at ``path`` must be on every machine.
    """
    @F.arrow_udf("ids array<int>, text string")
    def coded(texts: pa.Array) -> pa.Array:
        ids = coder(path).encode(texts)
        return pa.StructArray.from_arrays([ids, coder(path).decode(ids)], ["ids", "text"])

    return coded(text.cast("string"))


def document_pieces(spark, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: number of ids, and digests of the ids and of the decoded text."""
    coded = table(spark, data_dir, "documents").select("doc_id", piece_round_trip(F.col("text"), model_file()).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))
