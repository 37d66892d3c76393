"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix, and the middle is moved to the end.

Cuts are given in characters but made in bytes.  A batch of texts is viewed as 64-bit words; the byte that ends a
character is marked in all eight bytes of a word at once, the marks of each word are counted, and the word that holds the
wanted character is found in the running counts.  The byte inside it follows from the marks of that one word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.frames import free_name, quoted, table
from sessionlens.llm.textbytes import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
ARRANGED = "form string, n long, prefix_chars long, middle_chars long, output string"

_LOW_BITS = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)


class CharacterIndex:
    """Finds the bytes at which characters end in one UTF-8 buffer."""

    def __init__(self, data: np.ndarray):
        # Byte i ends a character unless byte i + 1 continues it (10xxxxxx), so the words start one byte late.
        words = np.zeros(len(data) // 8 + 1, np.uint64)
        words.view(np.uint8)[: max(0, len(data) - 1)] = data[1:]
        continues = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & _LOW_BITS
        self._ends = continues ^ _LOW_BITS
        self._total = np.cumsum(np.bitwise_count(self._ends), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many characters end before each byte position."""
        word, inside = at >> 3, (at & 7).astype(np.uint64) * np.uint64(8)
        part = np.bitwise_count(self._ends[word] & ((np.uint64(1) << inside) - np.uint64(1)))
        return np.where(word > 0, self._total[word - 1], 0) + part

    def end_of(self, count: np.ndarray) -> np.ndarray:
        """The byte position at which the first ``count`` characters end."""
        word = np.searchsorted(self._total, count, side="left")
        left = (count - np.where(word > 0, self._total[word - 1], 0)).astype(np.uint64)
        running = self._ends[word] * _LOW_BITS  # byte i: marks up to byte i
        reached = np.bitwise_count(((running | _HIGH_BITS) - left * _LOW_BITS) & _HIGH_BITS)
        return np.where(count > 0, word * 8 + 9 - reached, 0)


def _arranged(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Cuts every text at the two drawn places, taken modulo its characters plus one, and orders the parts by form."""
    form_names, draws = forms.to_pylist(), [np.asarray(one, np.int64) for one in (first, second)]
    count, prefix, middle, output = [], [], [], []
    for low, high, data, offsets in chunks(texts):
        index = CharacterIndex(data)
        ended = index.before(offsets)
        n = np.diff(ended)
        cuts = np.sort([draw[low:high] % (n + 1) for draw in draws], axis=0)
        start, end = (np.where(cut > 0, index.end_of(ended[:-1] + cut), offsets[:-1]).tolist() for cut in cuts)
        whole = data.tobytes()
        for form, a, b, c, d in zip(form_names[low:high], offsets.tolist(), start, end, offsets[1:].tolist()):
            if form == "plain":
                output.append(whole[a:d])
            elif form == "psm":
                output.append(b"<P>%b<S>%b<M>%b" % (whole[a:b], whole[c:d], whole[b:c]))
            else:
                output.append(b"<S>%b<P>%b<M>%b" % (whole[c:d], whole[a:b], whole[b:c]))
        count.append(n), prefix.append(cuts[0]), middle.append(cuts[1] - cuts[0])
    plain = np.array([form == "plain" for form in form_names], dtype=bool)
    joined = lambda parts: np.concatenate([*parts, np.zeros(0, np.int64)])
    return pa.StructArray.from_arrays(
        [forms, pa.array(joined(count)), pa.array(joined(prefix), mask=plain), pa.array(joined(middle), mask=plain),
         pa.array(output, pa.binary()).cast(pa.string())], ["form", "n", "prefix_chars", "middle_chars", "output"])


def restored(output: Column, form: Column) -> Column:
    """The text that an arranged output was made from."""
    after = lambda column, mark: F.substring(column, F.instr(column, mark) + len(mark), F.length(column))
    between = lambda column, one, two: F.substring(column, F.instr(column, one) + len(one), F.instr(column, two) - F.instr(column, one) - len(one))
    return (F.when(form == "psm", F.concat(between(output, PREFIX, SUFFIX), after(output, MIDDLE), between(output, SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(output, PREFIX, MIDDLE), after(output, MIDDLE), between(output, SUFFIX, PREFIX)))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``docs`` with a struct column ``arranged``: ``form, n, prefix_chars, middle_chars, output``.

    Cuts and form are drawn from a digest of ``seed`` and the row's id, so a row always gives the same example and
    another seed gives another one.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``: the text as it is, for a share of rows, for null and empty texts (output ``''``) and for texts that
    hold a marker.  Rows with equal ids share their draws; a null id counts as the empty id.  A column that is called
    ``arranged`` already stays, and the new one gets underscores added to its name.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(quoted(id_column).cast("string"), F.lit(""))), 256)
    name = free_name(docs.columns, "arranged")
    draws = free_name([*docs.columns, name], "draws")
    text = F.coalesce(quoted(text_column).cast("string"), F.lit(""))
    draw = lambda i: F.conv(F.substring(quoted(draws), 8 * i + 1, 8), 16, 10).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draw(2) % 100 >= 100 - plain_percent), "plain")
            .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    arrange = F.arrow_udf(_arranged, ARRANGED)
    return docs.withColumn(draws, digest).withColumn(name, arrange(text, form, draw(0), draw(1))).drop(draws)


def document_middles(spark, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "arranged.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
