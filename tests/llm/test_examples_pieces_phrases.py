"""Fill-in-the-middle examples, sentence pieces and collocations against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessionlens.llm import collocations, fill_middle, sentence_pieces

ODD_TEXTS = [None, "", " ", "a", "é", "héllo wörld 漢字 👩‍👩‍👧", "holds <S> itself", "<", "<<P", "a<P", "S>b<S", "x" * 30000, "漢" * 5001, "\t\n ▁ ▁▁x  y ", "a\x00b",
             "the end. The end, the  end\tof the end", "é �", "word " * 3000]
ROWS = [(i * 7 - 14, text) for i, text in enumerate(ODD_TEXTS * 3)] + [(None, "no id"), (7, "twice"), (7, "twice")]


def frame(spark, rows, columns="doc_id long, text string, arranged string, n int"):
    return spark.createDataFrame([(i, text, "own", 1) for i, text in rows], columns)


def expected_example(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted(h[i] % (n + 1) for i in range(2))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed", [1, 2])
def test_examples_match_slices_and_can_be_restored(spark, seed):
    made = fill_middle.fill_in_middle(frame(spark, ROWS), seed=seed)
    assert made.columns == ["doc_id", "text", "arranged", "n", "arranged_"]
    found = made.select("doc_id", "text", "arranged_.*", fill_middle.restored(F.col("arranged_.output"), F.col("arranged_.form")).alias("again")).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[5])
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found), key=key) == \
        sorted((expected_example(i, text, seed) for i, text in ROWS), key=key)
    assert all(row.again == (row.text or "") for row in found)
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(frame(spark, [])).count() == 0


def test_sentence_pieces_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = sentence_pieces.model_file()
    library = SentencePieceProcessor(model_file=path)
    source = random.Random(5)
    noise = ["".join(source.choices(" ab▁eéß漢\n\t0.,'-<>x👍", k=source.randint(1, 400))) for _ in range(200)]
    docs = frame(spark, ROWS + [(1000 + i, text) for i, text in enumerate(noise)])
    found = docs.select("text", sentence_pieces.piece_round_trip(F.col("text"), path).alias("coded")).collect()
    for text, coded in found:
        ids = library.encode(text or "", add_eos=True)
        assert list(coded.ids) == ids and coded.text == library.decode(ids)
    assert frame(spark, []).select(sentence_pieces.piece_round_trip(F.col("text"), path)).count() == 0


def test_decoding_skips_unknown_ids():
    coder = sentence_pieces.coder(sentence_pieces.model_file())
    ids = coder.encode(pa.array(["some words"])).to_pylist()[0]
    assert coder.decode(pa.array([[*ids, 10**6, -1], None, []], pa.list_(pa.int32()))).to_pylist() == ["some words", "", ""]


def test_ids_that_differ_from_the_library_are_an_error(monkeypatch):
    coder = sentence_pieces.PieceCoder(sentence_pieces.model_file())
    monkeypatch.setattr(coder._fragments, "_merge", lambda text: (5,))
    with pytest.raises(ValueError, match="sentencepiece library"):
        coder.encode(pa.array(["some words"]))


def expected_collocations(rows, least, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang, lower = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            counts.update((lang, tuple(found[i : i + k])) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    result = {}
    for (lang, phrase), a in frequent.items():
        if any(other == lang and len(longer) > len(phrase) and phrase in (longer[:-1], longer[1:]) and 100 * n >= 50 * a
               for (other, longer), n in frequent.items()):
            continue
        cuts = [(1000000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, found in result.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])  # no proposals at all, some, and all
def test_collocations_match_brute_force(spark, share):
    source = random.Random(11)
    vocabulary = ["The", "of", "straße", "new", "york", "city", "Ünter", "a", "b", "c"]
    text = lambda: "".join(source.choice(vocabulary) + source.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(source.randint(0, 60)))
    rows = [(source.choice(["en", "de", None]), text()) for _ in range(120)] + [("en", None), ("de", ""), ("fr", "only once"), ("en", "New York City " * 40)]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "lang string, text string, phrase string")
    found = collocations.collocations(collocations.frequent_phrases(docs, min_count=5, sampled_share=share), top=25)
    assert sorted(map(tuple, found.collect())) == sorted(expected_collocations(rows, 5, 25))


def test_collocation_scores_pass_64_bits(spark):
    most = 3 * 10**12
    counts = spark.createDataFrame([("en", None, 0, 9 * most), ("en", "a", 1, 2 * most), ("en", "b", 1, most), ("en", "a b", 2, most)],
                                   "group string, phrase string, words int, n long")
    assert [tuple(row) for row in collocations.collocations(counts).collect()] == [("en", 1, "a b", most, 2 * most, most, 9 * most, 500000)]
    assert collocations.frequent_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
