"""Text operators against brute force, exact round trips and odd rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessionlens.llm import (benchmark_leaks, byte_pairs, exact_copies, near_copies, quality, repeated_passages, token_trees, toxicity, url_filter,
                             web_archive)

DOCS = "doc_id long, text string, kept string, dropped int"  # the last two clash with names that operators use


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "x", None) for i, text in rows], DOCS)


def prose(seed: int, count: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdeé", k=source.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def odd_rows():
    base = prose(1, 300)
    near = base.split()
    near[5] = "changed"
    return [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, "one"), (6, "one"), (None, prose(2, 40)), (8, "ab " * 900),
            (9, prose(3, 50) + base[100:1100]), (10, "x" * 5000), (11, " \n\t")]


def test_exact_copies(spark, odd_rows):
    docs = frame(spark, odd_rows)
    found = exact_copies.copy_groups(docs).collect()
    texts = [text or "" for _, text in odd_rows]
    assert len(found) == len(odd_rows)
    for row in found:
        same = [(i, text) for i, text in odd_rows if hashlib.sha256((text or "").encode()).hexdigest() == row.text_sha256]
        assert row.group_size == len(same)
        assert row.keep_id == max((i for i, _ in same if i is not None), default=None)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.text or "" for row in kept.collect()) == sorted(set(texts))
    assert exact_copies.copy_groups(docs.limit(0)).count() == 0


def test_near_copies_match_brute_force(spark, odd_rows):
    rows = [(i, text) for i, text in odd_rows if i is not None]
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def shingles(text):
        found = word.findall((text or "").lower())
        return {tuple(found[i : i + 2]) for i in range(len(found) - 1)} if len(found) > 1 else {tuple(found)} if found else set()

    sets = [(i, shingles(text)) for i, text in rows]
    label = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_copies.near_copy_groups(frame(spark, odd_rows), shingle_words=2).filter("doc_id is not null").collect()
    assert {row.doc_id: row.component_id for row in found} == label
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(one) for i, one in sets}
    assert near_copies.drop_near_copies(frame(spark, [])).count() == 0


def test_link_sets_joins_chains():
    base = np.arange(100, dtype=np.uint64)
    sets = [base + np.uint64(8 * i) for i in range(6)]  # each like its neighbours only
    assert near_copies.link_sets(np.array([9, 4, 7, 5, 6, 8]), sets, 80).tolist() == [4] * 6
    assert near_copies.link_sets(np.array([2, 1]), [base, base + np.uint64(50)], 80).tolist() == [2, 1]


def test_repeated_passages_match_brute_force(spark, odd_rows):
    size = 100
    rows = [(i, (text or "").encode()) for i, text in odd_rows]
    count: dict[bytes, int] = {}
    for _, text in rows:
        for at in range(len(text) - size + 1):
            count[text[at : at + size]] = count.get(text[at : at + size], 0) + 1
    expected = []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - size + 1):
            if count[text[at : at + size]] > 1:
                gone[at : at + size] = True
        expected.append((str(i), len(text), bytes(np.frombuffer(text, np.uint8)[~gone])))
    found = repeated_passages.without_repeated_passages(frame(spark, odd_rows), size=size).collect()
    assert sorted((str(row.doc_id), row.n_bytes, bytes(row.kept)) for row in found) == sorted(expected)


@pytest.mark.parametrize("finer", [(), (1, 4, 16)])
def test_common_line_with_much_text_around_it(spark, monkeypatch, finer):
    size, most, search = 100, 4000, repeated_passages._search
    line = prose(70, 40)[:80]
    rows = [(i, prose(1000 + i, 30) + line + prose(2000 + i % 55, 30)) for i in range(60)] + [(70, "x" * 5000), (70, "x" * 5000), (None, "ab" * 3000)]

    def bounded(size):
        run = search(size)

        def watched(batches):
            held = Counter()
            for batch in batches:
                for key, piece in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                    held[key] += len(piece) + 1
                    assert held[key] < most, "too much text under one key"
                yield batch

        return lambda batches: run(watched(batches))

    monkeypatch.setattr(repeated_passages, "FINER", finer, raising=False)
    monkeypatch.setattr(repeated_passages, "MOST_TRANSFORMED", most)
    monkeypatch.setattr(repeated_passages, "_search", bounded)
    seen = Counter(text.encode()[at : at + size] for _, text in rows for at in range(len(text.encode()) - size + 1))
    expected = []
    for i, text in rows:
        data = text.encode()
        gone = {at + k for at in range(len(data) - size + 1) if seen[data[at : at + size]] > 1 for k in range(size)}
        expected.append((str(i), bytes(byte for at, byte in enumerate(data) if at not in gone)))
    found = repeated_passages.without_repeated_passages(frame(spark, rows), size=size).collect()
    assert sorted((str(row.doc_id), bytes(row.kept)) for row in found) == sorted(expected)


@pytest.mark.parametrize("size", [5, 8, 13, 40])
def test_interval_expansion_equals_window_counts(size):
    source = random.Random(size)
    for _ in range(50):
        text = bytes(source.choices(b"ab\xff", weights=[5, 5, 1], k=source.randint(size, 200)))
        ring = text + text
        windows = [ring[i : i + size] for i in range(len(text))]
        found = repeated_passages.repeated_suffixes(np.frombuffer(text, np.uint8), size)
        assert found.tolist() == [windows.count(one) > 1 for one in windows]


def test_byte_pairs_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    source = random.Random(5)
    parts = ["a", "Zb", "9", " ", "  ", "\n\n", "'s", "''", "é", "中", "\u00a0", "\u2003", "\x85", ".", "€", "<|endoftext|>", "<|", "🙂"]
    texts = ["".join(source.choices(parts, k=source.randint(0, 40))) for _ in range(2000)] + [None, ""]
    path = byte_pairs.vocabulary_file()
    library = Tokenizer.from_file(path)
    docs = frame(spark, list(enumerate(texts)))
    coded = byte_pairs.with_token_ids(docs, path).withColumn("decoded", byte_pairs.decode(F.col("token_ids"), path))
    coded = coded.withColumn("both", byte_pairs.round_trip(F.col("text"), path))
    for row in coded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert (row.both.ids, row.both.text) == (row.token_ids, row.decoded)


def test_token_trees_follow_edits():
    pairs = byte_pairs.PairEncoder(byte_pairs.vocabulary_file())
    source = random.Random(6)

    for seed in range(60):
        text = prose(seed, 400).encode("ascii", "ignore")
        tree = token_trees.build(pairs, pa.array([text.decode()])).to_pylist()[0]
        at = sorted(source.sample(range(len(text)), 4))
        edits = [(at[0], at[1], source.choice([b"", b" ", b"'s", b"new words"])), (at[2], at[3], b"\n\nx")]
        edited, ends, sums, _ = token_trees.apply_edits(pairs, text, tree["ends"], tree["sums"], edits)
        assert edited == text[: at[0]] + edits[0][2] + text[at[1] : at[2]] + edits[1][2] + text[at[3] :]
        assert sums[1] == len(pairs.encode(pa.array([edited.decode()])).to_pylist()[0])
        assert ends[-1] == len(edited)


def test_benchmark_leaks_with_edits(spark):
    items = spark.createDataFrame([(i, prose(100 + i, 30)) for i in range(20)] + [(50, None), (51, "too short")], "item_id long, text string")
    texts = []
    for i in range(20):
        leaked = prose(100 + i, 30).split()
        leaked[7] = "edited"
        texts.append((i, prose(i, 60) + ",\n" + " ".join(leaked).upper() + ". " + prose(i + 40, 20)))
    clean = [(100 + i, prose(500 + i, 100)) for i in range(20)] + [(200, None), (201, "")]
    found = benchmark_leaks.find_leaks(frame(spark, texts + clean), items).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(i, i) for i in range(20)}
    assert {row.doc_id for row in benchmark_leaks.drop_leaks(frame(spark, texts + clean), items).collect()} == {i for i, _ in clean}


def test_benchmark_leaks_with_many_edits(spark):
    items = {i: prose(700 + i, 45).replace("é", "f") for i in range(100)}
    texts = []
    for i, item in items.items():
        source, edited = random.Random(i), list(item)
        for at in source.sample(range(len(item)), len(item) * 19 // 100):
            edited[at] = source.choice(["", "x", edited[at] + "y"])
        texts.append((i, prose(i, 60) + " " + "".join(edited) + " " + prose(i + 40, 20)))
    found = benchmark_leaks.find_leaks(frame(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert len({row.doc_id for row in found.collect() if row.doc_id == row.item_id}) >= 99


def test_benchmark_leaks_are_found_in_parts(monkeypatch):
    items = pd.DataFrame({"item_id": range(20), "text": [prose(100 + i, 30) for i in range(20)]})
    texts = pa.array([" ".join(prose(100 + i, 30) for i in range(20)), prose(900, 50), prose(103, 30)])
    whole = set(benchmark_leaks.Benchmark(items).matches(texts))
    monkeypatch.setattr(benchmark_leaks, "HITS_AT_ONCE", 10)
    assert set(benchmark_leaks.Benchmark(items).matches(texts)) == whole
    assert {(row, item) for row, item, *_ in whole} == {(0, i) for i in range(20)} | {(2, 3)}


def test_maximal_segments():
    found = toxicity.maximal_segments(np.array([0, 2, 9]), np.array([3.0, 2.5, 4.0]), -1.0)
    assert found == [(0, 2, 4.5), (9, 9, 4.0)]


@pytest.mark.parametrize("query, label, least", [(toxicity.document_toxicity, "toxic", 0.95), (quality.document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, query, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    scored = query(spark, folder).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("int"))).first()[0] >= least


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "http://a/", long), (2, None, long), (3, "http://c/", None), (4, "http://d/", ""), (5, "http://e/", "short"), (6, "http://f/", "short")],
                                  "page_id long, url string, html string")
    web_archive.write_archive(pages, f"file://{tmp_path}/archive")
    archive = web_archive.read_archive(spark, f"file://{tmp_path}/archive")
    found = {row.page_id: row for row in archive.collect()}
    assert {i: (bytes(row.payload).decode(), row.record_type, row.refers_to) for i, row in found.items()} == {
        1: (long, "revisit", 2), 2: (long, "response", None), 3: ("", "response", None), 4: ("", "response", None), 5: ("short", "response", None), 6: ("short", "response", None)}
    for row in web_archive.original_records(archive).collect():
        header, _, block = bytes(row.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4


def test_url_rules(spark):
    urls = ["http://a.net/x", "https://Sub.Example.NET/en/1", "http://example.com/de/", "http://b.org/fr/?q", "no scheme", None, "http://c.net", "x://notnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.judged_urls(pages).collect()}
    assert found[0] == ("a.net", "/x", "net/", "block")
    assert found[1] == ("sub.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2][2:] == ("example.com/de/", "block") and found[3][2:] == ("org/fr/", "allow")
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][:3] == ("c.net", "", None) and found[7][2] is None
    assert url_filter.judged_urls(pages.limit(0)).count() == 0
