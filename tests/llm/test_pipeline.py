"""What the corpus pipeline keeps, against plain Python over the same documents."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from sessionlens.llm.byte_pairs import vocabulary_file


def test_kept_documents_are_distinct_and_encoded_whole(spark, sf_tiny):
    documents = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    items = [row.text for row in spark.read.parquet(f"{sf_tiny}/benchmark.parquet").collect() if row.text and len(row.text.split()) >= 5]
    kept = corpus_pipeline.run(spark, sf_tiny).collect()
    assert 0 < len(kept) < len(documents)
    texts = [row.text or "" for row in kept]
    assert len(set(texts)) == len(texts) and all(documents[row.doc_id] == text for row, text in zip(kept, texts))
    assert not [item for item in items if any(item in text for text in texts)]
    tokenizer = Tokenizer.from_file(vocabulary_file())
    assert all(row.round_trip and list(row.token_ids) == tokenizer.encode(text, add_special_tokens=False).ids for row, text in zip(kept, texts))
