"""The corpus cleaning pipeline: five stages from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and read again as the next
stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.benchmark_leaks import drop_leaks
from sessionlens.llm.byte_pairs import round_trip, vocabulary_file
from sessionlens.llm.exact_copies import drop_copies
from sessionlens.llm.frames import free_name, quoted, staged, table
from sessionlens.llm.labelled import training_texts
from sessionlens.llm.near_copies import drop_near_copies
from sessionlens.llm.quality import ACCEPTED, TRAINING_ROWS, fit_quality, quality


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose quality score is below the accepted one; the model learns from the labelled documents."""
    model = fit_quality(training_texts(docs, table(spark, data_dir, "labels"), "quality", TRAINING_ROWS))
    return docs.filter(quality(F.col("text"), model) >= ACCEPTED)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles agree to 0.8 or more."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return drop_leaks(docs, table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds token ids, and whether they decode to the same text."""
    coded = free_name(docs.columns, "coded")
    encoded = docs.withColumn(coded, round_trip(F.col("text"), vocabulary_file()))
    part = lambda name: quoted(coded)[name]
    return encoded.withColumns({"token_ids": part("ids"), "n_tokens": F.size(part("ids")),
                                "round_trip": part("text") == F.coalesce("text", F.lit(""))}).drop(coded)


STAGES = [("quality", keep_good_texts), ("exact copies", keep_one_copy), ("near copies", keep_one_near_copy),
          ("benchmark leaks", drop_benchmark_leaks), ("token ids", encode_texts)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
