"""Toxic passages by maximum-scoring segment search.

Every word has a score: its log-odds between toxic and clean texts, shrunk by a Dirichlet prior that follows the word's
overall frequency.  Rare words take the score of their stem.  A linear scan finds all maximal segments, the passages whose summed score no extension or cut can
raise.  Long texts reach high sums by chance; extreme-value statistics give the chance that a
clean text of that length has such a segment (sums of log-odds decay at rate one), and from it the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.frames import staged, table
from sessionlens.llm.labelled import held_out, training_texts
from sessionlens.llm.textbytes import IS_PUNCTUATION, LOWER, SpanHasher, chunks, words

TRAINING_ROWS = 40_000
#: A word also counts under its first bytes, so that unseen forms of a known stem get that stem's score.
STEM_BYTES = (10, 8, 6)
#: Weight of the prior, as a share of all words.
PRIOR_SHARE = 0.05
#: Log-odds are trusted when their standard deviation is at most this, or when they are many deviations above zero.
DEVIATION, DEVIATIONS = 0.75, 3.0
#: Lower log-odds than this are no evidence.
LEAST_SCORE = 1.5
#: Expected number of chance passages in a clean text, for each word; and the chance at which the score is one half.
CHANCE_PASSAGES = 0.1
HALF_SCORE_CHANCE = 0.01


class ToxicityModel(NamedTuple):
    """Hashes of words and stems in order, their scores (0: no evidence), and the score of all other words."""

    units: np.ndarray
    scores: np.ndarray
    other: float


def _units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the whole words, then of stems from long to short, each with the words that have one."""
    hashed = SpanHasher(LOWER[data])
    yield np.arange(len(starts)), hashed.spans(starts, ends).view(np.int64)
    for size in STEM_BYTES:
        longer = np.flatnonzero(ends - starts > size)
        yield longer, hashed.spans(starts[longer], starts[longer] + size).view(np.int64) ^ size


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False)
        for low, _, data, offsets in chunks(batch.column(0)):
            starts, ends, rows = words(data, offsets, IS_PUNCTUATION)
            label_of = label[low + rows]
            for level, (at, value) in enumerate(_units(data, starts, ends)):
                unit, which = np.unique(value, return_inverse=True)
                toxic = np.bincount(which, weights=label_of[at], minlength=len(unit)).astype(np.int64)
                clean = np.bincount(which, minlength=len(unit)) - toxic
                yield pa.RecordBatch.from_arrays([pa.array(unit), pa.array(np.full(len(unit), level, np.int32)), pa.array(toxic), pa.array(clean)],
                                                 ["unit", "level", "toxic", "clean"])


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Learns scores from ``(text, label)``, a sample of bounded size; copies of a text count once.

    Without toxic or without clean texts there is no evidence, and every text gets the lowest score.
    """
    counts = staged(texts.dropDuplicates(["text"]).mapInArrow(_unit_counts, "unit long, level int, toxic long, clean long")
                    .groupBy("unit", "level").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word-counts")
    toxic, clean = (float(total or 0) for total in counts.filter("level = 0").agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -1.0)
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    weight = PRIOR_SHARE * (toxic + clean)
    odds = lambda count, total: F.log((count + prior) / (total + weight - count - prior))
    scored = counts.select("*", (odds(F.col("toxic"), toxic) - odds(F.col("clean"), clean)).alias("score"),
                           F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("deviation"))
    trusted = (F.col("deviation") <= DEVIATION) | (F.col("score") >= DEVIATIONS * F.col("deviation"))
    found = scored.filter(trusted).toPandas().drop_duplicates("unit").sort_values("unit")
    score = found["score"].to_numpy()
    telling = score >= LEAST_SCORE
    whole = telling & (found["level"].to_numpy() == 0)
    share = lambda name, total: 1 - min(0.5, found[name].to_numpy()[whole].sum() / total)
    return ToxicityModel(found["unit"].to_numpy(np.int64), np.where(telling, score, 0.0),
                         min(-0.01, float(np.log(share("toxic", toxic) / share("clean", clean)))))


def maximal_segments(at: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first word, last word, score)``, in one scan.

    ``at`` and ``scores`` are the places and scores of lexicon words; every word between them scores ``other`` (below
    zero).  Each candidate keeps the running total before and after it; a new one joins earlier ones as long as that
    raises the sum.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist()):
        total += other * (place - last - 1)
        last = place
        before, total = total, total + score
        if score <= 0:
            continue
        first, k = place, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]  # the nearest earlier one with a lower total before it
            if k < 0 or found[k][3] >= total:
                break
            first, _, before, _, earlier = found[k]
            del found[k:]
            k = earlier
        found.append((first, place, before, total, k))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _word_scores(model: ToxicityModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The score of each word by the most specific unit that the model knows; 0 without evidence."""
    score, open_ = np.zeros(len(starts)), np.ones(len(starts), dtype=bool)
    for at, value in _units(data, starts, ends):
        value, at = value[open_[at]], at[open_[at]]
        which = np.minimum(np.searchsorted(model.units, value), len(model.units) - 1)
        known = model.units[which] == value
        score[at[known]] = model.scores[which[known]]
        open_[at[known]] = False
    return score


def _scored(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    chances, passages = np.ones(len(texts)), [[] for _ in range(len(texts))]
    for low, _, data, offsets in chunks(texts):
        starts, ends, rows = words(data, offsets, IS_PUNCTUATION)
        if not len(starts) or not len(model.units):
            continue
        score = _word_scores(model, data, starts, ends)
        telling = np.flatnonzero(score)
        first, bounds = (np.searchsorted(at, np.arange(len(offsets))) for at in (rows, rows[telling]))
        for row in np.unique(rows[telling]).tolist():
            own = telling[bounds[row] : bounds[row + 1]]
            for a, b, total in maximal_segments(own - first[row], score[own], model.other):
                chance = -np.expm1(-CHANCE_PASSAGES * (first[row + 1] - first[row]) * np.exp(-total))
                chances[low + row] = min(chances[low + row], chance)
                if chance <= HALF_SCORE_CHANCE:
                    passages[low + row].append({"start": int(starts[first[row] + a] - offsets[row]),
                                                "end": int(ends[first[row] + b] - offsets[row]), "score": total})
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return pa.StructArray.from_arrays([pa.array(HALF_SCORE_CHANCE / (HALF_SCORE_CHANCE + chances)), pa.array(passages, spans)], ["score", "passages"])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``struct(score, passages)`` of a text: a score from 0 to 1, and the byte spans of passages that stand out.

    Null and empty texts get the lowest score and no passages.
    """
    @F.arrow_udf("score double, passages array<struct<start: int, end: int, score: double>>")
    def scored(texts: pa.Array) -> pa.Array:
        return _scored(model, texts)

    return scored(text.cast("string"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(training_texts(docs, table(spark, data_dir, "labels"), "toxic", TRAINING_ROWS))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")
