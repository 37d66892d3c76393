"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn, one feature at a time, on what the model still gets wrong.  As each tree splits one
feature only, all its trees add up to a table with one value for each bin of that feature; pairs of features get such
tables too.  A document's score is the sum of the values that its bins have in these tables, so every part of it can be
read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.frames import table
from sessionlens.llm.labelled import held_out, training_texts
from sessionlens.llm.textbytes import IS_PUNCTUATION, IS_SPACE, LOWER, SpanHasher, chunks, words

TRAINING_ROWS = 40_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 60, 20, 6
RATE = 0.3
#: Added to the second derivatives, so that nearly empty bins stay near zero.
PENALTY = 5.0
#: Texts of this label or above are good; scores below it mark a text as poor.
ACCEPTED = 0.3

FEATURES = ("bytes", "words", "word_length", "upper_case", "digits", "punctuation", "symbols", "beyond_ascii", "words_per_line",
            "distinct_words", "top_word", "repeated_next", "distinct_lines", "bare_symbols", "marked_words", "long_words")
_IS = {"upper_case": range(65, 91), "digits": range(48, 58), "symbols": b"#$%&*|@^~<>{}[]\\=+_", "beyond_ascii": range(128, 256)}
_IS = {name: np.isin(np.arange(256), [*members]) for name, members in _IS.items()} | {"punctuation": IS_PUNCTUATION & ~IS_SPACE}


def _shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a chunk; all are zero for an empty text."""
    rows = len(offsets) - 1
    found = dict.fromkeys(FEATURES, np.zeros(rows))
    size = np.diff(offsets)
    per = lambda total, count: total / np.maximum(count, 1)
    within = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    starts, ends, row = words(data, offsets)
    count = np.bincount(row, minlength=rows)
    tally = lambda flags: np.bincount(row[flags], minlength=rows)
    for name, members in _IS.items():
        found[name] = per(within(members[data]), size)
    lines = within(data == 10) + 1
    length = ends - starts
    found |= {"bytes": np.log1p(size), "words": np.log1p(count), "word_length": per(np.bincount(row, weights=length, minlength=rows), count),
              "words_per_line": np.log1p(count / lines), "long_words": per(tally(length > 20), count)}
    if len(starts):
        odd = _IS["punctuation"][data]
        found["bare_symbols"] = per(tally(odd[starts] & odd[ends - 1]), count)
        found["marked_words"] = per(tally((length > 2) & odd[ends - 1] & odd[ends - 2]), count)
        value = SpanHasher(LOWER[data]).spans(starts, ends)
        same = np.append(False, (value[1:] == value[:-1]) & (row[1:] == row[:-1]))
        found["repeated_next"] = per(tally(same), count)
        order = np.lexsort((value, row))
        new = np.append(True, (value[order][1:] != value[order][:-1]) | (row[order][1:] != row[order][:-1]))
        kind = np.flatnonzero(new)
        most = np.zeros(rows)
        np.maximum.at(most, row[order][kind], np.diff(np.append(kind, len(order))))
        found["distinct_words"] = per(np.bincount(row[order][kind], minlength=rows), count)
        found["top_word"] = per(most, count)
        line_starts, line_ends, line_row = words(data, offsets, np.arange(256) == 10)
        line = np.unique(np.stack([line_row.astype(np.uint64), SpanHasher(data).spans(line_starts, line_ends)]), axis=1)[0].astype(np.int64)
        found["distinct_lines"] = per(np.bincount(line, minlength=rows), np.bincount(line_row, minlength=rows))
    return np.stack([found[name] for name in FEATURES], axis=1)


def text_features(texts: pa.Array) -> np.ndarray:
    parts = [_shares(data, offsets) for _, _, data, offsets in chunks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


class QualityModel(NamedTuple):
    """Bin edges of each feature, its table, and the tables of feature pairs over coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, features[:, i], side="right") for i, edges in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        for (a, b), values in zip(self.pairs, self.pair_tables):
            total += values[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _best_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values, for each bin, of the best tree with up to three leaves over bins in order."""
    quality = lambda s, w: s * s / (w + PENALTY)
    left_slope, left_weight = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(weight))
    sums = lambda a, b: (left_slope[b] - left_slope[a], left_weight[b] - left_weight[a])
    first, second = np.triu_indices(len(slope))
    second = second + 1
    last = np.full_like(first, len(slope))
    gain = sum(quality(*sums(a, b)) for a, b in ((0 * first, first), (first, second), (second, last)))
    best = int(gain.argmax())
    values = np.zeros(len(slope))
    for a, b in ((0, first[best]), (first[best], second[best]), (second[best], len(slope))):
        total, weights = sums(a, b)
        values[a:b] = total / (weights + PENALTY)
    return gain[best] - quality(slope.sum(), weight.sum()), values


def fit_additive(features: np.ndarray, label: np.ndarray) -> QualityModel:
    """Boosts the tables of all features in turn, then those of the pairs that still explain most."""
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in features.T]
    share = (label.sum() + 1) / (len(label) + 2)
    model = QualityModel(float(np.log(share / (1 - share))), edges, np.zeros((len(edges), BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    bins = model.bins(features)
    total = np.full(len(label), model.base)

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, label - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for i in range(len(edges)):
            values = RATE * _best_tree(*slopes(bins[:, i], BINS))[1]
            model.tables[i] += values
            total += values[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS
    cell = lambda a, b: coarse[:, a] * PAIR_BINS + coarse[:, b]

    def gain(a: int, b: int) -> float:
        slope, weight = slopes(cell(a, b), PAIR_BINS**2)
        return (slope**2 / (weight + PENALTY)).sum()

    pairs = sorted(((a, b) for a in range(len(edges)) for b in range(a)), key=lambda pair: -gain(*pair))[:PAIRS]
    tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, (a, b) in enumerate(pairs):
            slope, weight = (part.reshape(PAIR_BINS, PAIR_BINS) for part in slopes(cell(a, b), PAIR_BINS**2))
            # A tree that splits the first feature once, and then the second within each side.
            options = []
            for cut in range(1, PAIR_BINS):
                low, high = _best_tree(slope[:cut].sum(0), weight[:cut].sum(0)), _best_tree(slope[cut:].sum(0), weight[cut:].sum(0))
                base = sum(s.sum() ** 2 / (w.sum() + PENALTY) for s, w in ((slope[:cut], weight[:cut]), (slope[cut:], weight[cut:])))
                options.append((low[0] + high[0] + base, np.concatenate([np.tile(low[1], (cut, 1)), np.tile(high[1], (PAIR_BINS - cut, 1))])))
            values = RATE * max(options, key=lambda option: option[0])[1]
            tables[k] += values
            total += values.ravel()[cell(a, b)]
    return model._replace(pairs=pairs, pair_tables=tables)


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = text_features(batch.column(0))
        yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(column) for column in features.T)], ["label", *FEATURES])


def fit_quality(texts: DataFrame) -> QualityModel:
    """Learns from ``(text, label)``, a sample of bounded size; only its features reach the driver.

    Without rows every text scores one half.
    """
    rows = texts.mapInArrow(_training_features, "label int, " + ", ".join(f"{name} double" for name in FEATURES)).toPandas()
    rows = rows.sort_values(list(rows.columns))  # the order of tasks must not change the model
    features = rows[list(FEATURES)].to_numpy()
    return fit_additive(features if len(rows) else np.zeros((1, len(FEATURES))), rows["label"].to_numpy(float) if len(rows) else np.full(1, 0.5))


def quality(text: Column, model: QualityModel) -> Column:
    """A score from 0 (poor) to 1 (good); null counts as the empty text."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)))

    return scored(text.cast("string"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(training_texts(docs, table(spark, data_dir, "labels"), "quality", TRAINING_ROWS))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
