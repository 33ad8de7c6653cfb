"""Predict toxicity categories with a chain of linear models.

The categories are predicted in a fixed order, and each model also sees the
probabilities of the categories before it. In training these come out of fold:
a row's earlier probability is from a model that never saw the row, as it will
be for new texts. The models are logistic regressions over the words a text has
(A-Z in lower case) and the beginnings of those words, which inflected forms
share. Only features with clear evidence count, so long clean texts do not add
up to a toxic one.

Models are fitted on a bounded sample of labelled rows, drawn evenly from all
label combinations and weighted back to their shares. Every whole text gets a
prediction; a null or empty one has no words and gets the base probability.
Rows without a full set of labels are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerscope.llm.texts import NOT_ALPHANUMERIC, split_words, text_slices, word_beginnings

FEATURES = 1 << 20
BEGINNINGS = (4, 5, 6, 7, 8)
LEAST_DEVIATION = 5.0


def _word_features(column: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text, as pairs of (text, feature); ``used`` keeps only some features."""
    words = split_words(column, NOT_ALPHANUMERIC, lower=True)
    pairs = []
    for hashes in (words.hashes, *(word_beginnings(words, size, lower=True) for size in BEGINNINGS)):
        features, text = (hashes % np.uint64(FEATURES)).astype(np.int64), words.text
        if used is not None:
            text, features = text[used[features]], features[used[features]]
        pairs.append(text * FEATURES + features)
    pairs = np.unique(np.concatenate(pairs))
    return pairs // FEATURES, pairs % FEATURES


def _probability(scores: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * scores) + 0.5


@dataclass
class LinearModel:
    """Weights of the words, of the earlier categories, and a base."""

    words: np.ndarray
    earlier: np.ndarray
    base: float

    def predict(self, row: np.ndarray, feature: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _probability(self.base + earlier @ self.earlier + np.bincount(row, self.words[feature], len(earlier)))


def _curvature(row: np.ndarray, feature: np.ndarray, value: np.ndarray, earlier: np.ndarray, share: np.ndarray) -> float:
    """Largest eigenvalue of the weighted feature products, by power iteration, with a margin."""
    words, others, size = np.ones(len(value)), np.ones(earlier.shape[1] + 1), 1.0
    for _ in range(20):
        seen = share * (np.bincount(row, (words * value)[feature], len(share)) + earlier @ others[:-1] + others[-1])
        words, others = np.bincount(feature, seen[row], len(value)) * value, np.append(earlier.T @ seen, seen.sum())
        size = np.sqrt(words @ words + others @ others)
        words, others = words / size, others / size
    return 1.1 * size


def fit_linear(row: np.ndarray, feature: np.ndarray, earlier: np.ndarray, label: np.ndarray, weight: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> LinearModel:
    """Logistic regression by accelerated proximal gradient.

    Only words whose share among the labelled rows is beyond chance are used, and
    the penalty sets those that add nothing to 0.
    """
    share = weight / weight.sum()
    seen, among = np.bincount(feature, minlength=FEATURES), np.bincount(feature, label[row], FEATURES)
    usual = label.mean() if len(label) else 0.0
    clear = np.abs(among - seen * usual) > LEAST_DEVIATION * np.sqrt(seen * usual * (1 - usual))
    row, feature = row[clear[feature]], feature[clear[feature]]
    used, feature = np.unique(feature, return_inverse=True)
    size, extra = len(used), earlier.shape[1]
    spread = np.bincount(feature, share[row], size)
    scale = np.sqrt(np.maximum(spread, 1e-4))  # rare words move as fast as frequent ones
    words, others = np.zeros(size), np.zeros(extra + 1)
    ahead, ahead_others, pace = words, others, 1.0
    rate = 4 / _curvature(row, feature, 1 / scale, earlier, share)
    for _ in range(steps):
        score = np.bincount(row, (ahead / scale)[feature], len(label)) + earlier @ ahead_others[:-1] + ahead_others[-1]
        error = share * (_probability(score) - label)
        slope = np.bincount(feature, error[row], size) / scale
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(0, np.abs(moved) - rate * penalty / scale)
        new_others = ahead_others - rate * np.append(earlier.T @ error, error.sum())
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - words)
        ahead_others = new_others + (pace - 1) / next_pace * (new_others - others)
        words, others, pace = new, new_others, next_pace
    full = np.zeros(FEATURES)
    full[used] = words / scale
    return LinearModel(full, others[:-1], float(others[-1]))


def fit_chain(row: np.ndarray, feature: np.ndarray, labels: np.ndarray, weight: np.ndarray, folds: int = 3) -> list[LinearModel]:
    """One model per label column; each also learns from out-of-fold probabilities of the columns before."""
    fold = np.arange(len(labels)) % folds
    earlier, chain = np.zeros((len(labels), 0)), []
    for column in labels.T:
        chain.append(fit_linear(row, feature, earlier, column, weight))
        if len(chain) < labels.shape[1]:
            unseen = np.zeros(len(labels))
            for k in range(folds):
                own = fold[row] != k
                model = fit_linear(row[own], feature[own], earlier, column, weight * (fold != k))
                unseen[fold == k] = model.predict(row, feature, earlier)[fold == k]
            earlier = np.column_stack([earlier, unseen])
    return chain


def train_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 12_000) -> list[LinearModel]:
    """Fit the chain on about ``sample_rows`` labelled documents; ``labels`` has ``doc_id`` and a 0/1 column per category."""
    known = labels.where("doc_id is not null and " + " and ".join(f"`{x}` in (0, 1)" for x in categories))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.max(F.col(x).cast("int")).alias(x) for x in categories])
    groups = known.groupBy(*categories).count().collect()
    sample = None
    for group in groups:
        own = known.where(" and ".join(f"`{x}` = {group[x]}" for x in categories))
        size = -(-sample_rows // len(groups))
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).withColumn("weight", F.lit(max(1.0, group["count"] / size)))
        sample = own if sample is None else sample.unionByName(own)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, feature = _word_features(batch.column("text"))
            bounds = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "features", pa.ListArray.from_arrays(bounds, pa.array(feature.astype(np.int32))))

    if sample is None:
        return [LinearModel(np.zeros(FEATURES), np.zeros(k), -10.0) for k in range(len(categories))]
    columns = "".join(f"`{x}` int, " for x in categories)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    found = texts.select("doc_id", *categories, "weight", "text").mapInArrow(read, f"doc_id long, {columns}weight double, features array<int>").orderBy("doc_id").toArrow()
    features = pa.concat_arrays(found.column("features").chunks) if found.num_rows else pa.array([], pa.list_(pa.int32()))
    row = np.repeat(np.arange(found.num_rows), np.diff(features.offsets.to_numpy())) if found.num_rows else np.zeros(0, np.int64)
    values = np.column_stack([found.column(x).to_numpy() for x in categories]).astype(float)
    return fit_chain(row, features.flatten().to_numpy().astype(np.int64), values, found.column("weight").to_numpy())


def predict_toxicity(docs: DataFrame, chain: list[LinearModel], categories: list[str]) -> DataFrame:
    """``doc_id`` and the probability of every category, one row per document."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.any([model.words != 0 for model in shared.value], axis=0)
        for batch in text_slices(batches):
            row, feature = _word_features(batch.column("text"), used)
            earlier = np.zeros((batch.num_rows, 0))
            for model in shared.value:
                earlier = np.column_stack([earlier, model.predict(row, feature, earlier)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in earlier.T.copy())], ["doc_id", *categories])

    columns = ", ".join(f"`{x}` double" for x in categories)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(label, f"doc_id long, {columns}")
