"""Quality scores from a naive Bayes support vector machine over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.llm.words import Texts, slices

#: N-grams are three bytes long and hashed into this many features.
FEATURES = 1 << 18


def ngram_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram features of each text, end to end, and where each text's begin."""
    data = texts.data.astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    gram = (data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]
    feature = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:-2]
    inside = np.arange(len(feature)) + 3 <= texts.offsets[owner + 1]
    keys = np.unique(owner[inside] * FEATURES + feature[inside])
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)


def class_counts(labelled: DataFrame) -> np.ndarray:
    """Documents of each class (0, 1) that hold each feature; the last column counts the documents.

    ``labelled`` has text and label.  Tasks add up their rows, Spark adds up the
    tasks, and the driver gets two counts per feature whatever the input size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES + 1), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for start, end, texts in slices(batch.column(0)):
                found, firsts = ngram_sets(texts)
                label = np.repeat(labels[start:end], np.diff(firsts))
                for y in (0, 1):
                    counts[y, :FEATURES] += np.bincount(found[label == y], minlength=FEATURES)
                    counts[y, FEATURES] += (labels[start:end] == y).sum()
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts.ravel()[place])], ["place", "n"])

    total = np.zeros(2 * (FEATURES + 1), np.int64)
    found = (labelled.select("text", F.col("label").cast("int")).mapInArrow(run, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    total[found["place"].to_numpy()] = found["n"].to_numpy()
    return total.reshape(2, -1)


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 10) -> np.ndarray:
    """Weights that minimise the hinge loss over ``rows`` of scaled indicators, by dual coordinate descent.

    Each row is also divided by its length, and has one constant feature: the last weight.
    """
    weights = np.zeros(len(scale) + 1)
    sizes = np.array([np.sqrt((scale[r] ** 2).sum()) or 1.0 for r in rows])
    signs = np.where(labels > 0, 1.0, -1.0)
    duals = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            x, sign = scale[rows[i]] / sizes[i], signs[i]
            slope = sign * (weights[rows[i]] @ x + weights[-1]) - 1
            dual = min(max(duals[i] - slope / 2, 0.0), cost)  # a row's squared length is 2
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * sign * x
                weights[-1] += (dual - duals[i]) * sign
                duals[i] = dual
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1, by Newton's method on the log-loss."""
    high, low = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (high + 1) / (high + 2), 1 / (low + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
    return float(at[0]), float(at[1])


@dataclass
class QualityModel:
    """A fitted scorer of fixed size: one ratio and one weight per feature."""

    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, texts: Texts) -> np.ndarray:
        found, firsts = ngram_sets(texts)
        sums = lambda v: np.diff(np.concatenate([[0], np.cumsum(v)])[firsts])
        size = np.sqrt(np.maximum(sums(self.scale[found] ** 2), 0))
        return sums(self.scale[found] * self.weights[found]) / np.where(size > 1e-9, size, 1) + self.weights[-1]

    def scores(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1, higher: label 1 likelier) of every row, whatever its text."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end, texts in slices(batch.column(1)):
                    p = 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(p)], ["doc_id", "score"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def fit_quality_model(labelled: DataFrame, fit_rows: int = 12_000) -> QualityModel:
    """Learn to tell label 1 from label 0 by a text's character n-grams.

    ``labelled`` has doc_id, text and label; rows with a null label are left
    out and null texts are empty.  Each feature's indicator is scaled by the
    log-ratio of its frequency in the two classes, counted over all labelled
    rows.  The support vector machine is fitted on ``fit_rows`` of them at most
    (the lowest hashes of doc_id), four fifths for the weights and the rest for
    the sigmoid that turns margins into scores.  With one class or no rows, all
    texts score that class's share (0.5 without rows).
    """
    rows = labelled.where("label is not null")
    counts = class_counts(rows)
    held = counts[:, :-1] + 1.0
    scale = np.log(held[1] / (counts[1, -1] + 2)) - np.log(held[0] / (counts[0, -1] + 2))
    scale[counts[:, :-1].sum(axis=0) == 0] = 0
    if not counts[:, -1].all():
        share = (counts[1, -1] + 0.5) / (counts[:, -1].sum() + 1)
        return QualityModel(scale, np.zeros(FEATURES + 1), 1.0, float(np.log(share / (1 - share))))

    chosen = rows.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = rows.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in slices(batch.column(0)):
                found, firsts = ngram_sets(texts)
                sets = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(start, end - start) for i in (1, 2)), sets],
                                                 ["draw", "label", "items"])

    table = (sample.select("text", F.xxhash64("doc_id").alias("draw"), F.col("label").cast("int"))
             .mapInArrow(features, "draw long, label int, items array<int>").toArrow().sort_by("draw"))
    labels = table["label"].to_numpy()
    sets = [s.values.to_numpy() for s in table["items"]]
    cut = max(1, len(sets) * 4 // 5)
    model = QualityModel(scale, fit_hinge(sets[:cut], labels[:cut], scale), 1.0, 0.0)
    held_back = range(cut, len(sets)) if len(sets) > cut else range(len(sets))
    length = lambda s: np.sqrt((scale[s] ** 2).sum()) or 1.0
    margins = np.array([(scale[sets[i]] @ model.weights[sets[i]]) / length(sets[i]) + model.weights[-1] for i in held_back])
    model.slope, model.offset = fit_sigmoid(margins, labels[list(held_back)])
    return model
