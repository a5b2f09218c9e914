"""Quality classifier: a linear support vector machine over n-grams scaled by naive Bayes.

A text is known by which n-grams it has: runs of four bytes, and words given three times in a
row. Each n-gram's indicator is scaled by the log of its ratio between the classes, counted over
all labelled texts. A hinge-loss model is then fitted by dual coordinate descent on a bounded
sample of them, and a second part of the sample turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.llm.tables import small_or_shuffled
from pacebook.llm.words import slices, text_bytes, word_hashes

#: Features are hashed to so many bits, the last of them kept for the word triples.
FEATURE_BITS = 17
_CHUNK = 1 << 12


class QualityModel(NamedTuple):
    """Weights for features (already scaled), the intercept, and the margin's slope and shift."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of every row in rising order, and the rows' offsets."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(n + 1, np.int64)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    row = np.repeat(np.arange(n), np.diff(offsets))
    within = row[:-3] == row[3:]
    slot = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    slot = np.minimum(slot, np.uint32((1 << FEATURE_BITS) - 2))
    keyed = (row[:-3].astype(np.int64) << FEATURE_BITS | slot)[within]
    words, rows = word_hashes(data, offsets)
    if len(words) > 2:
        of = np.repeat(np.arange(n), np.diff(rows))
        thrice = (words[:-2] == words[1:-1]) & (words[1:-1] == words[2:]) & (of[:-2] == of[2:])
        keyed = np.concatenate([keyed, np.unique(of[:-2][thrice]) << FEATURE_BITS | (1 << FEATURE_BITS) - 1])
    keyed = np.sort(keyed)
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
    return keyed & (1 << FEATURE_BITS) - 1, np.searchsorted(keyed, np.arange(n + 1) << FEATURE_BITS)


def _class_counts(labelled: DataFrame) -> np.ndarray:
    """Texts of class 0 and of class 1 that have each feature; the last column counts all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, (1 << FEATURE_BITS) + _CHUNK), np.int64)
        for part in slices(batches, "text", 1 << 20):
            label = part.column("label").to_numpy(zero_copy_only=False)
            features, cuts = text_features(part.column("text"))
            of = np.repeat(label, np.diff(cuts))
            for k in (0, 1):
                sums[k, :1 << FEATURE_BITS] += np.bincount(features[of == k], minlength=1 << FEATURE_BITS)
                sums[k, 1 << FEATURE_BITS] += (label == k).sum()
        if sums.any():
            chunks = np.ascontiguousarray(sums.reshape(2, -1, _CHUNK).transpose(1, 0, 2))
            yield pa.record_batch([pa.array(range(len(chunks)), pa.int32()), pa.array([c.tobytes() for c in chunks])], ["chunk", "counts"])

    def add(groups: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in groups["counts"])
        return pd.DataFrame({"chunk": [groups["chunk"].iloc[0]], "counts": [total.tobytes()]})

    schema = "chunk int, counts binary"
    added = labelled.mapInArrow(count, schema).groupBy("chunk").applyInPandas(add, schema).collect()
    counts = np.zeros((2, (1 << FEATURE_BITS) + _CHUNK), np.int64)
    for r in added:
        counts[:, r.chunk * _CHUNK:(r.chunk + 1) * _CHUNK] = np.frombuffer(r.counts, np.int64).reshape(2, _CHUNK)
    return counts[:, :(1 << FEATURE_BITS) + 1]


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised hinge loss; rows hold feature numbers and
    are scaled to unit length. Classes weigh the same together, whatever their sizes."""
    w, b = np.zeros(len(scale)), 0.0
    y = np.where(labels == 1, 1.0, -1.0)
    share = np.array([max((labels == k).mean(), 1e-9) for k in (0, 1)])
    upper = cost / (2 * share[labels])
    values = [scale[r] / max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    squares = np.array([v @ v + 1 for v in values])
    alpha, order = np.zeros(len(rows)), np.random.Generator(np.random.PCG64(11))
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slack = y[i] * (w[rows[i]] @ values[i] + b) - 1
            new = min(max(alpha[i] - slack / squares[i], 0.0), upper[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * values[i]
                b += step
                alpha[i] = new
    return w, b


def _margins(features: np.ndarray, cuts: np.ndarray, weights: np.ndarray, scale: np.ndarray, intercept: float) -> np.ndarray:
    def per_row(x: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(x)])
        return total[cuts[1:]] - total[cuts[:-1]]

    size = np.sqrt(per_row(scale[features] ** 2))
    return per_row((weights * scale)[features]) / np.maximum(size, 1e-9) + intercept


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, by Newton's method."""
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta), -5, 5)
    return float(beta[0]), float(beta[1])


class _Scaled(NamedTuple):
    model: QualityModel
    scale: np.ndarray


def fitted_quality(
    docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    sample_rows: int = 8_000, cost: float = 1.0, passes: int = 8,
) -> _Scaled:
    """Learn from the rows of ``docs`` that ``labels`` marks 0 or 1; other marks are ignored.

    The class ratios count every labelled text; the hinge model and its calibration see at most
    ``sample_rows`` of them, picked by a hash of the id. Without both classes, every score is
    the share of class 1 in a flat model.
    """
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    labelled = texts.join(small_or_shuffled(marked), "id").select("text", "label")
    counts = _class_counts(labelled)
    smooth = counts[:, :-1] + 1.0
    totals = counts[:, -1:] + 2.0
    share = smooth / totals
    scale = np.log(share[1] / share[0])
    chosen = marked.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            features, cuts = text_features(part.column("text"))
            own = [features[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([part.column("label"), pa.array(own, pa.binary())], ["label", "features"])

    sample = texts.join(F.broadcast(chosen), "id").select("text", "label").mapInArrow(featurize, "label int, features binary").collect()
    sample.sort()
    y = np.array([r.label for r in sample], np.int64)
    if len(set(y)) < 2:
        flat = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        return _Scaled(QualityModel(np.zeros(len(scale)), 0.0, 0.0, flat), scale)
    rows = [np.frombuffer(r.features, np.int32) for r in sample]
    order = np.random.Generator(np.random.PCG64(5)).permutation(len(rows))
    held = order[:max(len(rows) // 5, 1)]
    rest = np.setdiff1d(order, held)
    if len(set(y[rest])) < 2 or len(set(y[held])) < 2:
        held = rest = order
    w, b = fit_hinge([rows[i] for i in rest], y[rest], scale, cost, passes)
    cuts = np.cumsum([0, *(len(rows[i]) for i in held)])
    slope, shift = _calibrate(_margins(np.concatenate([rows[i] for i in held]), cuts, w, scale, b), y[held])
    return _Scaled(QualityModel(w, b, slope, shift), scale)


def scored_quality(docs: DataFrame, fitted: _Scaled, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, score), one per row: how likely class 1 is. Null and empty texts get the
    score of a text without features. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scale = shared.value
        for part in slices(batches, "text", 1 << 20):
            features, cuts = text_features(part.column("text"))
            margin = _margins(features, cuts, model.weights, scale, model.intercept)
            p = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30)))
            yield pa.record_batch([part.column("doc_id"), pa.array(p, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, "doc_id long, score double")
