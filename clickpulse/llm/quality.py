"""A text quality classifier: naive Bayes features under a linear support vector machine.

A text's features are indicators of its byte trigrams (hashed) and of words repeated
three times in a row.  Each indicator is scaled by the log ratio of how often it
occurs in good and in bad texts; dual coordinate descent fits a linear hinge-loss
model on them, and a sigmoid fitted on texts set aside turns margins into scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import bound_batches

HASH_BITS = 16
REPEATED = 1 << HASH_BITS
N_FEATURES = REPEATED + 1
#: Most labelled texts of each class that the classifier is fitted on: those whose ids have the smallest hashes.
MAX_PER_CLASS = 4000
COST, EPOCHS = 1.0, 30
WINDOW = 1 << 20


def indicators(text: str | None) -> np.ndarray:
    """Sorted indices of the features a text has; a null text is empty."""
    text = text or ""
    present = np.zeros(N_FEATURES, bool)
    data = np.frombuffer(f"\n{text}\n".encode("utf-8", "replace"), np.uint8)
    for low in range(0, len(data) - 2, WINDOW):
        part = data[low:low + WINDOW + 2].astype(np.uint32)
        grams = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        present[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)] = True
    words = text.split()
    same = bytes(map(eq, words, words[1:]))
    present[REPEATED] = b"\1\1" in same
    return np.flatnonzero(present).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(1, len(found))) + self.bias)

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher means that label 1 is likelier."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.offset, -30, 30))))

    def scores(self, text: Column | str) -> Column:
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype="float64")

        return scored(text)


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each indicator's smoothed share among good texts to that among bad ones."""
    counts = np.ones((2, N_FEATURES))
    for found, label in zip(texts, good):
        counts[int(label), found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def hinge_fit(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, by dual coordinate descent over the texts."""
    sign = np.where(good, 1.0, -1.0)
    # The rarer class weighs more, so that both have the same total cost.
    limit = np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)) * COST
    rows = [ratios[found] / np.sqrt(max(1, len(found))) for found in texts]
    square = np.array([row @ row + 1 for row in rows])
    weights, bias, alpha = np.zeros(N_FEATURES), 0.0, np.zeros(len(texts))
    draw = np.random.default_rng(0)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in draw.permutation(len(texts)):
            slack = sign[i] * (weights[texts[i]] @ rows[i] + bias) - 1
            step = np.clip(alpha[i] - slack / square[i], 0, limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[texts[i]] += step * sign[i] * rows[i]
                bias += step * sign[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights * ratios, bias


def sigmoid_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, with smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, fitted = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fitted -= np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (fitted - [1, 0]))
    return float(max(fitted[0], 1e-3)), float(fitted[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id, quality`` 0 or 1) marks.

    At most ``max_per_class`` labelled texts of each class are used, so what is sent
    to the tasks and gathered here has a fixed bound.  Rows with null ids or labels
    teach nothing.  Without texts of both classes every score is the share of label 1
    among those seen, or 0.5.
    """
    bound_batches(docs.sparkSession)
    labelled = labels.select("doc_id", F.col("quality").alias("_quality")).where("doc_id is not null")
    first = [labelled.where(F.col("_quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
             for label in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(first[0].unionByName(first[1])), "doc_id")

    def features(batches):
        for batch in batches:
            found = [indicators(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_quality").cast(pa.int32()), pa.array(found, pa.binary())],
                                             ["doc_id", "quality", "found"])

    rows = sorted(texts.mapInArrow(features, "doc_id bigint, quality int, found binary").toArrow().to_pylist(),
                  key=lambda r: (r["doc_id"], r["quality"], r["found"]))
    good = np.array([r["quality"] == 1 for r in rows], bool)
    found = [np.frombuffer(r["found"], np.int32) for r in rows]
    if good.all() or not good.any():
        share = good.mean() if len(good) else 0.5
        return QualityModel(np.zeros(N_FEATURES), 0.0, 1.0, float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -30, 30)))
    aside = np.arange(len(rows)) % 5 == 0
    if min(good[aside].sum(), (~good[aside]).sum(), good[~aside].sum(), (~good[~aside]).sum()) == 0:
        aside[:] = False
    taught = [f for f, a in zip(found, aside) if not a]
    weights, bias = hinge_fit(taught, good[~aside], log_count_ratios(taught, good[~aside]))
    model = QualityModel(weights, bias, 1.0, 0.0)
    checked = aside if aside.any() else ~aside
    slope, offset = sigmoid_fit(np.array([model.margin(f) for f, c in zip(found, checked) if c]), good[checked])
    return QualityModel(weights.astype(np.float32), bias, slope, offset)
