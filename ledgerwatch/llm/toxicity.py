"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Each text is the set of its character 3- to 5-grams, hashed into a fixed number of features.
How much more often a feature occurs in toxic than in other training texts (its log-count
ratio) scales it, and a logistic regression on the scaled features gives the score. The
model is one vector of fixed size, so it can go to every task whatever it was trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
SIZES = (3, 4, 5)

#: Training texts taken of each class, those of smallest id hash. All other sizes follow the data.
MAX_PER_CLASS = 3000

#: Texts of this score or more count as toxic.
THRESHOLD = 0.3


def features(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a text in lower case, ascending; none for a text under 3 characters."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    seen = np.zeros(FEATURES, bool)
    for start in range(0, len(chars), 1 << 20):  # a very long text is read piece by piece
        part = chars[start : start + (1 << 20) + SIZES[-1] - 1]
        rolled = np.zeros(len(part), np.uint32)
        for size in range(1, SIZES[-1] + 1):
            if len(part) < size:
                break
            rolled = rolled[: len(part) - size + 1] * np.uint32(0x01000193) + part[size - 1 :]
            if size in SIZES:
                mixed = rolled * np.uint32(0x9E3779B1 + 2 * size)
                seen[mixed >> np.uint32(32 - 18)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        margin = float(self.weights[features(text)].sum(dtype=np.float64)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(rows: list[np.ndarray], toxic: np.ndarray, steps: int = 300, rate: float = 0.05, penalty: float = 1e-4) -> Model:
    """Train on the features of each text and its label (0 or 1).

    Log-count ratios within three standard errors of 0 may be chance and count as 0; the others
    are drawn towards 0 by as much. Few features remain, and the regression runs on these.
    Without texts of both classes the score is the share of toxic ones for every text (0 for no text).
    """
    toxic = np.asarray(toxic, np.float64)
    if not 0 < toxic.sum() < len(toxic):
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6)
        return Model(np.zeros(FEATURES, np.float32), float(np.log(share / (1 - share))))
    held = np.ones((2, FEATURES))  # texts with each feature: toxic ones, then others
    for own, label in zip(rows, toxic):
        held[0 if label else 1, own] += 1
    ratio = np.log(held[0] / (toxic.sum() + 2)) - np.log(held[1] / ((1 - toxic).sum() + 2))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - 3 * np.sqrt(1 / held[0] + 1 / held[1]), 0)

    own = np.flatnonzero(ratio)
    place = np.full(FEATURES, -1)
    place[own] = np.arange(len(own))
    kept = [found[found >= 0] for found in (place[r] for r in rows)]
    text, feature, scale = np.repeat(np.arange(len(rows)), [len(k) for k in kept]), np.concatenate(kept), ratio[own]
    weight = np.zeros(len(own) + 1)  # the last one is the bias
    speed, squares = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, steps + 1):  # gradient descent with a step size for each weight (Adam)
        margin = np.bincount(text, (weight[:-1] * scale)[feature], len(rows)) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic) / len(rows)
        slope = np.append(np.bincount(feature, error[text], len(own)) * scale + penalty * weight[:-1], error.sum())
        speed = 0.9 * speed + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope**2
        weight -= rate * speed / (1 - 0.9**step) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(FEATURES, np.float32)
    weights[own] = weight[:-1] * scale
    return Model(weights, float(weight[-1]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, max_per_class: int = MAX_PER_CLASS) -> Model:
    """Fit on the texts of at most `max_per_class` labelled ids of either class.

    `labels` has `doc_id` and `label`; rows with a null in either don't count, and an id labelled
    both ways is toxic. The ids are chosen first, so documents are read once and not shuffled.
    Tasks turn whole texts into features; only these, of bounded size, are collected.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype=object)

    known = labels.filter(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max(label).alias("_toxic"))
    first = [F.xxhash64(doc_id), F.col(doc_id)]
    sample = known.filter("_toxic = 0").orderBy(*first).limit(max_per_class)
    sample = sample.union(known.filter("_toxic = 1").orderBy(*first).limit(max_per_class))
    texts = docs.select(doc_id, F.col(text).alias("_text")).join(F.broadcast(sample), doc_id)
    rows = texts.select(packed("_text").alias("features"), "_toxic").toArrow()
    found = [np.frombuffer(x.as_buffer(), np.int32) for part in rows["features"].chunks for x in part]
    return fit(found, np.array(rows["_toxic"].to_pylist()))


def scores(text: Column, model: Model) -> Column:
    """The score of each text, 0 to 1; null and empty texts get that of a text without n-grams."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return of(text)
