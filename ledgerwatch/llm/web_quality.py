"""A quality classifier learnt from trusted good texts and unlabelled web text, without bad examples.

Each text is described by a few measures of its characters, words and lines, and each measure by
the bin it falls in. Unlabelled text is a mixture: a share of it, the class prior, is like the
trusted texts. The prior is estimated first: among the texts that look most like trusted ones hardly
any is bad, so there the ratio of unlabelled to trusted texts is smallest and comes near the prior.
The classifier then minimises the risk that follows from the mixture, whose part for bad texts is
not allowed to fall below zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that the classifier is fitted to, of each kind: those of smallest id hash. Bins and prior cover all texts.
MAX_FITTED = 10_000
#: Texts of this score or more count as good.
THRESHOLD = 0.3
#: Shares of all texts below the bounds of the bins of each measure.
BOUNDS = (0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.3, 0.5, 0.7, 0.85, 0.9, 0.93, 0.96, 0.98, 0.99)
#: Shares of the trusted texts among which the prior is looked for.
TOPS = np.arange(0.2, 1.0, 0.05)

#: Kinds of bytes whose shares are measured; bytes of letters outside ASCII are the rest.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~")
_KIND = np.full(256, len(KINDS))
for _number, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _number
MEASURES = len(KINDS) + 1 + 7


def measures(text: str | None) -> np.ndarray:
    """MEASURES numbers that describe a whole text; zeros for one without words."""
    words = (text or "").split()
    if not words:
        return np.zeros(MEASURES, np.float32)
    shares = np.bincount(_KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=len(KINDS) + 1)
    lines = [line for line in text.split("\n") if line]
    pairs = max(len(words) - 1, 1)
    own = (
        np.log2(len(words)),
        sum(map(len, words)) / len(words),
        sum(map(str.isalpha, words)) / len(words),
        len(set(words)) / len(words) ** 0.8,  # the longer a text, the fewer of its words are new
        len(set(zip(words, words[1:]))) / pairs,
        sum(map(str.__eq__, words, words[1:])) / pairs,
        len(set(lines)) / len(lines),
    )
    return np.concatenate([shares / shares.sum(), own]).astype(np.float32)


@dataclass(frozen=True)
class Model:
    """A bias and a weight for each bin of each measure; `bounds` and `weights` have a row per measure."""

    bounds: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float = 0.5

    def margins(self, measured: np.ndarray) -> np.ndarray:
        return self.weights[np.arange(MEASURES), bins(measured, self.bounds)].sum(1) + self.bias

    def scores(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(measured), -500, 500)))


def bins(measured: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bin of each measure of each text: the number of bounds below it."""
    return (measured[:, :, None] > bounds).sum(2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, bounds: np.ndarray, prior: float | None, steps: int = 1000) -> Model:
    """Minimise the risk of taking good texts for bad ones and the other way round, with logistic loss.

    With `prior` p, the risk is p * loss(trusted as good) + max(0, loss(unlabelled as bad) - p * loss(trusted
    as bad)). While the second part is below 0, steps lead it back up. Without a prior the model only tells trusted
    from unlabelled texts.
    """
    size = bounds.shape[1] + 1
    places = [bins(m, bounds) + size * np.arange(MEASURES) for m in (trusted, unlabelled)]
    weight = np.zeros(MEASURES * size + 1)  # the last one is the bias
    speed, squares = np.zeros_like(weight), np.zeros_like(weight)

    def slope(place: np.ndarray, errors: np.ndarray) -> np.ndarray:
        errors = errors / len(errors)
        return np.append(np.bincount(place.ravel(), np.repeat(errors, MEASURES), len(weight) - 1), errors.sum())

    share = 1.0 if prior is None else prior
    for step in range(1, steps + 1):  # gradient descent with a step size for each weight (Adam)
        good, mixed = (weight[:-1][p].sum(1) + weight[-1] for p in places)
        as_good = share * slope(places[0], _sigmoid(good) - 1)
        as_bad = slope(places[1], _sigmoid(mixed))
        if prior is not None:
            as_bad -= share * slope(places[0], _sigmoid(good))
            if np.logaddexp(0, mixed).mean() < share * np.logaddexp(0, good).mean():
                as_good, as_bad = 0, -as_bad
        change = as_good + as_bad + 1e-5 * np.append(weight[:-1], 0)
        speed = 0.9 * speed + 0.1 * change
        squares = 0.99 * squares + 0.01 * change**2
        weight -= 0.2 * speed / (1 - 0.9**step) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-6)
    return Model(bounds, weight[:-1].reshape(MEASURES, size), float(weight[-1]), share)


def measured(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """`doc_id` and the `measures` of every row."""

    @F.pandas_udf("array<float>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(measures)

    return docs.select(doc_id, of(text).alias("measures"))


def scores(measures: Column, model: Model) -> Column:
    """The score of each row of `measures`, 0 to 1: how likely the text is like the trusted ones."""

    @F.pandas_udf("double")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

    return of(measures)


def _collect(texts: DataFrame, doc_id: str, most: int) -> np.ndarray:
    rows = texts.orderBy(F.xxhash64(doc_id), "measures").limit(most).select("measures").toArrow()["measures"].combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, MEASURES)


def estimate_prior(texts: DataFrame, trusted: np.ndarray, model: Model) -> float:
    """The share of all `texts` that are like the trusted ones, which `model` must not have been fitted to.

    For each share of TOPS, texts are counted that score as high as that share of the trusted ones. The smallest
    ratio of both shares, with a margin for chance, is closest to the prior.
    """
    limits = np.quantile(model.scores(trusted), 1 - TOPS)
    score = scores(F.col("measures"), model).alias("score")
    counts = texts.select(score).agg(F.count("*"), *(F.count_if(F.col("score") >= float(x)) for x in limits)).first()
    reached = np.array([(model.scores(trusted) >= x).mean() for x in limits])
    ratio = np.array(counts[1:]) / counts[0] / reached
    margin = (np.sqrt(1 / len(trusted)) + np.sqrt(1 / counts[0])) / reached
    return float(np.clip(ratio[np.argmin(ratio + margin)], 0.01, 0.99))


def train(texts: DataFrame, good: DataFrame, doc_id: str, most: int = MAX_FITTED) -> Model:
    """Learn from all `texts` (see `measured`) and the ids of trusted ones in `good`.

    The bounds of the bins and the prior come from all texts; the weights from at most `most` texts
    of either kind. Null ids are nobody's. With under two trusted texts every text scores 0.5.
    """
    trusted = _collect(texts.join(good.select(doc_id).distinct(), doc_id, "left_semi"), doc_id, most)
    if len(trusted) < 2:
        return Model(np.zeros((MEASURES, 1)), np.zeros((MEASURES, 2)), 0.0)
    cuts = [F.percentile_approx(F.col("measures")[i], list(BOUNDS), 10_000) for i in range(MEASURES)]
    bounds = np.array(texts.agg(*cuts).first(), np.float32)
    unlabelled = _collect(texts, doc_id, most)
    first = fit(trusted[::2], unlabelled, bounds, None)
    return fit(trusted, unlabelled, bounds, estimate_prior(texts, trusted[1::2], first))
