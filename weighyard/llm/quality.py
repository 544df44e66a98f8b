"""A quality classifier learned from trusted documents and unlabelled web text.

Negative examples are not needed. With the share of good documents in the unlabelled text (the class
prior) known, the risk of a classifier on the missing negatives is the risk of calling unlabelled text
negative, less the part that the good documents among it cause. That difference cannot be negative for
any real classifier; whenever a batch drives it below zero, the step goes the other way, which keeps a
flexible model from fitting the noise. The prior itself is estimated from how often a first classifier
finds the trusted kind in either set.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many documents of each kind are used to fit the model; every document is scored.
FIT_DOCUMENTS = 20_000

_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_GROUPS = np.full(256, 0)
for _i, _b in enumerate(_PUNCTUATION):
    _GROUPS[_b] = 7 + _i
for _group, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ",
                                 b"\n", bytes(range(128, 256))), 1):
    _GROUPS[list(_bytes)] = _group
N_FEATURES = 7 + len(_PUNCTUATION) + 9


def text_features(text: str | None) -> np.ndarray:
    """Shape of a whole text: shares of character groups and punctuation marks, repetition of words and
    lines, lengths. An empty or null text gives zeros."""
    out = np.zeros(N_FEATURES)
    data = (text or "").encode()
    words = data.split()
    if not words:
        return out
    out[:-9] = np.sqrt(np.bincount(_GROUPS[np.frombuffer(data, np.uint8)], minlength=N_FEATURES - 9) / len(data))
    lines = [line for line in data.split(b"\n") if line]
    counts = Counter(words)
    out[-9:] = (
        np.log1p(len(words)) / 10,
        len(counts) / len(words) ** 0.8,  # distinct words grow more slowly than the text
        max(counts.values()) / len(words),
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)) / 5,
        min(len(data) / len(words), 40) / 10,
        sum(map(bytes.isupper, counts)) / len(counts),
        sum(map(bytes.isalpha, counts)) / len(counts),
        min(len(max(counts, key=len)), 200) / 50,
    )
    return out


@dataclass
class QualityModel:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    prior: float = 0.5

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return np.tanh(x @ self.hidden + self.hidden_bias) @ self.out + self.out_bias


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 40, width: int = 16,
           seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk with Adam. With logistic loss l, the risk is
    prior * l(good is good) + max(0, l(unlabelled is bad) - prior * l(good is bad))."""
    rng = np.random.default_rng(seed)
    everything = np.concatenate([positive, unlabelled])
    mean, spread = everything.mean(0), everything.std(0) + 0.02
    p, u = (np.clip((x - mean) / spread, -8, 8) for x in (positive, unlabelled))
    weights = [rng.normal(0, 1 / np.sqrt(p.shape[1]), (p.shape[1], width)), np.zeros(width),
               rng.normal(0, 1 / np.sqrt(width), width), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    batch = 256
    steps = max(12, min(len(p), len(u)) // batch)

    def gradient(x, slope):
        h = np.tanh(x @ weights[0] + weights[1])
        back = slope[:, None] * weights[2] * (1 - h * h)
        return [x.T @ back, back.sum(0), h.T @ slope, np.array([slope.sum()])]

    for epoch in range(epochs):
        for _ in range(steps):
            a, b = p[rng.integers(len(p), size=batch)], u[rng.integers(len(u), size=batch)]
            za, zb = (np.tanh(x @ weights[0] + weights[1]) @ weights[2] + weights[3] for x in (a, b))
            negative = np.logaddexp(0, zb).mean() - prior * np.logaddexp(0, za).mean()
            on_good, on_all = -prior * _sigmoid(za) / batch, _sigmoid(zb) / batch
            if negative >= 0:
                grads = [g + h for g, h in zip(gradient(a, on_good - prior * _sigmoid(-za) / batch), gradient(b, on_all))]
            else:
                grads = [-(g + h) for g, h in zip(gradient(a, on_good), gradient(b, on_all))]
            step += 1
            rate = 0.01 * (1 - epoch / epochs) + 0.0005
            for i, g in enumerate(grads):
                g = g + 1e-4 * weights[i]
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.001 * (g * g - second[i])
                weights[i] = weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), prior)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of the trusted kind among the unlabelled. A classifier of trusted against unlabelled is fitted
    on one half; on the other, the share of unlabelled above a threshold over the share of trusted above
    it bounds the prior from above, and the lowest bound (with room for chance) is the estimate."""
    model = fit_pu(positive[::2], unlabelled[::2], 0.5, epochs=10)
    good, mixed = np.sort(model.logits(positive[1::2])), np.sort(model.logits(unlabelled[1::2]))
    if not len(good) or not len(mixed):
        return 0.5
    above_good = 1 - np.searchsorted(good, good) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    room = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(len(mixed)))
    best = np.argmin((above_mixed + room) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.05, 0.97))


def _features_of(docs: DataFrame, text: str) -> np.ndarray:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(v.as_py()) for v in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["f"])

    found = docs.select(text).mapInArrow(extract, "f array<double>").toArrow().column("f").to_pylist()
    return np.array(found, float).reshape(-1, N_FEATURES)


def fit_quality(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, text: str = "text", key: str = "doc_id",
                fit_documents: int = FIT_DOCUMENTS) -> QualityModel | None:
    """Fit on the documents of at most about `fit_documents` keys of each kind, chosen by a hash of the key.
    `trusted` and `unlabelled` hold keys. Of rows that share a key one text is read; a null key is never
    chosen. Returns None if either kind is empty.

    The keys are chosen first and sent to the documents, so no text but those of the sample moves."""
    samples = []
    for keys in (trusted, unlabelled):
        keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
        share = min(1, fit_documents / max(1, keys.count()))
        chosen = keys.where(F.pmod(F.xxhash64(F.lit("fit"), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))
        sample = docs.select(key, text).join(F.broadcast(chosen), key)
        samples.append(_features_of(sample.groupBy(key).agg(F.min(text).alias(text)), text))
    if not len(samples[0]) or not len(samples[1]):
        return None
    # The order in which tasks answer must not change the model.
    positive, mixed = (s[np.lexsort(s.T)] for s in samples)
    rng = np.random.default_rng(1)
    positive, mixed = positive[rng.permutation(len(positive))], mixed[rng.permutation(len(mixed))]
    return fit_pu(positive, mixed, estimate_prior(positive, mixed))


def quality_score(model: QualityModel | None) -> Column:
    """A function from a text column to its score in [0, 1]; without a model every text scores 0.5."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(_sigmoid(model.logits(np.array([text_features(t) for t in texts]))))

    return score
