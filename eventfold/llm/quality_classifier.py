"""Quality classifier learned from trusted good documents and unlabelled web text.

Bad documents are rarely labelled and come in ever new kinds, so the model is learned from
positives and unlabelled text only. The unlabelled text is a mixture: a share of it, the
class prior, is good as well. The prior is estimated first; training then minimises the
non-negative unbiased risk, which corrects the unlabelled part for the good documents in
it and stops the correction from going below zero, where it would only overfit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.runtime import bounded_sample, fold_of
from eventfold.llm.text import buffers, codes, slices, split_words

# At most this many positives and this many unlabelled documents are used for training.
SAMPLE_ROWS = 20_000
FOLDS = 5
SEED = 17

# Texts are described by how often each ASCII byte occurs, any other byte, and each pair of
# neighbouring bytes, hashed; by the number and length of their words; and by the share of
# words that repeat the word before.
_BYTES = 129
_PAIR_BITS = 8
FEATURES = _BYTES + (1 << _PAIR_BITS) + 3


def _features(texts: pa.Array) -> np.ndarray:
    data, at = buffers(texts)
    size = np.diff(at)
    text = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(text * _BYTES + np.minimum(data, _BYTES - 1), minlength=len(size) * _BYTES)
    pair = (data[:-1].astype(np.uint32) << 8 | data[1:]) * np.uint32(2_654_435_761) >> np.uint32(32 - _PAIR_BITS)
    inside = text[:-1] == text[1:]
    pairs = np.bincount((text[:-1] << _PAIR_BITS | pair)[inside], minlength=len(size) << _PAIR_BITS)
    counts = np.column_stack([counts.reshape(-1, _BYTES), pairs.reshape(-1, 1 << _PAIR_BITS)])
    # Square roots keep rare symbols visible; the constant damps the shares of short texts.
    shares = np.sqrt(counts / (size[:, None] + 50.0))
    words = split_words(data, at)
    word, of_text = codes(words.array())[0], words.text_of_word()
    again = of_text[1:][(word[1:] == word[:-1]) & (of_text[1:] == of_text[:-1])]
    n = words.per_text
    return np.column_stack([
        shares, np.log1p(n) / 10, size / (n + 1.0) / 20, np.bincount(again, minlength=len(size)) / (n + 1.0)]).astype(np.float32)


def text_features(text: Column | str) -> Column:
    """The model's input for ``text``, an array of float. Null counts as empty."""

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        parts = [_features(part) for part in slices(texts)]
        values = np.concatenate([np.zeros((0, FEATURES), np.float32), *parts])
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * FEATURES, pa.array(values.ravel()))

    return features(F.coalesce(text, F.lit("")))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class QualityModel:
    """Logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features - self.mean) / self.scale @ self.weights + self.bias)


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600,
             rate: float = 0.05, decay: float = 1e-3) -> np.ndarray:
    """Weights by Adam on the logistic loss, the last one for a column of ones. With a prior it minimises the
    non-negative unbiased risk; without one, plain positive-against-unlabelled risk."""
    p, u = positive, unlabelled
    w, first, second = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        on_p, on_u = _sigmoid(p @ w), _sigmoid(u @ w)
        as_positive = p.T @ (on_p - 1) / len(p)      # gradient of the loss of calling positives good
        p_as_negative = p.T @ on_p / len(p)          # ... of calling positives bad
        u_as_negative = u.T @ on_u / len(u)          # ... of calling unlabelled text bad
        if prior is None:
            gradient = as_positive + u_as_negative
        else:
            negative_risk = -np.log(np.maximum(1 - on_u, 1e-12)).mean() + prior * np.log(np.maximum(1 - on_p, 1e-12)).mean()
            if negative_risk >= 0:
                gradient = prior * as_positive + u_as_negative - prior * p_as_negative
            else:  # the corrected risk went below zero: step back from the fit to the unlabelled part
                gradient = prior * p_as_negative - u_as_negative
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents in the unlabelled sample, from scores of a classifier of
    positives against unlabelled text.

    Above any score, the unlabelled sample holds at least the prior times the positives'
    share. Where only good documents score that high the two are equal, so the smallest
    ratio over all scores estimates the prior; a margin for sampling error is added to each
    ratio, so that thin tails do not decide."""
    at = np.sort(positive)
    share_p = 1 - np.arange(len(at)) / len(at)
    share_u = 1 - np.searchsorted(np.sort(unlabelled), at) / len(unlabelled)
    margin = np.sqrt(np.log(len(at) + 1) / 2) * (1 / np.sqrt(len(at)) + 1 / np.sqrt(len(unlabelled)))
    enough = share_p > 0.1
    best = np.argmin((share_u[enough] + margin) / share_p[enough])
    return float(np.clip(share_u[enough][best] / share_p[enough][best], 0.01, 0.99))


def train(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a model to two feature matrices. Without positives every text scores 0.5."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0, 0.5)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.column_stack([(x - mean) / scale, np.ones(len(x))]) for x in (positive, unlabelled))
    # Half of each sample ranks the other half, so that the prior is not read off fitted scores.
    w = _descend(p[::2], u[::2], None)
    rest_p, rest_u = (p[1::2], u[1::2]) if len(p) > 1 and len(u) > 1 else (p, u)
    prior = estimate_prior(rest_p @ w, rest_u @ w)
    w = _descend(p, u, prior)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and those ``labels`` (doc_id, quality) that are 1,
    leaving out the held-out fold. At most ``sample_rows`` documents of each kind are used,
    so what reaches Spark's driver is bounded."""
    trusted = labels.where((F.col("quality") == 1) & (fold_of("doc_id", FOLDS) != 0)).select("doc_id").distinct()
    trusted = F.broadcast(bounded_sample(trusted, "doc_id", sample_rows, SEED))  # at most sample_rows ids

    def matrix(rows: DataFrame) -> np.ndarray:
        found = rows.select(text_features("text").alias("x")).toArrow()["x"].combine_chunks()
        return found.flatten().to_numpy().reshape(-1, FEATURES)

    positive = docs.select("doc_id", "text").join(trusted, "doc_id", "left_semi")
    open_fold = docs.where(fold_of("doc_id", FOLDS) != 0).select("doc_id", "text")
    return train(matrix(positive.limit(sample_rows)), matrix(bounded_sample(open_fold, "doc_id", sample_rows, SEED + 1)))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The model's probability that ``text`` is good, from 0 to 1; also for empty texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(_features(part)) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) for each
    row of ``docs``. Only the text decides the score. Labels of held-out documents are never
    used. A null text counts as empty; repeated rows are scored as often as they occur."""
    model = fit(docs, labels)
    scored = docs.select(
        "doc_id", (fold_of("doc_id", FOLDS) == 0).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
