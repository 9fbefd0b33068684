"""Language identification from character n-grams.

A multinomial logistic regression over TF-IDF weighted n-grams of one to three
characters, hashed into a fixed number of buckets. It is trained with FTRL-proximal and an
elastic-net penalty, which leaves most weights at exactly zero, and calibrated afterwards
with a temperature, so that scores are probabilities one can set a threshold on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.runtime import fold_of

BUCKETS = 1 << 14
SAMPLE_ROWS = 6_000
# Rows of each language that the regression sees at least, if there are so many.
LEAST_ROWS = 50
FOLDS = 5
SEED = 29
UNDETERMINED = "und"

_ORDERS = (1, 2, 3)
# Odd multipliers that spread n-grams over the buckets.
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Characters worked on at a time in one text.
_WINDOW = 1_000_000


def ngram_counts(text: str) -> np.ndarray:
    """How often the n-grams of each bucket occur in ``text``, case ignored."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(points), _WINDOW):
        # A window also sees the two characters after it, which complete its last n-grams.
        part = points[start:start + _WINDOW + max(_ORDERS) - 1]
        own = min(_WINDOW, len(points) - start)
        rolling = np.zeros(len(part), np.uint32)
        for order in _ORDERS:
            rolling = (rolling[:len(part) - order + 1] + part[order - 1:]) * _MIX[order - 1]
            counts += np.bincount((rolling[:own] ^ (rolling[:own] >> np.uint32(15))) % BUCKETS, minlength=BUCKETS)
    return counts


def tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The weights of the buckets that occur: counts on a log scale times ``idf``, at unit length."""
    x = np.log1p(counts) * idf[buckets]
    return x / max(np.sqrt(x @ x), 1e-12)


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """log((1 + documents) / (1 + documents with the n-gram)) + 1 for each bucket, over all
    rows of ``docs``. Each partition sends one row for each bucket."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array([*range(-1, BUCKETS)], pa.int32()), pa.array([rows, *seen])], ["bucket", "n"])

    found = (
        docs.where("text IS NOT NULL").select("text").mapInArrow(presence, "bucket int, n long")
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    n = np.zeros(BUCKETS + 1)
    n[found["bucket"] + 1] = found["n"]
    return np.log((1 + n[0]) / (1 + n[1:])) + 1


@dataclass
class LanguageModel:
    """Weights for each bucket and language, and the temperature of the scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def predict(self, text: str) -> tuple[str, float]:
        counts = ngram_counts(text)
        buckets = np.flatnonzero(counts)
        p = self.probabilities(tf_idf(buckets, counts[buckets], self.idf) @ self.weights[buckets])
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, epochs: int = 3,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 1e-3) -> np.ndarray:
    """FTRL-proximal for softmax regression on rows of (buckets, values). A weight follows from
    the sum of its gradients so far: exactly zero while that stays within ``l1``, shrunk by
    ``l2`` otherwise. A row only touches the weights of its own buckets."""
    z = np.zeros((BUCKETS, classes))
    n = np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    rng = np.random.default_rng(SEED)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            logits = x @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[y[i]] -= 1
            gradient = np.outer(x, p)
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(z, n)


def calibrate(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss, on a grid from 1/50 to 10."""
    best, least = 1.0, np.inf
    for t in np.geomspace(0.02, 10, 60):
        z = logits / t
        top = z.max(axis=1)
        loss = np.mean(top + np.log(np.exp(z - top[:, None]).sum(axis=1)) - z[np.arange(len(y)), y])
        if loss < least:
            best, least = float(t), loss
    return best


def sample_by_language(known: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``known`` (columns doc_id, text and lang), the same ones on every
    run, and all of them if there are fewer. Languages keep their shares, but each has about
    ``LEAST_ROWS`` rows at least, or all it has, which come on top."""
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = min(1.0, rows / max(sum(counts.values()), 1))
    raised = [F.lit(v) for lang, n in counts.items() if LEAST_ROWS / n > share for v in (lang, min(1.0, LEAST_ROWS / n))]
    own = F.coalesce(F.create_map(*raised)[F.col("lang")], F.lit(share)) if raised else F.lit(share)
    return known.where(F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text"), F.lit(1 << 30)) < own * (1 << 30))


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from the text and non-null lang of ``docs`` outside the held-out fold; None if
    there is no such row. N-gram statistics cover all these rows; the regression is fitted to
    a sample of about ``sample_rows`` that has every language. Every fifth row of a language
    only sets the temperature."""
    known = docs.where(F.col("lang").isNotNull() & has_letter("text") & (fold_of("doc_id", FOLDS) != 0))
    known = known.select("doc_id", "text", "lang")

    @F.arrow_udf("array<int>")
    def counted(texts: pa.Array) -> pa.Array:
        """Bucket and count of the buckets that occur, one after the other."""
        rows = (ngram_counts(t.as_py()) for t in texts)
        return pa.array([np.stack([np.flatnonzero(c), c[c > 0]], axis=1).ravel().astype(np.int32) for c in rows], pa.list_(pa.int32()))

    sample = sample_by_language(known, sample_rows).select("doc_id", "lang", counted("text").alias("counts")).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values("doc_id", kind="stable")
    idf = inverse_document_frequency(known)
    languages = sorted(sample["lang"].unique())
    y = np.searchsorted(languages, sample["lang"])
    rows = [(pairs[::2], tf_idf(pairs[::2], pairs[1::2], idf)) for pairs in sample["counts"]]
    held = sample.groupby("lang").cumcount().to_numpy() % 5 == 4
    weights = follow_the_leader([r for r, h in zip(rows, held) if not h], y[~held], len(languages))
    logits = np.array([x @ weights[at] for (at, x), h in zip(rows, held) if h])
    return LanguageModel(languages, idf, weights, calibrate(logits, y[held]) if held.any() else 1.0)


def has_letter(text: Column | str) -> Column:
    """Whether ``text`` has a letter of any script; null is false."""
    return F.coalesce(F.col(text).rlike(r"\p{L}") if isinstance(text, str) else text.rlike(r"\p{L}"), F.lit(False))


def language(text: Column | str, model: LanguageModel | None) -> Column:
    """A struct of the predicted ``language`` and its probability ``score``. A text without a
    letter, or null, is ``und`` with score 0; so is every text if there is no model."""
    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in pc.fill_null(texts, "").to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    return F.when(has_letter(text), predict(text)).otherwise(nothing)


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for each row of ``docs`` (columns
    doc_id, text and lang). Only the text decides a prediction. The lang of held-out
    documents is never used; repeated rows are reported as often as they occur."""
    model = fit(docs)
    return docs.select(
        "doc_id", (fold_of("doc_id", FOLDS) == 0).alias("held_out"), language("text", model).alias("found"),
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
