"""Text quality learned from trusted good texts and unlabelled ones.

Bad texts need no labels: among unlabelled texts a known share is good, and what good texts do not explain is
bad. The classifier minimises the non-negative unbiased risk of positive-unlabelled learning, with the share of good
texts estimated from the labelled sample. It sees how a text is built, not what it says.
"""

from __future__ import annotations

from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.tables import small_batches

#: Positives and unlabelled texts that a model is fitted on, at most.
SAMPLE = 8_000
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b".,;:!?'\"()-"
SYMBOLS = b"#$%&*|<>{}[]=@\\/+_~^`"
N_FEATURES = 14
STEPS, RATE, SHRINK = 1500, 0.05, 1e-4


class QualityModel(NamedTuple):
    """Scaling of the features, and weights over the features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(expand((features - self.mean) / self.scale) @ self.weights, -50, 50)))


def features(text: str | None) -> list[float]:
    """Shares of kinds of characters, repetition of words and lines, and lengths."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    size, count = max(len(data), 1), max(len(words), 1)
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / size
    counts = Counter(words)
    lines = data.split(b"\n")
    longest = max(map(len, words), default=0)
    return [
        share(UPPER), share(DIGITS), share(STOPS), share(SYMBOLS), share(b"!|"),
        len(counts) / count ** 0.8, max(counts.values(), default=0) / count,
        sum(map(eq, words, words[1:])) / count, len(set(lines)) / len(lines),
        size / count / 10, np.log1p(longest), np.log1p(len(words)), np.log1p(len(lines)),
        len(counts) / count,
    ]


def expand(scaled: np.ndarray) -> np.ndarray:
    """Scaled features held within six deviations, their squares, and a constant."""
    held = np.clip(scaled, -6, 6)
    return np.hstack([held, held ** 2 / 6, np.ones((len(held), 1))])


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Logistic model with the least non-negative risk; ``prior`` is the share of positives among the unlabelled.

    The risk of calling unlabelled texts bad, less the part due to good ones among them, estimates the risk on bad texts.
    Where it falls below zero the model is overfitting, and the step goes the other way.
    """
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    good, mixed = expand((positive - mean) / scale), expand((unlabelled - mean) / scale)
    weights = np.zeros(good.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        of_good, of_mixed = good @ weights, mixed @ weights
        p_good, p_mixed = 1 / (1 + np.exp(-of_good)), 1 / (1 + np.exp(-of_mixed))
        as_good = -prior * (good.T @ (1 - p_good)) / len(good)
        as_bad = mixed.T @ p_mixed / len(mixed) - prior * (good.T @ p_good) / len(good)
        risk = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        slope = (as_good + as_bad if risk >= 0 else -as_bad) + SHRINK * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights = weights - RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def feature_column(text: Column) -> Column:
    """The features of a text column, as an array."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return measure(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> QualityModel:
    """Fit on about ``sample`` good texts and as many unlabelled ones, drawn by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Labels of bad texts serve only to estimate the share of
    good ones. Only documents for which ``usable``, a condition on ``doc_id``, holds are looked at. Without
    good labels the model has no ground to reject a text, and every score is near 1.
    """
    usable = F.lit(True) if usable is None else usable
    known = labels.where(usable & F.col("quality").isNotNull()).select("doc_id", "quality")
    good, total = known.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    documents = small_batches(docs).where(usable)
    many = documents.count()
    if not good or not many:
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.r_[np.zeros(2 * N_FEATURES), 10.0])

    def drawn(rows: DataFrame, of: int, seed: int) -> DataFrame:
        place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1) / float(1 << 63)
        return rows.where(place < sample / of)

    chosen = F.broadcast(drawn(known.where("quality = 1"), good, 1).select("doc_id"))  # its size is bounded by ``sample``
    measured = [
        rows.select(feature_column(F.col("text")).alias("f")).toPandas()["f"]
        for rows in (documents.join(chosen, "doc_id", "left_semi"), drawn(documents, many, 2))
    ]
    if not all(map(len, measured)):
        return fit_quality_model(docs, labels.limit(0), usable, sample)
    return fit_positive_unlabelled(*(np.vstack(m.to_list()) for m in measured), prior=good / total)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Likelihood from 0 to 1 that a text is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([features(t) for t in texts]).reshape(-1, N_FEATURES)))

    return score(text)


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``score``, and ``predicted`` 1 if it reaches ``threshold``.

    Empty and null texts are scored as texts without words. Repeated rows give repeated results. An empty
    table gives an empty result.
    """
    scored = small_batches(docs).select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` whose score reaches ``threshold``, all columns kept; cases as in :func:`score_documents`."""
    return small_batches(docs).where(quality_score(F.col("text"), model) >= threshold)
