"""Toxic texts, learnt from confirmed toxic examples and unlabelled text.

A linear classifier over the words and word beginnings of a text is trained with numpy on the non-negative
positive-unlabelled risk: unlabelled text stands in for clean text, its share of toxic text
is corrected by the class prior, and the corrected risk may not fall below zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.llm.words import split_words
from procurelake.session import StageTables

CUT_OFF = 0.3
# Bounds of the training sample (expected numbers of texts).
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3000, 9000
# A feature is learnt if at least so many toxic examples hold it, and so many times as often as
# unlabelled texts do. The sample bounds how many there are.
LEAST_EXAMPLES, LEAST_LIFT = 5, 4.0
# Lengths, in characters, of the word beginnings learnt besides whole words.
BEGINNINGS = range(5, 10)
STEPS, RATE = 400, 0.1
# Weight decay, divided by the number of toxic examples.
DECAY = 0.2


def features(text: bytes | None) -> set[str]:
    """The distinct words of a text and, marked by a star, their beginnings."""
    words = {word.decode("utf-8", "replace") for word in set(split_words(text))}
    return words.union(word[:n] + "*" for word in words for n in BEGINNINGS if len(word) > n)


@dataclass
class ToxicityModel:
    """Weights of features; a text scores the logistic of the bias plus those of its features."""

    bias: float = -math.inf
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: bytes | None) -> float:
        known = self.weights.keys() & features(text)
        return float(_logistic(self.bias + math.fsum(self.weights[word] for word in known)))


def _logistic(x):
    return 0.5 + 0.5 * np.tanh(np.asarray(x) / 2)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def fit_positive_unlabelled(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], n_words: int, prior: float
) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise the non-negative positive-unlabelled logistic risk.

    Each text is the array of its distinct feature numbers. Full-batch Adam; where the corrected
    risk of clean text is negative, its gradient is reversed to undo the overfitting.
    """
    sides = []
    for texts in (toxic, unlabelled):
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        sides.append((len(texts), row, np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64)))
    theta = np.zeros(n_words + 1)
    theta[-1] = math.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        margins = [np.bincount(row, theta[word], n) + theta[-1] for n, row, word in sides]
        p, u = _logistic(margins[0]), _logistic(margins[1])
        clean_risk = _softplus(margins[1]).mean() - prior * _softplus(margins[0]).mean()
        sign = 1.0 if clean_risk >= 0 else -1.0
        slopes = [prior * ((p - 1) * (sign > 0) - sign * p) / len(p), sign * u / len(u)]
        gradient = DECAY / len(toxic) * theta
        gradient[-1] = 0
        for (_, row, word), slope in zip(sides, slopes, strict=True):
            gradient[:-1] += np.bincount(word, slope[row], n_words)
            gradient[-1] += slope.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(features(text)) for text in texts])


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, never for learning."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents whose label may be used (see :func:`is_held_out`).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null).
    The class prior is the share of toxic documents among all usable labels. At most about
    :data:`TOXIC_SAMPLE` toxic and :data:`UNLABELLED_SAMPLE` other texts, drawn by a hash of the
    id, are learnt from. Without any toxic example every text scores 0.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    n_labels, n_toxic = labels.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    texts = docs.select("doc_id", "text").where(~is_held_out(F.col("doc_id")))
    n_texts = texts.select("doc_id").count()
    if not n_toxic or not n_texts:
        return ToxicityModel()
    prior = min(n_toxic / n_labels, 0.99)

    def drawn(seed: int, bound: int, of: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) < int(min(1.0, bound / of) * (1 << 40))

    examples = labels.where("toxic = 1").where(drawn(1, TOXIC_SAMPLE, n_toxic)).select("doc_id").distinct()
    words = _features(F.col("text").cast("binary")).alias("words")
    with StageTables(docs.sparkSession) as stages:
        toxic = texts.join(examples, "doc_id").select(F.lit(True).alias("toxic"), words)
        other = texts.where(drawn(2, UNLABELLED_SAMPLE, n_texts)).select(F.lit(False).alias("toxic"), words)
        sample = stages.write(toxic.unionByName(other), "toxicity-sample")
        sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
        if len(sizes) < 2:
            return ToxicityModel()
        held = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
            F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")
        )
        lift = (F.col("toxic") / sizes[True]) / ((F.col("other") + 1) / sizes[False])
        chosen = held.where((F.col("toxic") >= LEAST_EXAMPLES) & (lift >= LEAST_LIFT)).orderBy("word")
        vocabulary = [row.word for row in chosen.select("word").collect()]
        known = F.array_intersect("words", F.lit(vocabulary) if vocabulary else F.array().cast("array<string>"))
        rows = sample.select("toxic", known.alias("words")).collect()
    number = {word: i for i, word in enumerate(vocabulary)}
    numbered = [(row.toxic, np.array([number[word] for word in row.words], np.int64)) for row in rows]
    bias, weights = fit_positive_unlabelled(
        [t for is_toxic, t in numbered if is_toxic], [t for is_toxic, t in numbered if not is_toxic], len(vocabulary), prior
    )
    return ToxicityModel(bias, dict(zip(vocabulary, weights.tolist(), strict=True)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column from 0 to 1; null and empty texts score the bias alone."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return score(text.cast("binary"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every whole text of ``documents`` under ``root``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT_OFF).cast("int"))
