"""Scores texts for toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic documents count as examples; all other text is unlabelled
and holds some toxic documents too. With the share of toxic documents known, the risk on
harmless text is the risk on unlabelled text less that share of the risk on toxic text.
That difference can't truly be negative, so when it gets there the training
steps back instead of overfitting.

The classifier is linear over the words whose document frequency differs most
between the two samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmine.llm.chunks import text_values
from retailmine.llm.decontamination import words_of
from retailmine.llm.shared import built, sampled_texts


@dataclass
class WordClassifier:
    """Weight of each word that tells, and the bias."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & set(words_of(text))))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the class-prior-corrected risk over 0/1 features, with the sigmoid loss."""
    weights = np.append(np.ones(positive.shape[1]), -2.0)
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        share_p, share_u = (1 / (1 + np.exp(-x @ weights)) for x in (p, u))
        slope_p, slope_u = (share_p * (1 - share_p)) @ p / len(p), (share_u * (1 - share_u)) @ u / len(u)
        harmless_risk, harmless_slope = share_u.mean() - prior * share_p.mean(), slope_u - prior * slope_p
        gradient = harmless_slope - prior * slope_p if harmless_risk >= 0 else -harmless_slope
        gradient = gradient + decay * np.append(weights[:-1], 0)
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def distinct_words(text: str = "text"):
    """Column of a text's distinct words, A-Z lowered; the words of `words_of`."""
    lowered = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def learn_toxicity(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, most_rows: int = 4000, most_words: int = 400, text: str = "text"
) -> WordClassifier:
    """Fits the classifier on samples of about `most_rows` different texts of each kind, chosen by a hash.

    `prior` is the share of toxic documents in `unlabelled`. Without toxic
    documents every text scores the prior.
    """
    samples = []
    for kind, docs in ((1, toxic), (0, unlabelled)):
        docs = docs.where(F.length(text) > 0).select(F.lit(kind).alias("kind"), F.col(text).alias("text"))
        chosen = sampled_texts(docs, "text", "kind", most_rows)
        samples.append(chosen.select("kind", distinct_words().alias("words")))
    sample = samples[0].unionByName(samples[1]).persist()
    try:
        sizes = {r["kind"]: r["count"] for r in sample.groupBy("kind").count().collect()}
        n_p, n_u = sizes.get(1, 0), sizes.get(0, 0)
        if not n_p or not n_u:
            return WordClassifier({}, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
        in_p, in_u = F.sum("kind") / n_p, F.sum(1 - F.col("kind")) / n_u
        both = (F.count("*") + 1) / (n_p + n_u + 2)
        distance = (in_p - in_u) / F.sqrt(both * (1 - both) * (1 / n_p + 1 / n_u))
        counted = sample.select("kind", F.explode("words").alias("word")).where("word != ''").groupBy("word")
        chosen = counted.agg(distance.alias("d"), F.sum("kind").alias("n")).where("n > 1 and d > 3").orderBy(F.desc("d"), "word").limit(most_words)
        words = [r["word"] for r in chosen.collect()]
        known = F.array_intersect("words", F.lit(words).cast("array<string>"))
        rows = sample.select("kind", known.alias("known")).collect()
    finally:
        sample.unpersist()
    column = {w: i for i, w in enumerate(words)}
    features = np.zeros((len(rows), len(words)))
    for row, found in enumerate(rows):
        features[row, [column[w] for w in found["known"]]] = 1
    kind = np.array([r["kind"] for r in rows])
    weights, bias = fit_risk(features[kind == 1], features[kind == 0], prior)
    return WordClassifier({w.encode(): float(x) for w, x in zip(words, weights)}, bias)


def score_toxicity(docs: DataFrame, classifier: WordClassifier, text: str = "text", out: str = "score") -> DataFrame:
    """Adds the probability that the whole text is toxic; null, empty and wordless texts score as text without telling words."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = built(shared, lambda x: x)
        return pa.array([own.score(t) for t in text_values(texts)], pa.float64())

    return docs.withColumn(out, score(F.col(text)))
