"""Finding toxic texts from confirmed examples and unlabelled text.

Labels say which documents are toxic for a few only, so the classifier learns from
positive and unlabelled documents. Unlabelled text is a mixture: a known share of
it, the class prior, is toxic. The risk on clean text is therefore the risk on
unlabelled text less the prior's share of the risk on toxic text, and it is never
allowed below zero, which would mean that the model has learned single documents.

A document's features are the beginnings of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import whole

#: Lengths, in bytes, of the word beginnings that serve as features.
STEMS = (4, 6, 8)
#: Everything below 128 that is neither a letter nor a digit parts words.
SPLIT = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def features(text: bytes) -> set[bytes]:
    """The beginnings of the words of a lower-case UTF-8 text."""
    words = set(text.translate(SPLIT).split())
    return set().union(*({w[:n] for w in words} for n in STEMS))


@dataclass
class Classifier:
    """Weights of features, and the score without any of them."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        """How likely the text is toxic, from 0 to 1."""
        total = self.bias + sum(map(self.weights.__getitem__, sorted(self.weights.keys() & features(text))))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_unlabelled(toxic: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05,
                   decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk; the arrays hold a 0/1 row per document."""
    weights, bias = np.zeros(toxic.shape[1]), float(np.log(prior / (1 - prior)))
    mean, square, late = (np.zeros(len(weights) + 1) for _ in range(3))

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def slope(rows: np.ndarray, by_score: np.ndarray) -> np.ndarray:
        return np.append(by_score @ rows, by_score.sum()) / len(rows)

    for step in range(1, steps + 1):
        on_toxic, on_mixed = toxic @ weights + bias, mixed @ weights + bias
        clean_risk = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_toxic).mean()
        clean = slope(mixed, sigmoid(on_mixed)) - prior * slope(toxic, sigmoid(on_toxic))
        gradient = prior * slope(toxic, sigmoid(on_toxic) - 1) + (clean if clean_risk > 0 else 0)
        gradient[:-1] += decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        change = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
        if 2 * step > steps:  # steps swing about the bound of the risk, so the later ones are averaged
            late += np.append(weights, bias) / (steps - steps // 2)
    return late[:-1], float(late[-1])


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_mixed: int = 6000,
          most_features: int = 1500) -> Classifier:
    """Fit a classifier on ``docs`` (``doc_id, text``), of which ``labels`` (``doc_id, toxic``) marks some as toxic.

    It learns from at most ``most_toxic`` confirmed examples and ``most_mixed``
    documents taken without regard to labels, both chosen by a hash of the id. The
    class prior is the toxic share of the labelled documents. Of the features, the
    ``most_features`` that best part the two samples are kept, and no more than ten
    for each confirmed example. Without toxic examples every text scores 0.
    """
    marked = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = docs.select("doc_id").distinct().join(marked, "doc_id", "left")
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return Classifier({}, -30.0)
    order = F.xxhash64("doc_id")
    chosen = (known.filter("toxic = 1").orderBy(order).limit(most_toxic).select("doc_id", F.lit(True).alias("confirmed"))
              .unionByName(known.orderBy(order).limit(most_mixed).select("doc_id", F.lit(False).alias("confirmed"))))
    stems = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(features(t))), "array<binary>")
    sample = (docs.select("doc_id", F.lower(whole(F.col("text"))).cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id")  # at most most_toxic + most_mixed ids
              .select("doc_id", "confirmed", stems("text").alias("stems"))).persist()
    n_toxic, n_mixed = sample.agg(F.count_if("confirmed"), F.count_if(~F.col("confirmed"))).first()
    seen = (sample.select("confirmed", F.explode("stems").alias("stem")).groupBy("stem")
            .agg(F.count_if("confirmed").alias("toxic"), F.count_if(~F.col("confirmed")).alias("mixed")))
    gap = F.col("toxic") / n_toxic - F.col("mixed") / n_mixed
    spread = F.sqrt((F.col("toxic") + F.col("mixed")) / (n_toxic + n_mixed) + 1e-4)
    best = seen.filter("toxic >= 3").orderBy((F.abs(gap) / spread).desc(), "stem").limit(min(most_features, 10 * n_toxic))
    kept = [bytes(r.stem) for r in best.collect()]
    at = {stem: i for i, stem in enumerate(kept)}
    held = F.pandas_udf(lambda lists: lists.map(lambda stems: [at[bytes(s)] for s in stems if bytes(s) in at]), "array<int>")
    rows = sample.select("doc_id", "confirmed", held("stems").alias("held")).orderBy("confirmed", "doc_id").collect()
    sample.unpersist()
    table = np.zeros((len(rows), len(kept)), np.float32)
    for i, row in enumerate(rows):
        table[i, row.held] = 1
    confirmed = np.array([r.confirmed for r in rows])
    weights, bias = fit_unlabelled(table[confirmed], table[~confirmed], min(prior, 0.99))
    return Classifier(dict(zip(kept, weights.tolist())), bias)


def toxicity(text: Column, classifier: Classifier) -> Column:
    """The score of a text, from 0 to 1; null counts as empty."""
    scores = F.pandas_udf(lambda texts: pd.Series([classifier.score(t) for t in texts], dtype=float), "double")
    return scores(F.lower(whole(text)).cast("binary"))


def score_toxicity(docs: DataFrame, classifier: Classifier, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` (1 from the threshold on) of every row.

    Null and empty texts get the score of a text without features; repeated rows
    are each returned; an empty table gives an empty result.
    """
    scored = docs.select("doc_id", toxicity(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
