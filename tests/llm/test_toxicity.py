"""The rude words of these tests are made up, like all their texts."""

from __future__ import annotations

import random

import numpy as np

from rows import documents, nothing, prose
from tidewatch.llm.toxicity import fit_unlabelled, score_toxicity, train


def corpus(n):
    """Texts of random words; every eighth has a few rude ones."""
    rng = random.Random(9)
    out = []
    for i in range(n):
        words = prose(i, 60).split()
        if i % 8 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(["grobzark", "grobzarkly", "mumpfel"]))
        out.append((i, " ".join(words), int(i % 8 == 0)))
    return out


def test_finds_unseen_toxic_texts_and_leaves_clean_ones(spark):
    rows = corpus(1600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (5, None)], "doc_id long, toxic long")
    model = train(docs.filter("doc_id % 3 != 0"), labels)
    held = {r.doc_id: r.predicted for r in score_toxicity(docs, model).collect() if r.doc_id % 3 == 0}
    truth = {i: y for i, _, y in rows}
    assert sum(held[i] != truth[i] for i in held) <= 2
    assert score_toxicity(documents(spark), model).filter("score >= 0 AND score <= 1").count() == documents(spark).count()


def test_the_risk_uses_the_prior():
    rng = np.random.default_rng(0)
    toxic = np.stack([np.ones(500), rng.random(500) < 0.5], axis=1)
    mixed = np.stack([rng.random(3000) < 0.2, rng.random(3000) < 0.5], axis=1).astype(float)
    weights, bias = fit_unlabelled(toxic, mixed, 0.2)
    for other in (0, weights[1]):  # the first feature decides, whatever the second one says
        assert weights[0] + other + bias > 1 and other + bias < -1


def test_without_examples_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic long")
    model = train(documents(spark), labels)
    assert {r.predicted for r in score_toxicity(documents(spark), model).collect()} == {0}
    assert train(nothing(spark), labels).weights == {}
    assert score_toxicity(nothing(spark), model).collect() == []
