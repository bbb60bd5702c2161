from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rows import SPACES, documents, nothing, prose
from tidewatch.llm.language_model import estimates, learn_weights, score_texts


def split(text):
    text = "".join(" " if c in SPACES else c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in text.split(" ") if w] + ["\n"]


def test_counts_and_base_equal_plain_ones_and_the_model_predicts_better(spark):
    vocabulary = prose(0, 3000).split()
    texts = [" ".join(vocabulary[(i * i * 7 + j * j) % (40 + 30 * (j % 90))] for j in range(200)) for i in range(150)]
    docs = documents(spark, [None, "", "Ü Word", *texts])
    known = F.coalesce("doc_id", F.lit(0))
    rows = docs.collect()
    counts = Counter(w for r in rows if (r.doc_id or 0) % 7 != 2 for w in split(r.text))
    size = math.log10(sum(counts.values()) + len(counts) + 1)
    want = sorted((str(r.doc_id), len(split(r.text)), sum(w in counts for w in split(r.text)),
                   round(sum(math.log10(counts[w] + 1) - size for w in split(r.text)), 6)) for r in rows)
    got = score_texts(docs, known % 7 != 2, known % 7 == 3).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    held = [r for r in got if (r.doc_id or 0) % 7 == 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 and r.train_tokens == sum(counts.values()) for r in got)


def test_probabilities_add_up_to_one():
    texts = [split(prose(i % 9, 300)) for i in range(30)]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip(["\n", *t], t))
    weights = np.array([0.4, 0.3, 0.2, 0.1])
    for before in [*list(words)[::50], "\n", "never seen"]:
        each = [*words, "unknown"]
        parts = estimates(np.array([pairs[before, w] for w in each]), np.full(len(each), words[before]),
                          np.array([words[w] for w in each]), sum(words.values()), len(words))
        assert abs(sum(p.sum() * w for p, w in zip(parts, weights)) - 1) < 1e-9


def test_rare_words_are_known_by_their_neighbours(spark):
    """Every word here is equally rare, so only the pairs tell the order of a text from a shuffled one."""
    runs = [[f"w{run}x{i}" for i in range(20)] for run in range(100)]
    texts = [" ".join(runs[i % 100]) for i in range(600)]
    mixed = [" ".join(runs[(run + i) % 100][i] for i in range(20)) for run in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:100] + mixed)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 600, F.col("doc_id") >= 500).collect()}
    assert all(score[600 + i] > score[700 + i] + 10 for i in range(100))


def test_weights_follow_what_predicts_the_held_out_counts():
    parts = np.array([[0.9, 0.1], [0.1, 0.9]])
    assert learn_weights(parts, np.array([100, 0]))[0] > 0.95
    assert abs(learn_weights(parts, np.array([50, 50]))[0] - 0.5) < 0.01


def test_no_rows(spark):
    docs = nothing(spark)
    assert score_texts(docs, F.lit(True), F.lit(False)).collect() == []
