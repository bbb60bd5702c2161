from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from rows import SPACES, documents, nothing, odd_texts, prose
from tidewatch.llm.quality import judge_quality, likelihood_ratios


def split(text):
    for c in SPACES:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def plain(text):
    """The counts, one by one."""
    text = text or ""
    w = split(text)
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    n = Counter(windows)
    repeated = {j for i, x in enumerate(windows) if n[x] > 1 for j in range(i, i + 8)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        again += bool(split(line)) and line in seen
        seen.add(line)
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), again, len(repeated),
            len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_counts_equal_plain_ones(spark):
    block = prose(3, 12)
    texts = odd_texts() + ["\n".join([block, "x $$", block, "", "", prose(4, 30), block]), "a " * 50, "b " * 9, "c " * 8,
                           prose(5, 9) + " " + prose(5, 9), prose(6, 100) + " " + prose(6, 20)]
    docs = documents(spark, texts)
    rows = judge_quality(docs, likelihood_ratios(docs, docs.filter("doc_id < 5")), -0.5).collect()
    want = sorted((str(r.doc_id), *plain(r.text)) for r in docs.collect())
    assert sorted((str(r.doc_id), *r[1:7]) for r in rows) == want
    assert all(r.kept == (not r.base_failed and r.score >= -0.5) for r in rows)


def test_score_is_the_mean_log_ratio(spark):
    good, bad = prose(1, 200), "SPAM!! " * 200
    docs = spark.createDataFrame([(1, good), (2, bad), (3, good + " new"), (4, "SPAM!! SPAM!!")], "doc_id long, text string")
    ratios = likelihood_ratios(docs, docs.filter("doc_id = 1"), smoothing=1e-4)
    score = {r.doc_id: r.score for r in judge_quality(docs, ratios, 0).collect()}
    assert score[1] > 0.3 and score[3] > 0.3 and score[2] < -1
    # One word and one pair of it, seen 202 and 200 times in all and never in the trusted text.
    word, pair = (math.log(1e-4 / (n + 1e-4)) for n in (202, 200))
    assert abs(score[4] - (2 * word + pair) / 3) < 1e-9


def test_many_good_terms_do_not_hide_junk(spark):
    """750 trusted texts with 1.5 million different terms, and ten texts of the same other words (all made up)."""
    name = F.when(F.col("id") < 750, F.col("id")).otherwise(-1)
    docs = spark.range(760).select(F.col("id").alias("doc_id"), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(1000)), lambda i: F.hex(F.xxhash64(name, i))), " ").alias("text"))
    rows = judge_quality(docs, likelihood_ratios(docs, docs.filter("doc_id < 750")), -0.5).collect()
    assert all(r.kept == (r.doc_id < 750) for r in rows)


def test_no_rows_or_no_trusted_text(spark):
    docs = documents(spark)
    assert {r.score for r in judge_quality(docs, likelihood_ratios(docs, nothing(spark)), 0).collect()} == {0.0}
    assert judge_quality(nothing(spark), likelihood_ratios(nothing(spark), nothing(spark)), 0).collect() == []
