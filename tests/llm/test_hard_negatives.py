from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import hard_negatives
from tidewatch.llm.hard_negatives import Best, grow, lifted, mine_hard_negatives, search

SCHEMA = "vec_id long, embedding array<float>, label int, part int, anchors string"


def rows_of(vectors, labels):
    return [(i, v, label, 3, "x") for i, (v, label) in enumerate(zip(vectors, labels))]


def plain(rows, every):
    """All products, sorted."""
    def good(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    usable = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label)
              for i, v, label, *_ in rows if i is not None and label is not None and good(v)}
    out = set()
    for a, (v, label) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (w, other) in usable.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            inside = [(s, i) for s, i, same in scores if not same and -30 * p <= -100 * s <= -90 * p][:10]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])
def test_equals_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "TREE", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    which = rng.integers(0, 6, 900)
    vectors = (centres[which] + spread * rng.normal(size=(900, 8))).round(1).tolist()
    vectors[10:30] = vectors[:20]  # ties
    rows = rows_of(vectors, ((which + (rng.random(900) < 0.2)) % 6).tolist())
    rows += [(5000, None, 1, 3, "x"), (5010, [1.0, None], 1, 3, "x"), (5020, [math.nan] * 8, 1, 3, "x"), (5030, [1.0] * 8, None, 3, "x"),
             (5040, [math.inf] * 8, 1, 3, "x"), (5050, [1.5, 0.5], 1, 3, "x"), (5060, [], 1, 3, "x"), (None, [1.0] * 8, 1, 3, "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, 10)


def test_clustered_vectors_are_passed_by():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(20, 16)) * 10, 200, axis=0) + 0.01 * rng.normal(size=(4000, 16))
    order, nodes = grow(lifted(points))
    assert sorted(order.tolist()) == list(range(4000))
    place = np.argsort(order)
    parents, centres, radii, starts, ends = map(np.array, zip(*nodes))
    tree = {"points": points[order], "ids": order, "labels": np.zeros(4000), "parents": parents, "centres": place[centres],
            "radii": radii, "starts": starts, "ends": ends}
    anchor = {"points": points[:1], "ids": np.array([0]), "labels": np.zeros(1)}
    best = Best(np.array([[-np.inf]]), np.array([[np.inf]]), 5)
    opened = search(tree, anchor, best, same=True)
    scores = points @ points[0]
    assert best.ids[0, 0].tolist() == [i for i in np.argsort(-scores) if i != 0][:5]
    assert opened < len(nodes) / 3


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_every_tree_meets_every_block_in_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK", 10)
    rng = np.random.default_rng(7)
    rows = rows_of(rng.normal(size=(400, 4)).round(2).tolist(), rng.integers(0, 3, 400).tolist())
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    assert {tuple(r) for r in got} == plain(rows, 10)


def test_anchors_are_not_broadcast_to_the_trees(spark):
    trees = spark.createDataFrame([], hard_negatives.TREE_COLUMNS)
    anchors = spark.createDataFrame([], "vec_id long, label long, vector array<double>, lows array<double>, highs array<double>")
    best = hard_negatives.best_rows(trees, anchors, 50, 2, 5, same=True)
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
