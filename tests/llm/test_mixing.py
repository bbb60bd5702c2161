from __future__ import annotations

from collections import defaultdict

import pytest

from rows import documents, nothing, prose
from tidewatch.llm.mixing import mix_sources


def targets(sizes, weights, limit=3.0):
    """Shares by weight, the excess over the limit handed on until nobody is above it."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > limit * sizes[s] + 1e-9]
        if not over:
            return {**capped, **share}
        capped |= {s: limit * sizes[s] for s in over}


@pytest.mark.parametrize("weights", [[1, 2, 3], [1, 100], [1]])
def test_budgets_are_met_and_shares_are_right(spark, weights):
    texts = [prose(i, 5 + i * 7 % 50) for i in range(300)] + [None, ""]
    docs = documents(spark, texts)
    rows = mix_sources(docs, weights).collect()
    assert len(rows) == docs.count()
    sizes, taken, cut = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        cut[r.source] += r.part > 0
        assert r.taken == r.copies * r["size"] + r.part <= 3 * r["size"]
    want = targets(sizes, weights)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for source, n in taken.items():
        assert want[source] - 1 - 1e-6 <= n <= want[source] + 1e-6 and cut[source] <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7), weights).collect()))


def test_odd_rows(spark):
    docs = documents(spark)
    assert mix_sources(docs, [1, 2]).count() == docs.count()
    assert mix_sources(nothing(spark), [1, 2]).collect() == []
    assert {r.taken for r in mix_sources(documents(spark, ["", None]).filter("text != 'no id'"), [1]).collect()} == {0}
