from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from rows import documents, nothing
from tidewatch.llm import simhash
from tidewatch.llm.components import connected_components
from tidewatch.llm.simhash import near_duplicates, near_links


def plain_print(text, width=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ") if w]
    shingles = [words[i:i + width] for i in range(len(words) - width + 1)] or ([words] if words else [])
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(" ".join(s), 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def plain_roots(values, radius):
    """The least value of each value's group, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= radius:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def test_equals_all_pairs_on_documents(spark):
    docs = documents(spark)
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    prints = {t: plain_print(t) for _, t in texts}
    roots = plain_roots(set(prints.values()), 2)
    first = {}
    for doc_id, t in texts:
        if doc_id is not None:
            first[roots[prints[t]]] = min(doc_id, first.get(roots[prints[t]], doc_id))
    want = sorted((str(d), f"{prints[t]:016x}", first.get(roots[prints[t]])) for d, t in texts)
    got = sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in near_duplicates(docs).collect())
    assert got == want


@pytest.mark.parametrize(("tile", "radius"), [(4096, 2), (16, 2), (16, 0), (50, 5)])
def test_links_lose_nothing_also_in_crowded_parts(spark, monkeypatch, tile, radius):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(200)}
    for _ in range(3):  # chains of near neighbours around one value, which share most of their parts
        values |= {v ^ 1 << rng.randrange(64) for v in rng.sample(sorted(values), 60)}
    centre = rng.getrandbits(64)
    values |= {centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(150)}
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(near_links(prints, radius)).collect()}
    want = {}
    for v, root in plain_roots(values, radius).items():
        want.setdefault(root, set()).add(signed[v])
    got = {}
    for s in signed.values():
        got.setdefault(roots.get(s, s), set()).add(s)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (5, 5)], "x long, y long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 300)} | {1001: 1000}


def test_no_rows(spark):
    assert near_duplicates(nothing(spark)).collect() == []
