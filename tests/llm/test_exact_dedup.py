from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from rows import SPACES, documents, nothing
from tidewatch.llm.exact_dedup import bucket_directory, exact_duplicates


def plain(rows):
    """The same result from a dictionary of squeezed texts."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c for c in text or "" if c not in SPACES)].append((doc_id, text or ""))
    out = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out += [(d, keep, len(members), d == keep, hashlib.sha256(body.encode()).hexdigest()) for d, _ in members]
    return sorted(out, key=str)


@pytest.mark.parametrize("capacity", [1, 1000])
def test_equals_a_dictionary_of_texts(spark, capacity):
    docs = documents(spark)
    want = plain([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(map(tuple, exact_duplicates(docs, capacity).collect()), key=str) == want


def test_a_bucket_splits_until_its_entries_fit(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) AS key")
    slots = bucket_directory(keys, 100).collect()
    assert max(r.depth for r in slots) > 5
    buckets = defaultdict(int)
    of = {r.slot: r.bucket for r in slots}
    for r in keys.collect():
        buckets[of[(r.key % 2**64) >> 50]] += 1
    assert max(buckets.values()) <= 100


def test_no_rows(spark):
    assert exact_duplicates(nothing(spark)).collect() == []
