from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from rows import documents, nothing
from tidewatch.llm.packing import pack_documents, place


def test_every_placement_is_the_tightest_compatible_bin():
    rng = np.random.default_rng(3)
    for _ in range(20):
        sizes = np.sort(rng.integers(0, 60, 300))[::-1]
        marks = [(1 << int(s), 1 << int(10 + c) if c < 5 else 0) for s, c in rng.integers(0, 10, (300, 2))]
        number, start, used = place(sizes, marks, 100)
        bins = {}  # number -> room and bitmap, as a scan of all of them sees it
        for size, (source, cluster), chosen, at in zip(sizes.tolist(), marks, number.tolist(), start.tolist()):
            source, cluster = (source, cluster) if size else (0, 0)
            for forbidden in (source | cluster, cluster):
                fits = [room for room, held in bins.values() if room >= size and not held & forbidden]
                if fits:
                    break
            room, held = bins.get(chosen, (100, 0))
            assert room == min(fits, default=100) and (chosen in bins) == bool(fits) and at == 100 - room
            assert not held & cluster
            bins[chosen] = room - size, held | source | cluster
        assert used == len(bins)


def test_short_texts_of_one_source_fill_their_sequences(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 3 = 0, '', repeat('word ', 40 + id % 20)) AS text", "'s' AS source")
    held = defaultdict(int)
    for r in pack_documents(docs, 1000, cluster=F.col("text")).collect():
        held[r.bin_id] += r["size"]
    assert min(held.values()) > 0


def test_one_source_without_copies_fills_nine_tenths(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 3 = 0, '', repeat('word ', 40 + id % 20)) AS text", "'s' AS source")
    held = defaultdict(int)
    for r in pack_documents(docs, 1000).collect():
        held[r.bin_id] += r["size"]
    assert min(held.values()) > 0 and sum(held.values()) >= 900 * len(held)


def test_every_word_is_placed_once_and_copies_never_meet(spark):
    docs = documents(spark)
    rows = pack_documents(docs, 64, cluster=F.col("text")).collect()
    words = defaultdict(int)
    bins = defaultdict(list)
    for r in rows:
        words[r.doc_id] += r["size"]
        bins[r.bin_id].append(r)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, text in texts.items():
        assert words[doc_id] == len((text or "").replace(" ", "_").split()) * (2 if doc_id == 3 else 1)
    for held in bins.values():
        held.sort(key=lambda r: (r.bin_start, r["size"]))
        assert all(a.bin_start + a["size"] <= b.bin_start for a, b in zip(held, held[1:]))
        assert held[-1].bin_start + held[-1]["size"] <= 64
        copies = [texts[r.doc_id] for r in held if r["size"]]
        assert len(copies) == len(set(copies))


def test_no_rows(spark):
    assert pack_documents(nothing(spark), 64).collect() == []
