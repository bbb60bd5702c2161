from __future__ import annotations

import tempfile
from collections import Counter

from rows import documents, nothing, prose
from tidewatch.llm import stages


def tables(spark):
    """A folder with made-up labels."""
    folder = tempfile.mkdtemp()
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id long, quality long, toxic long")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_step_takes_effect_and_keeps_the_columns(spark):
    texts = [prose(i, 50) + (" grobzark mumpfel" if i % 4 == 0 else "") for i in range(100)]  # every fourth is rude
    texts += [prose(1, 50), prose(2, 50) + "\n", None, ""]
    folder, docs = tables(spark), documents(spark, texts)
    clean = stages.drop_toxic(spark, docs, folder)
    ids = {r.doc_id for r in clean.collect()}
    assert not any(i % 4 == 0 and i < 100 for i in ids if i is not None) and len(ids) >= 75
    single = stages.drop_exact_copies(spark, clean, folder)
    left = {r.doc_id for r in single.collect()}
    assert 1 in left and 100 not in left and len(left & {2, 101}) == 1 and len(left & {102, 103}) == 1
    near = stages.drop_near_copies(spark, single, folder)
    mixed = stages.mix(spark, near, folder)
    for step in (clean, single, near, mixed):
        assert step.schema.names == docs.schema.names
    packed = stages.pack(spark, mixed, folder)
    copies = Counter(r.doc_id for r in mixed.collect())
    assert Counter(r.doc_id for r in packed.collect()) == copies and max(copies.values()) <= 4


def test_columns_of_any_name(spark):
    names = ["gone", "id", "doc", "mixed", "take", "words", "any_kept", "kept", "copies", "size2"]
    docs = documents(spark, [prose(i, 50) for i in range(8)] * 2).selectExpr("*", *[f"'x' AS {n}" for n in names])
    for step in (stages.drop_exact_copies, stages.drop_near_copies, stages.mix):
        docs = step(spark, docs, "")
        assert docs.columns[-len(names):] == names and {r[-len(names):] for r in docs.collect()} == {("x",) * len(names)}


def test_a_text_is_cut_at_the_end_of_a_word(spark):
    text = "  one\ttwo \n three four "
    rows = spark.createDataFrame([(text, n) for n in (1, 2, 3, 4)], "t string, n int")
    assert [r[0] for r in rows.select(stages.first_words(rows.t, rows.n)).collect()] == [
        "  one", "  one\ttwo", "  one\ttwo \n three", "  one\ttwo \n three four"]


def test_no_rows(spark):
    folder, docs = tables(spark), nothing(spark)
    for step in (stages.drop_toxic, stages.drop_exact_copies, stages.drop_near_copies, stages.mix, stages.pack):
        assert step(spark, docs, folder).collect() == []
