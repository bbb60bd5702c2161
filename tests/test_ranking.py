"""Numbering rows across partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewatch.functions.ranking import global_row_number


def test_many_rows_are_numbered_without_gaps_and_in_order(spark):
    rows = spark.range(0, 200_000, 1, 3).select("id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("score"))
    ranked = global_row_number(rows, [(F.col("score"), "desc"), (F.col("id"), "asc")], partitions=16)
    got = ranked.select("rank", "score", "id").orderBy("rank").toPandas()
    assert got["rank"].tolist() == list(range(1, 200_001))
    want = got.sort_values(["score", "id"], ascending=[False, True], kind="stable")
    assert want["id"].tolist() == got["id"].tolist()
