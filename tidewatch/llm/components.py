"""Connected components of a large graph, in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stage


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge's far end linked to the least neighbour of its near end (``a``), and the near end as well."""
    least = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    joined = edges.join(least, F.col("a") == F.col("hub"))
    return joined.withColumn("least", F.least("a", "least"))


def _stars(edges: DataFrame) -> DataFrame:
    """One round: link larger neighbours, then smaller ones, to the least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    small = _to_least(large)
    ends = F.explode(F.array("a", "b"))
    return small.select(ends.alias("a"), F.col("least").alias("b")).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that is not the least of its component.

    ``edges`` has two columns of numbers, in any direction and with repeats.
    Alternating large and small stars reach the result in a number of rounds that
    grows with the logarithm of the graph; each round's links are written to the
    shared folder, and one row per link is all that moves.
    """
    a, b = edges.columns
    links = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = stage(links, "links"), None
    while True:
        sign = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if sign == before or not sign[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, before = stage(_stars(links), "links"), sign
