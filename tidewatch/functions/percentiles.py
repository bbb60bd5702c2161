"""Exact percentiles of large groups without sorting a group in one task.

The value at a rank is found by narrowing: the values are counted in ordered
buckets, the bucket that holds the rank is kept, and its values are counted in
finer buckets, until few distinct values are left to look through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import run_dir


def magnitude(value: Column) -> Column:
    """A bucket per sign and power of two, in the order of the values."""
    size = F.floor(F.log2(F.abs(value))) + 1100  # the smallest 64-bit number is 2^-1074
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("long")


def values_at_ranks(counts: DataFrame, ranks: DataFrame, keys: list[str], most: int = 65536) -> DataFrame:
    """The value at each 0-based rank of each group: ``keys, rank, v``.

    ``counts`` (``keys, v, n``) says how often each finite value occurs, and is read
    several times, so pass stored rows. ``ranks`` has ``keys, rank``. No task sees more than ``most``
    values or buckets of a group and rank at once. Within one power of two, each
    step divides what is left by ``most``, so outliers cost no further steps.
    """
    each = [*keys, "rank"]
    left = counts.join(ranks, keys).withColumn("before", F.lit(0).cast("long"))
    bucket = magnitude(F.col("v"))
    while (left.groupBy(*each).agg(F.count("*").alias("values")).agg(F.max("values")).first()[0] or 0) > most:
        found = at_rank(left.groupBy(*each, "before", bucket.alias("bucket")).agg(
            F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")), each, "bucket")
        path = run_dir(counts.sparkSession, "percentile-buckets")
        found.select(*each, "before", "low", "high").write.parquet(path)
        left = counts.join(counts.sparkSession.read.parquet(path), keys).where(F.col("v").between(F.col("low"), F.col("high")))
        part = (F.col("v") - F.col("low")) / (F.col("high") - F.col("low"))
        bucket = F.when(F.col("high") > F.col("low"), F.floor(part * (most - 1))).otherwise(F.lit(0))
    return at_rank(left, each, "v").select(*each, "v")


def at_rank(counted: DataFrame, each: list[str], order: str) -> DataFrame:
    """The row of each group whose counts reach over ``rank``, with the count ``before`` it."""
    earlier = Window.partitionBy(*each).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (counted.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("n"))))


def percentiles(counts: DataFrame, keys: list[str], shares: dict[str, float], most: int = 65536) -> DataFrame:
    """Per group, one column for each share (0 to 1), interpolated between the closest ranks.

    ``<name>_value`` is the value at the lower of the two ranks, which always occurs in
    the group. ``counts`` is as in :func:`values_at_ranks`.
    """
    path = run_dir(counts.sparkSession, "value-counts")
    counts.select(*keys, "v", "n").write.parquet(path)
    counts = counts.sparkSession.read.parquet(path)
    places = counts.groupBy(*keys).agg(F.sum("n").alias("total")).select(*keys, *[
        (F.lit(float(share)) * (F.col("total") - 1)).alias(name) for name, share in shares.items()])
    ranks = places.select(*keys, F.explode(F.array_distinct(F.array(
        *[end(name).cast("long") for name in shares for end in (F.floor, F.ceil)]))).alias("rank"))
    found = values_at_ranks(counts, ranks, keys, most).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def columns(name: str) -> list[Column]:
        low, high = F.floor(name).cast("long"), F.ceil(name).cast("long")
        below, above = F.col("at")[low], F.col("at")[high]
        between = (high - F.col(name)) * below + (F.col(name) - low) * above
        return [F.when(low == high, below).otherwise(between).alias(name), below.alias(f"{name}_value")]

    return places.join(found, keys).select(*keys, *[c for name in shares for c in columns(name)])
