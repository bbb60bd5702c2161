"""Numbering rows in a total order without gathering them in one task.

A window with no partition key (or a low-cardinality one) sorts every row in
a single task.  Here the rows are range-partitioned on the order, numbered
within each partition, and shifted by the number of rows in the partitions
before it: a table with one row per partition, which is what gets broadcast.
The partitioned rows are written once and read for both, since another
range partitioning of the same rows could draw other bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import run_dir

DIRECTIONS = {
    "asc": lambda c: c.asc_nulls_first(),
    "asc_nulls_last": lambda c: c.asc_nulls_last(),
    "desc": lambda c: c.desc_nulls_last(),
    "desc_nulls_first": lambda c: c.desc_nulls_first(),
}


def global_row_number(df: DataFrame, order: list[tuple[Column, str]], name: str = "rank",
                      partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order``, a list of
    (expression, direction) with direction one of ``DIRECTIONS``.  Tables of
    more than 2^31 rows need ``dtype="long"``.

    ``order`` must be total (end with a unique key) for the numbering to be
    deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *[expr.alias(k) for (expr, _), k in zip(order, keys)])
    sort = [DIRECTIONS[d](F.col(k)) for (_, d), k in zip(order, keys)]
    path = run_dir(df.sparkSession, "ranked")
    keyed.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*sort)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast(dtype)).drop(
        "_pid", "_local", "_off", *keys)
