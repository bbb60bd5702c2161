"""Mixing sources to target weights.

Every source gets a budget of words. Its documents are put in a random but
repeatable order (a hash of the id), and the mix takes them from the front
until the budget is spent, going through the source again when it is larger
than the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import stage, words

RANGES = 4096


def source_targets(sizes: DataFrame, weights: list[float], max_epochs: float = 3.0) -> DataFrame:
    """Per source its size and its target share of all words.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in
    code-point order (null last) take the weights in turn. A target stops at
    ``max_epochs`` times the source's size; what is cut off is shared out among
    the others by weight. That is a water level: with sources ordered by
    ``cap / weight``, the level is what the uncapped ones must reach so that all
    targets add up to all words.
    """
    nth = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    by_cap = Window.orderBy("limit", F.col("source").asc_nulls_last())
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (nth + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("limit", F.col("cap") / F.col("weight")))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_sources(docs: DataFrame, weights: list[float], size: Column | None = None, max_epochs: float = 3.0,
                seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies, part, taken``:
    ``copies`` is the number of times the whole document is taken, ``part`` the number of
    words of one more copy, which the end of the budget cuts short (else 0), and ``taken``
    all its words in the mix. ``size`` defaults to the number of words. A source's
    taken words are its target, rounded down.

    A source is cut into ranges of the hash key. Word counts per range give every
    range its start in the source, and a running sum inside the range does the
    rest, so no task holds a whole source. Null sources form one source; null and
    empty texts have size 0 and are taken along for no words; repeated rows count
    each time; an empty table gives an empty result. Other columns are ignored, whatever their names.
    """
    size = F.size(words(F.col("text"))).cast("long") if size is None else size.cast("long")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = stage(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"),
                              key.alias("key")).withColumn("range", F.pmod(F.shiftright("key", 32), F.lit(RANGES))),
                  "mix-sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights,
                             max_epochs)
    cuts = (ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
            .select(F.col("r.source").alias("cut_source"), F.col("range").alias("cut_range"), "range_start",
                    "source_size", "target"))
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(cuts, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("range") == F.col("cut_range"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    rest = F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))
    fits = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("range_start") - F.col("before")))
    whole = (F.col("rest") > 0) & (F.col("range_start") + F.col("before") + F.col("size") <= F.col("rest"))
    return (placed.withColumn("epochs", epochs).withColumn("rest", rest).withColumn("fits", fits)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") + F.when(whole, 1).otherwise(0)).cast("long").alias("copies"),
                    F.when(whole, 0).otherwise(F.col("fits")).cast("long").alias("part"),
                    (F.col("epochs") * F.col("size") + F.col("fits")).cast("long").alias("taken")))
