"""Exact duplicates through an extendible-hash index.

Every text, without its white space, has a 64-bit hash. The index has one entry
per hash, and a directory of hash prefixes says which bucket an entry is in. A
bucket that holds more entries than fit is split by one more bit, and the
directory doubles when a bucket needs more bits than it has. Buckets are
contiguous ranges of the hash and each has one owner task. Entries whose texts
share a hash are chained: their bytes are compared, and each different text
becomes one link of the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import SPACES, stage, whole

MAX_DEPTH = 14
LANES = 16


def squeezed(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.translate(whole(text), " " + SPACES, "")


def prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash, as a number."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(entries: DataFrame, capacity: int) -> DataFrame:
    """The directory: ``slot`` (prefix of MAX_DEPTH bits) to ``bucket`` (its first slot) and ``depth``.

    Counting the entries under every prefix length at once gives the state after
    all doublings: a bucket is the shortest prefix with at most ``capacity``
    entries. At most 2**MAX_DEPTH slots, whatever the size of the input.
    """
    slots = entries.groupBy(prefix(F.col("key"), MAX_DEPTH).alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    first = F.expr(f"shiftleft(shiftright(slot, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)")
    fits = (levels.groupBy(first.alias("bucket"), "depth").agg(F.sum("n").alias("n"), F.collect_list("slot").alias("s"))
            .filter((F.col("n") <= capacity) | (F.col("depth") == MAX_DEPTH)))
    return (fits.select(F.explode("s").alias("slot"), "depth", "bucket").groupBy("slot")
            .agg(F.min(F.struct("depth", "bucket")).alias("b")).select("slot", "b.bucket", "b.depth"))


def exact_duplicates(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """One row per row of ``docs``: which document stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when they have the same bytes without white space. Of equal texts the one with
    the most characters stays, then the smallest id (a null id last). Null and
    empty texts are equal to each other. Rows that repeat the id that stays are
    all marked as kept. An empty table gives an empty result.
    """
    text = F.col("text")
    entries = stage(docs.select("doc_id", F.length(whole(text)).alias("chars"), squeezed(text).alias("body"))
                    .select("doc_id", "chars", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("sha")),
                    "dedup-entries")
    counted = entries.groupBy("key").agg(F.count("*").alias("n"))
    directory = F.broadcast(bucket_directory(counted, capacity))  # at most 2**MAX_DEPTH rows
    index = stage(counted.join(directory, prefix(F.col("key"), MAX_DEPTH) == F.col("slot"))
                  .select("bucket", "key", "n").repartition("bucket").sortWithinPartitions("bucket", "key"),
                  "dedup-index")

    # Bytes are compared only where a hash occurs more than once. The rows of a hash
    # are spread over lanes, each of which sends one row per different text to the owner.
    shared = index.filter("n > 1").select("bucket", F.col("key").alias("shared_key"),
                                          F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("shared_lane"))
    rank = F.struct(F.length(whole(text)).alias("chars"), F.col("doc_id").isNotNull().alias("has_id"),
                    (-F.col("doc_id")).alias("low"))
    chains = (docs.select(squeezed(text).alias("body"), rank.alias("rank"),
                          F.pmod(F.xxhash64("doc_id", text), F.lit(LANES)).cast("int").alias("lane"))
              .withColumn("key", F.xxhash64("body"))
              .join(shared, (F.col("key") == F.col("shared_key")) & (F.col("lane") == F.col("shared_lane")))
              .groupBy("bucket", "key", "body").agg(F.count("*").alias("group_size"), F.max("rank").alias("rank"))
              .withColumn("sha", F.sha2("body", 256)).drop("body").repartition("bucket"))
    links = (chains.groupBy("bucket", "key", "sha")
             .agg(F.count("*").alias("texts"), F.first("group_size").alias("group_size"), F.first("rank").alias("rank"))
             .select(F.col("key").alias("link_key"), F.col("sha").alias("link_sha"), "group_size",
                     (-F.col("rank.low")).alias("keep"),
                     F.assert_true(F.col("texts") == 1, "two texts share both digests").alias("told_apart")))
    found = entries.join(links, (F.col("key") == F.col("link_key")) & (F.col("sha") == F.col("link_sha")), "left")
    alone = F.col("link_key").isNull()
    return (found.filter("told_apart IS NULL")
            .withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")))
