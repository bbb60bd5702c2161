"""Steps of the corpus pipeline: (spark, docs, tables_dir) -> the documents that go on.

All but the last return the columns of ``docs`` as they are, whatever other columns
there are. Ids are unique in the corpus; of rows that repeat an id, either all go on or
none. Null texts count as empty ones, of equal documents the operators' own rules choose
which stays, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import exact_dedup, mixing, packing, simhash, toxicity
from tidewatch.llm.common import fold, table
from tidewatch.llm.jobs import SEQUENCE_WORDS, SOURCE_WEIGHTS, TOXIC_FROM


def rows_by_id(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc`` beside its ``id``, so that no column's name can clash in a join."""
    return docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("doc"))


def without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents less those of which ``judged`` (``doc_id, kept``) keeps no row."""
    gone = judged.groupBy(F.col("doc_id").alias("gone")).agg(F.bool_or("kept").alias("any_kept")).filter("NOT any_kept")
    return rows_by_id(docs).join(gone, F.col("id").eqNullSafe(F.col("gone")), "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out texts that the toxicity classifier rejects."""
    learned = docs.filter(fold(F.col("doc_id"), 3) != 1)
    classifier = toxicity.train(learned, table(spark, tables_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), classifier) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, exact_dedup.exact_duplicates(docs).select("doc_id", "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs, width=3, radius=2)
    return without(docs, groups.select("doc_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``."""
    ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(ends, F.lit(1), count), "")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the training mix asks for.

    The document at which a source's budget ends is cut there.
    """
    taken = mixing.mix_sources(docs, SOURCE_WEIGHTS).groupBy(F.col("doc_id").alias("mixed")).agg(
        F.max(F.struct("copies", "part")).alias("take")).filter("take.copies > 0 OR take.part > 0")
    copies = F.array_repeat(F.lit(None).cast("int"), F.col("take.copies").cast("int"))
    cut = F.when(F.col("take.part") > 0, F.array(F.col("take.part").cast("int"))).otherwise(F.array().cast("array<int>"))
    mixed = rows_by_id(docs).join(taken, F.col("id").eqNullSafe(F.col("mixed"))).select(
        "doc", F.explode(F.concat(copies, cut)).alias("words"))
    text = F.when(F.col("words").isNull(), F.col("doc.text")).otherwise(first_words(F.col("doc.text"), F.col("words")))
    return mixed.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in training sequences; copies of a text never share one."""
    return packing.pack_documents(docs, SEQUENCE_WORDS, cluster=F.xxhash64(exact_dedup.squeezed(F.col("text"))))
