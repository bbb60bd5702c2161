"""Helpers shared by the corpus operators: words, folds and staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import run_dir

SPACES = "\t\n\x0b\x0c\r"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole(text: Column) -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The text's words: runs without space, tab, line feed, vertical tab, form feed or return."""
    return F.array_remove(F.split(F.translate(whole(text), SPACES, " " * len(SPACES)), " "), "")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds (null id: fold of '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to a new folder of the shared work folder and read them back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
