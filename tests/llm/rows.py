"""Made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, lang string, size double, score string, key int"
SPACES = " \t\n\x0b\x0c\r"


def prose(seed: int, n: int) -> str:
    """Random words that mean nothing."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(1, 9))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, other scripts, characters beyond 16 bits, copies, and one very long text."""
    return [None, "", " \t\n", "word", "Ünï çödé 漢字 \U0001f600 x y", "a b  c\td\ne", "abcde", prose(1, 40),
            prose(1, 40), prose(1, 40).replace(" ", "\n "), prose(2, 20000), "x" * 5000, *[prose(s, 30) for s in range(3, 20)]]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """The texts as documents, with columns whose names clash with those that operators make, and a repeated row."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", None, 1.5, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:4] + [(None, "no id", None, None, None, None, None)], SCHEMA)


def nothing(spark: SparkSession) -> DataFrame:
    """Documents without rows."""
    return spark.createDataFrame([], SCHEMA)
