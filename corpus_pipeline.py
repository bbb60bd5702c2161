"""From a raw corpus to packed training sequences.

Each stage takes the documents that the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm import stages
from tidewatch.llm.common import stage, table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact dedup", stages.drop_exact_copies),
    ("near dedup", stages.drop_near_copies),
    ("source mix", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
