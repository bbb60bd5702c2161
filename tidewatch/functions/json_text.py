"""Strict parsing of JSON text.

Spark's parser stops after the first value of a text and accepts what follows it.
Here the text is put into an array before a last, empty element: both are there
only if the text is exactly one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false"}
RAW_LIST = T.ArrayType(T.StringType())


def with_json(df: DataFrame, text: str, schema: T.StructType | T.ArrayType, name: str) -> DataFrame:
    """Add column ``name``: the text as one JSON object or array of the schema, or null if it is none."""
    opens, empty = (r"^\s*\{", "{}") if isinstance(schema, T.StructType) else (r"^\s*\[", "[]")
    both = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(f",{empty}]")), T.ArrayType(schema), STRICT)
    df = df.withColumn(name, F.when(F.col(text).rlike(opens), both))
    return df.withColumn(name, F.when(F.size(name) == 2, F.get(name, F.lit(0))))
