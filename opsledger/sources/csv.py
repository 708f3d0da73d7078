"""Typed CSV loading for flat exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def load_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_token: str = "null", delimiter: str = ",", multi_line: bool = False) -> DataFrame:
    """Read a CSV export with a header and a declared schema.

    The text ``null_token`` reads as NULL and a malformed row fails the load
    instead of being dropped or turned into NULLs. Quotes inside text are doubled. With
    ``multi_line`` text may hold line breaks, and one task reads each file.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", null_token)
            .option("delimiter", delimiter)
            .option("mode", "FAILFAST")
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False)
            .csv(path))
