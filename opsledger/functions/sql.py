"""SQL-callable helpers for users who write Spark SQL directly."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``scale_value(value, pct)``: ``value * (1 + pct / 100)``
    computed exactly and rounded to a whole number, halves away from zero."""
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION scale_value(value INT, pct DECIMAL(10, 4))
        RETURNS INT
        RETURN CAST(ROUND(CAST(value AS DECIMAL(20, 0)) * (1 + pct / 100), 0) AS INT)
    """)
