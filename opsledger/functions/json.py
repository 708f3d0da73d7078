"""JSON text as rows and exact values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_AND_BEFORE = rf'\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def quote_numbers(json: Column) -> Column:
    """The JSON text with every number as a string, digit by digit.

    Parsed as text, ``1050.50`` then stays ``1050.50``, while Spark itself would write it anew as
    ``1050.5``. Numbers inside strings are left alone.
    """
    return F.regexp_replace(json, _NUMBER_AND_BEFORE, '$1"$2"')


def array_rows(df: DataFrame, json_col: str, element: str, order_col: str, pos_col: str = "pos") -> DataFrame:
    """One row per object of the JSON arrays in ``json_col``, with the fields of the DDL schema ``element``.

    ``pos_col`` orders rows across arrays: first by ``order_col``, then by place in the array. A text
    that isn't such an array fails the job; null and empty arrays have no rows.
    """
    parsed = F.from_json(json_col, f"array<struct<{element}>>", {"mode": "FAILFAST"})
    return df.select(order_col, F.posexplode(parsed).alias("_place", "_item")) \
        .select(F.struct(order_col, F.col("_place").alias("place")).alias(pos_col), "_item.*")
