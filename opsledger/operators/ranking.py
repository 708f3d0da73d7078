"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each partition by ``order`` (which must end in a
    unique tie-breaker). The ``row_number() <= n`` filter is planned as a
    window group limit, so each task keeps only its local top n before the
    shuffle and a hot group cannot overload one task."""
    w = Window.partitionBy(*partition_cols).orderBy(*order) if partition_cols \
        else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
