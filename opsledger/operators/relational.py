"""Small relational building blocks the jobs share: updates as new
snapshots, validity-interval filters, lookups with a default row, and set
operations with SQL's distinct semantics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, sets: Mapping[str, Column]) -> DataFrame:
    """Whole-table ``UPDATE .. SET .. WHERE``: a new snapshot where rows
    matching ``condition`` take the ``sets`` values."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def update_by_key(df: DataFrame, changes: DataFrame, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Keyed ``UPDATE``: rows of ``df`` whose keys appear in ``changes`` take
    its ``columns`` (NULLs included); other rows are kept. ``changes`` must
    hold at most one row per key."""
    marked = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                            F.lit(True).alias("_hit"))
    joined = df.join(marked, list(keys), "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in df.columns])


def valid_at(df: DataFrame, begin: str, end: str, as_of: dt.date) -> DataFrame:
    """Rows whose validity covers ``as_of``: ``date(begin) <= as_of`` and
    ``end`` NULL (open) or ``date(end) >= as_of``; both ends inclusive."""
    day = F.lit(as_of)
    return df.where((F.to_date(begin) <= day) & (F.col(end).isNull() | (F.to_date(end) >= day)))


def lookup_or_default(df: DataFrame, key: str, dim: DataFrame, dim_key: str,
                      default: str) -> DataFrame:
    """Left lookup where a NULL ``key`` looks up ``default`` instead, as one
    equi-join on ``coalesce(key, default)`` rather than an OR condition."""
    probe = df.withColumn("_lookup", F.coalesce(F.col(key), F.lit(default)))
    return probe.join(dim, probe["_lookup"] == dim[dim_key], "left").drop("_lookup")


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: positional union without duplicates."""
    return a.union(b).distinct()


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``EXCEPT``: distinct rows of ``a`` absent from ``b``, NULLs equal."""
    return a.subtract(b)
