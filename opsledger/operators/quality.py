"""Data-quality rules as aggregations.

Declared constraints (NOT NULL, CHECK, UNIQUE, foreign keys, domains) become
counts of offending rows or keys. Row rules over one table are evaluated in a
single pass; key rules use a grouped count and foreign keys an anti-join.
NULL passes uniqueness and foreign-key rules, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "rule string, violations bigint"


def count_where(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: the number of rows of ``df`` where its condition holds."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                      for i, cond in enumerate(rules.values())])
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)") \
        .select(F.col("rule"), F.col("violations").cast("long"))


def duplicated_keys(df: DataFrame, keys: Sequence[str], rule: str,
                    distinct_on: Sequence[str] | None = None) -> DataFrame:
    """One row: how many non-NULL key values occur in more than one row
    (or with more than one distinct ``distinct_on`` value)."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    if distinct_on:
        grouped = present.groupBy(*keys).agg(
            F.count_distinct(*[F.col(c) for c in distinct_on]).alias("_n"))
    else:
        grouped = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.count_if(F.col("_n") > 1).cast("long").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def orphan_rows(df: DataFrame, key: str, ref: DataFrame, ref_key: str, rule: str) -> DataFrame:
    """One row: how many rows of ``df`` have a non-NULL ``key`` absent from ``ref``."""
    targets = ref.select(F.col(ref_key).alias("_ref")).distinct()
    orphans = df.where(F.col(key).isNotNull()).join(targets, F.col(key) == F.col("_ref"),
                                                    "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def rule_report(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack per-rule counts into one ``(rule, violations)`` report."""
    return reduce(lambda a, b: a.unionByName(b), [p.select("rule", "violations") for p in parts])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` of every table."""
    return reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()])
