"""Tables for SQL users: raw tables as views and idempotent output tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from opsledger.sources.tables import SCHEMAS, read_table


def register_views(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> list[str]:
    """Expose raw tables of ``folder`` as temporary views under their names,
    read with their declared schemas, so they can be queried with SQL."""
    done = []
    for name in names or SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
        done.append(name)
    return done


def create_tables(spark: SparkSession, schemas: Mapping[str, T.StructType], location: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` for each output table, stored as
    Parquet below ``location``; existing tables are left as they are."""
    for name, schema in schemas.items():
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=f"{location}/{name}", source="parquet",
                                      schema=schema)


def reset(spark: SparkSession, names: Iterable[str]) -> None:
    """``DROP TABLE IF EXISTS`` for each name (the table's files stay, as
    the catalog entry only points at them)."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` at ``path`` as table ``name``, in ``buckets`` sorted buckets by ``key``, and return the table.

    A lookup by ``key`` then reads one bucket, and tables with equally many buckets join on it
    without a shuffle. Rows are gathered per bucket first, so there is one file for each.
    """
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
