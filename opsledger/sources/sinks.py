"""Table layouts: clustered files, and updates that rewrite only the partitions they touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.operators.relational import update_by_key

BUCKET = "bucket"


def write_partitioned(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Store ``df`` at ``path`` in ``buckets`` partitions by a hash of ``key``, for :func:`update_partitions`."""
    df.withColumn(BUCKET, F.pmod(F.hash(key), F.lit(buckets))).repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)


def update_partitions(spark: SparkSession, path: str, changes: DataFrame, key: str, columns: Sequence[str], buckets: int) -> int:
    """Keyed update of the table that :func:`write_partitioned` stored at ``path``.

    Only partitions that hold a key of ``changes`` are read and rewritten; the files of all others
    stay as they are. ``changes`` has at most one row per key. Returns the number of partitions touched.
    """
    touched = [r[0] for r in changes.select(F.pmod(F.hash(key), F.lit(buckets))).distinct().collect()]      # at most one per partition
    if touched:
        old = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
        update_by_key(old, changes, [key], columns).repartition(BUCKET).write.partitionBy(BUCKET) \
            .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return len(touched)


def write_clustered(df: DataFrame, path: str, partition_col: str, cluster_col: str,
                    order_col: str, files_per_partition: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col`` with rows of one
    ``cluster_col`` value stored together and in ``order_col`` order.

    Range partitioning on (partition, cluster, order) keeps one key's rows in
    consecutive files, while the trailing order column lets a key that holds a
    large share of the rows span several tasks instead of one. Parquet min/max
    statistics then let lookups by key or by order range skip most row groups.
    """
    spark = df.sparkSession
    n = files_per_partition or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(partition_col), F.col(cluster_col), F.col(order_col))
       .sortWithinPartitions(partition_col, cluster_col, order_col)
       .write.mode("overwrite")
       .option("parquet.bloom.filter.enabled#" + cluster_col, "true")
       .partitionBy(partition_col)
       .parquet(path))
