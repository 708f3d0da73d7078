"""Surrogate keys that do not depend on partitioning.

``assign_ids`` numbers rows 1, 2, ... (or from ``start``) in the order of a
unique key without a single-partition window: rows are range-partitioned and
sorted on the key, each partition numbers its rows locally, and per-partition
offsets come from a running sum over one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.session import ensure_checkpoint_dir


_POSITIONS = 1 << 33  # ids monotonically_increasing_id gives each partition


def assign_ids(df: DataFrame, order_cols: Sequence[str], id_col: str = "id",
               start: int | Column = 1) -> DataFrame:
    """Add ``id_col`` numbering rows densely from ``start`` in ``order_cols`` order.

    ``order_cols`` should identify rows uniquely; equal keys get distinct but
    arbitrary ids. ``start`` may be a scalar-subquery column such as
    ``existing.select(F.max("id") + 1).scalar()``.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    # The partition number and local position are fixed by a reliable
    # checkpoint: the sizes and the numbered rows then read the same
    # partitions even if adaptive execution would coalesce the range shuffle
    # differently for each, and a lost executor recomputes nothing.
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(parts, *ordered).sortWithinPartitions(*ordered)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint())
    # one row per partition: a bound fixed by the partition count
    sizes = sorted((r["_part"], r["_n"]) for r in
                   ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    if sizes and max(n for _, n in sizes) >= _POSITIONS:
        raise ValueError("a range partition exceeds 2^33 rows; raise spark.sql.shuffle.partitions")
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offset_df), "_part")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_part", "_pos", "_offset"))


def uuid_from_key(*cols: Column | str) -> Column:
    """A lower-case UUID-formatted key derived from the natural key, stable
    across runs (MD5 of the key parts joined with a unit separator)."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("\u0000")).cast("string")
             for c in cols]
    h = F.md5(F.concat_ws("\u001f", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
