"""Stream sources and the versioned, idempotent batch sink."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsledger.sources.tables import SCHEMAS, table_path


def _is_dir(path: str) -> bool:
    """Tables on distributed storage are folders; a local path is checked."""
    scheme = urlparse(path).scheme
    if scheme and scheme != "file":
        return True
    return os.path.isdir(urlparse(path).path if scheme else path)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` of ``folder`` as a file stream with its
    declared schema. The table may be a folder of Parquet files or a single
    file; new files in the folder are picked up as they arrive."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer storing batch ``b`` under ``path/batch_id=b``,
    replacing whatever an earlier attempt of the same batch wrote."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def _base(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest committed compaction of ``path`` and the batch it covers."""
    base_root = f"{path}__compacted"
    try:
        marks = spark.read.json(f"{base_root}/_marks").agg(F.max("upto")).first()[0]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None, -1
    if marks is None:
        return None, -1
    return spark.read.parquet(f"{base_root}/upto={marks}"), int(marks)


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a versioned sink: the newest compaction plus
    the batch folders written after it (older folders are pruned by the
    ``batch_id`` partition filter and never read).

    A grouped ``max_by`` on the batch id combines map-side, so a key written
    by many batches is reduced before the shuffle instead of being sorted."""
    base, upto = _base(spark, path)
    rows = spark.read.parquet(path).where(F.col("batch_id") > upto)
    if base is not None:
        rows = rows.unionByName(base.withColumn("batch_id", F.lit(upto).cast(
            rows.schema["batch_id"].dataType)))
    return _newest(rows, keys)


def compact_versions(spark: SparkSession, path: str, keys: Sequence[str]) -> int:
    """Fold every batch written so far into one base table beside the sink
    (``<path>__compacted/upto=<batch>``), published by appending a mark last.
    Later reads start from it; returns the batch id it covers. Batch folders
    are left in place."""
    upto = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    base, done = _base(spark, path)
    if done >= upto:
        return done
    rows = spark.read.parquet(path).where((F.col("batch_id") > done) & (F.col("batch_id") <= upto))
    if base is not None:
        rows = rows.unionByName(base.withColumn("batch_id", F.lit(done).cast(
            rows.schema["batch_id"].dataType)))
    _newest(rows, keys).write.mode("overwrite").parquet(f"{path}__compacted/upto={upto}")
    spark.createDataFrame([(int(upto),)], "upto long").coalesce(1).write.mode("append") \
        .json(f"{path}__compacted/_marks")
    return int(upto)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
