"""The incremental jobs: time-entry validation, current order status,
daily event counts and merged venue sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.plans.payroll.jobs import validate_work
from opsledger.streaming.core import latest_versions, run_to_completion, versioned_sink


def _start(stream: DataFrame, sink: str, checkpoint: str, mode: str, once: bool = True):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(versioned_sink(sink))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


# ------------------------------------------------------------ time entries

def log_work_stream(spark: SparkSession, entries: DataFrame, projects: DataFrame,
                    as_of: dt.date, out_dir: str, once: bool = True):
    """Validate streamed time entries against the projects table.

    Each batch writes its decisions, accepted log rows and rejected entries
    below ``out_dir``; the checkpoint lives in ``out_dir/_checkpoint``."""
    decided = validate_work(entries, projects, as_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select("id", "accepted", "reason", F.col("review").alias("required_review")) \
            .write.mode("overwrite").parquet(f"{out_dir}/decisions/batch_id={batch_id}")
        batch.where("accepted").select(
            "id", "employee_id", "project_id", "work_date", "work_hours",
            F.col("review").alias("required_review"), F.lit(False).alias("is_paid")) \
            .write.mode("overwrite").parquet(f"{out_dir}/accepted/batch_id={batch_id}")
        batch.where(~F.col("accepted")).select(
            "id", "employee_id", "project_id", "work_date", "work_hours", "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/rejected/batch_id={batch_id}")
        batch.unpersist()

    writer = decided.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .foreachBatch(write)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        run_to_completion(query)
    return query


def work_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decisions written so far by :func:`log_work_stream`."""
    return spark.read.parquet(f"{out_dir}/decisions").drop("batch_id")


# ------------------------------------------------------------ order status

def status_current_stream(spark: SparkSession, statuses: DataFrame, out_dir: str,
                          once: bool = True):
    """Maintain each order's highest status (latest time within it) and its
    number of distinct status rows from a stream of status events."""
    current = statuses.dropDuplicates(["order_id", "status_id", "status_dt"]) \
        .groupBy("order_id").agg(F.max(F.struct("status_id", "status_dt")).alias("top"),
                                 F.count(F.lit(1)).alias("events")) \
        .select("order_id", F.col("top.status_id").alias("status_id"),
                F.col("top.status_dt").alias("status_dt"), "events")
    query = _start(current, f"{out_dir}/versions", f"{out_dir}/_checkpoint", "update", once)
    if once:
        run_to_completion(query)
    return query


def status_current(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_versions(spark, f"{out_dir}/versions", ["order_id"])


# ------------------------------------------------------------ event log

def log_daily_events_stream(spark: SparkSession, logs: DataFrame, out_dir: str,
                            once: bool = True):
    """Drop repeated log ids however late they arrive and count events per
    (arrival day, event, visitor); late rows update their own day."""
    counts = logs.dropDuplicates(["log_id"]) \
        .groupBy("log_date", "event", "visitor_uuid").agg(F.count(F.lit(1)).alias("events"))
    query = _start(counts, f"{out_dir}/versions", f"{out_dir}/_checkpoint", "update", once)
    if once:
        run_to_completion(query)
    return query


def log_daily_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (log_date, event): distinct log ids and distinct visitors."""
    per_visitor = latest_versions(spark, f"{out_dir}/versions",
                                  ["log_date", "event", "visitor_uuid"])
    return per_visitor.groupBy("log_date", "event").agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("visitors"))


# ------------------------------------------------------------ venue sales

def venue_sales_stream(spark: SparkSession, reports: DataFrame, out_dir: str,
                       once: bool = True):
    """Merge streamed daily reports into sales keyed by venue and day,
    remembering the lowest and highest reported check."""
    merged = reports.where(F.col("avg_check").isNotNull()) \
        .groupBy(F.col("cafe_name").alias("venue_name"), F.col("report_date").alias("date")) \
        .agg(F.min("avg_check").alias("low"), F.max("avg_check").alias("high"))
    query = _start(merged, f"{out_dir}/versions", f"{out_dir}/_checkpoint", "update", once)
    if once:
        run_to_completion(query)
    return query


def venue_sales_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged sales table: the check when all reports agree, else NULL
    with ``conflict``."""
    rows = latest_versions(spark, f"{out_dir}/versions", ["venue_name", "date"])
    conflict = F.col("low") != F.col("high")
    return rows.select("venue_name", "date",
                       F.when(~conflict, F.col("low")).alias("avg_check"),
                       conflict.alias("conflict"))
