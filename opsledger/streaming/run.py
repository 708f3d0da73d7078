"""Runnable streaming jobs: each streams a raw table of ``folder`` to
completion and returns the maintained table. A later run over the same
folder goes on where the last one stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opsledger.session import job_dir
from opsledger.sources import read_table
from opsledger.streaming import core, jobs

AS_OF = dt.date(2023, 10, 20)


def payroll_log_work_stream(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "payroll_log_work_stream", folder)
    jobs.log_work_stream(spark, core.stream_table(spark, folder, "work_logs"),
                         read_table(spark, folder, "projects"), as_of, out)
    return jobs.work_decisions(spark, out)


def delivery_status_stream_current(spark: SparkSession, folder: str,
                                   out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "delivery_status_stream", folder)
    jobs.status_current_stream(spark, core.stream_table(spark, folder, "order_statuses"), out)
    return jobs.status_current(spark, out)


def delivery_log_stream_daily_events(spark: SparkSession, folder: str,
                                     out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "delivery_log_stream", folder)
    jobs.log_daily_events_stream(spark, core.stream_table(spark, folder, "user_logs"), out)
    return jobs.log_daily_events(spark, out)


def venue_report_stream_sales(spark: SparkSession, folder: str,
                              out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "venue_report_stream", folder)
    jobs.venue_sales_stream(spark, core.stream_table(spark, folder, "venue_reports"), out)
    return jobs.venue_sales_merged(spark, out)
