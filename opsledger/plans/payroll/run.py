"""Runnable payroll jobs: each takes a session and the folder holding the raw
tables and returns the job's result DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opsledger.plans.payroll import jobs, month, staff
from opsledger.session import run_dir
from opsledger.sources import TableStore, read_table, table_path

AS_OF = dt.date(2023, 10, 20)


def _store(spark: SparkSession, folder: str, job: str, out_dir: str | None, *tables: str) -> TableStore:
    """The store at ``out_dir``, or a new one, which begins with the raw ``tables``."""
    store = TableStore(spark, out_dir or run_dir(spark, job))
    store.adopt({name: table_path(folder, name) for name in tables})
    return store


def payroll_scale_rates(spark: SparkSession, folder: str, pct: int = 1) -> DataFrame:
    return jobs.scale_rates(read_table(spark, folder, "employees"), pct)


def payroll_index_rates(spark: SparkSession, folder: str, pct: int = 2, as_of: dt.date = AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Index all rates of the employees table, with a history entry each."""
    return staff.raise_rates(_store(spark, folder, "payroll_index_rates", out_dir, "employees"), as_of, pct)


def payroll_log_work(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Validate every time entry; accepted ones join the log, the others are stored with their reason."""
    with _store(spark, folder, "payroll_log_work", out_dir, "projects").change() as change:
        return month.log_entries(change, read_table(spark, folder, "work_logs"), as_of)


def payroll_project_workers(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return jobs.project_workers(read_table(spark, folder, "work_logs"),
                                read_table(spark, folder, "employees"), n)


def payroll_salary(spark: SparkSession, folder: str, start: dt.date = dt.date(2023, 10, 1),
                   end: dt.date = dt.date(2023, 11, 1)) -> DataFrame:
    return jobs.salary(read_table(spark, folder, "work_logs"),
                       read_table(spark, folder, "employees"), start, end)


def payroll_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quality_report(read_table(spark, folder, "employees"),
                               read_table(spark, folder, "projects"),
                               read_table(spark, folder, "work_logs"))


def payroll_project_burn(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.project_burn(read_table(spark, folder, "projects"),
                             read_table(spark, folder, "work_logs"))
