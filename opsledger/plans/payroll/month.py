"""The payroll month: new time entries, project closings with bonus hours, and pay, in one run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.plans.payroll.jobs import close_projects, salary, validate_work
from opsledger.sources.store import Change, TableStore


def log_entries(change: Change, entries: DataFrame, as_of: dt.date) -> DataFrame:
    """Judge new time entries; accepted ones join ``work_logs``, the others ``work_logs_rejected`` with their reason.

    Returns the decisions (``id``, ``accepted``, ``reason``, ``required_review``).
    """
    decided = change.append("work_log_decisions", validate_work(entries, change.read("projects"), as_of))
    change.append("work_logs", decided.where("accepted").withColumns({
        "required_review": F.col("review"), "is_paid": F.lit(False)}).drop("accepted", "reason", "review"))
    change.append("work_logs_rejected", decided.where(~F.col("accepted")).drop("accepted", "review"))
    return decided.select("id", "accepted", "reason", F.col("review").alias("required_review"))


def close(change: Change, requests: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Close the requested projects; bonus hours join ``work_logs``, the outcomes ``project_closings``.

    Returns the outcomes and the bonus entries.
    """
    outcomes, projects, bonus = close_projects(change.read("projects"), change.read("work_logs"), requests, as_of)
    outcomes, bonus = change.append("project_closings", outcomes), change.append("work_logs", bonus)
    change.replace("projects", projects)
    return outcomes, bonus


def run_month(store: TableStore, entries: DataFrame, closings: DataFrame, as_of: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Log ``entries``, close the projects of ``closings`` and pay everyone for ``start`` to ``end``.

    Each step sees the rows that the steps before it added, and all of them are published together.
    Returns the pay of every employee with an entry that counts; people missing from ``employees``
    share one row.
    """
    with store.change() as change:
        log_entries(change, entries, as_of)
        bonus = close(change, closings, as_of)[1]
        employees = change.read("employees")
        extra = salary(bonus, employees, start, end).select(F.col("id").alias("_id"), F.col("worked_hours").alias("_hours"))
        pay = salary(change.read("work_logs"), employees, start, end)
        paid = change.replace("payroll", pay.join(extra, F.col("id").eqNullSafe(F.col("_id")), "left").select(
            "id", "employee", "worked_hours", F.coalesce("_hours", F.lit(0)).cast("long").alias("bonus_hours"), "salary"))
    return paid
