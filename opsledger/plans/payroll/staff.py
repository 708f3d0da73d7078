"""Staff updates: hires and rate changes, with a history of every rate, and pay by that history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.json import array_rows
from opsledger.plans.payroll.jobs import HISTORY_SEED_DATE, index_rates, rate_change_steps
from opsledger.sources.capture import write_rows
from opsledger.sources.store import Change, TableStore

HISTORY = "employee_rate_history"


def read_rate_changes(requests: DataFrame) -> DataFrame:
    """Rate changes from JSON arrays of ``{employee_id, rate_change}`` objects.

    ``requests`` has ``request_no`` and the text ``changes``. The result's ``pos`` orders changes by
    request and then by place in the array, so changes of one employee may span several requests.
    """
    return array_rows(requests, "changes", "employee_id string, rate_change decimal(10,4)", "request_no")


def _open_history(change: Change, seed_date: dt.date = HISTORY_SEED_DATE) -> None:
    """Where there is no history yet, start it with the present rate of every employee."""
    if HISTORY not in change.names():
        change.append(HISTORY, change.read("employees").select(
            F.col("id").alias("employee_id"), F.lit(1).alias("entry"), "rate", F.lit(seed_date).alias("from_date")))


def _add_history(change: Change, events: DataFrame, as_of: dt.date) -> None:
    """One history entry per event, numbered on from the employee's last entry."""
    last = change.read(HISTORY).groupBy(F.col("employee_id").alias("id")).agg(F.max("entry").alias("_last"))
    number = F.row_number().over(Window.partitionBy("id").orderBy("seq"))
    change.append(HISTORY, events.withColumn("_number", number).join(last, "id", "left").select(
        F.col("id").alias("employee_id"), (F.coalesce("_last", F.lit(0)) + F.col("_number")).alias("entry"),
        "rate", F.lit(as_of).alias("from_date")))


def update_staff(store: TableStore, hires: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Hire employees and apply rate changes; returns the rate history.

    ``hires`` has the columns of the stored table ``employees``, ``requests`` those of
    :func:`read_rate_changes`. Every hire and every applied change adds a history entry dated
    ``as_of``, unchanged and null rates included. Employees and history are published together.
    """
    change_rates(store, read_rate_changes(requests), as_of, hires)
    return store.read(HISTORY)


def change_rates(store: TableStore, changes: DataFrame, as_of: dt.date, hires: DataFrame | None = None) -> DataFrame:
    """Apply percentage changes (``pos``, ``employee_id``, ``rate_change``) to employees in ``pos`` order,
    after adding ``hires``; returns the employees. The history gets an entry for every step."""
    with store.change() as change:
        _open_history(change)
        employees = change.read("employees")
        hires = employees.limit(0) if hires is None else hires
        steps = rate_change_steps(employees.unionByName(hires), changes)
        _add_history(change, write_rows(change, "employees", "id", hires, steps.select("id", "seq", "rate")), as_of)
        return change.read("employees")


def raise_rates(store: TableStore, as_of: dt.date, pct: int = 2, bonus_points: int = 2) -> DataFrame:
    """Raise all stored rates by :func:`index_rates`, with a history entry each; returns ``id`` and ``new_rate``."""
    with store.change() as change:
        _open_history(change)
        employees = change.read("employees")
        raised = index_rates(employees, pct, bonus_points).select("id", F.lit(1).alias("seq"), F.col("new_rate").alias("rate"))
        events = write_rows(change, "employees", "id", employees.limit(0), raised)
        _add_history(change, events, as_of)
    return events.select("id", F.col("rate").alias("new_rate"))


def dated_pay(logs: DataFrame, employees: DataFrame, history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Pay for the unpaid, unflagged logs of a period at the rate of each work day, and at the latest rate.

    Of several entries with one date the last counts. Hours before an employee's first entry earn
    nothing and are ``unrated_hours``. A null rate among those that count makes the pay null.
    """
    due = logs.where(F.col("work_date").between(F.lit(start), F.lit(end)) & ~F.col("is_paid") & ~F.col("required_review"))
    days = due.join(employees.select(F.col("id").alias("employee_id")), "employee_id", "left_semi") \
        .groupBy("employee_id", "work_date").agg(F.sum("work_hours").cast("long").alias("hours"))
    # one row per period in which a rate holds; the last one is open
    rates = history.groupBy("employee_id", "from_date").agg(F.max_by(F.struct("rate"), "entry").alias("held")) \
        .withColumn("until", F.lead("from_date").over(Window.partitionBy("employee_id").orderBy("from_date"))) \
        .select(F.col("employee_id").alias("_id"), "held.rate", "from_date", "until")
    holds = (F.col("employee_id") == F.col("_id")) & (F.col("work_date") >= F.col("from_date")) \
        & (F.col("until").isNull() | (F.col("work_date") < F.col("until")))
    latest = rates.where("until is null").select(F.col("_id").alias("employee_id"), F.col("rate").cast("long").alias("latest"))
    rated = F.col("from_date").isNotNull()
    per = days.join(rates, holds, "left").groupBy("employee_id").agg(
        F.sum("hours").alias("worked_hours"), F.coalesce(F.sum(F.when(~rated, F.col("hours"))), F.lit(0)).alias("unrated_hours"),
        F.coalesce(F.sum(F.col("hours") * F.col("rate")), F.lit(0)).alias("pay"), F.bool_or(rated & F.col("rate").isNull()).alias("unknown"))
    return per.join(latest, "employee_id", "left").select(
        F.col("employee_id").alias("id"), "worked_hours", "unrated_hours",
        F.when(~F.col("unknown") & F.col("latest").isNotNull(), F.col("pay")).alias("dated_pay"),
        (F.col("worked_hours") * F.col("latest")).alias("current_pay"))
