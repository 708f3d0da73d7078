"""Payroll jobs: rate changes, rate history, indexing, project closing,
time-entry validation, worker rankings, salaries and a quality report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions import rounded_ratio
from opsledger.operators import (assign_ids, count_where, orphan_rows, rule_report, top_n,
                                 update_by_key)

RATE_FLOOR = 500
HISTORY_SEED_DATE = dt.date(2020, 12, 26)
MAX_BONUS_HOURS = 16
BONUS_SHARE = Decimal("0.75")
OVERTIME_THRESHOLD = 160
OVERTIME_PREMIUM = Decimal("1.25")


def _pct_factor(pct: int | float | Decimal) -> Decimal:
    return Decimal(1) + Decimal(str(pct)) / Decimal(100)


def scale_rate(rate: Column, pct: int | float | Decimal) -> Column:
    """``rate * (1 + pct / 100)`` computed exactly and rounded to a whole
    number, halves away from zero; NULL stays NULL."""
    factor = _pct_factor(pct)
    return F.round(rate.cast("decimal(20,0)") * F.lit(factor), 0).cast("int")


def scale_rates(employees: DataFrame, pct: int | float | Decimal = 1) -> DataFrame:
    """Every employee's rate and the rate scaled by ``pct`` percent."""
    return employees.select("id", "rate", scale_rate(F.col("rate"), pct).alias("scaled_rate"))


def _fold_changes(floor: int):
    """Fold over rows sorted by employee and position that holds one rate at a time.

    Everything it uses is inside, so tasks run it without this package.
    """
    def fold(batches):
        from decimal import ROUND_HALF_UP, Decimal

        import pyarrow as pa
        employee, rate, seq = object(), None, 0
        for batch in batches:
            out = []
            for row_id, old, change in zip(*(batch[c].to_pylist() for c in ("id", "old_rate", "rate_change"))):
                if row_id != employee:
                    employee, rate, seq = row_id, old, 0
                if rate is not None:
                    rate = None if change is None else max(floor, int(
                        (rate * (100 + Decimal(str(change))) / 100).quantize(Decimal(1), ROUND_HALF_UP)))
                seq += 1
                out.append((row_id, old, seq, rate))
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.int32())
            columns = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["id", "old_rate", "seq", "rate"])
    return fold


def rate_change_steps(employees: DataFrame, changes: DataFrame, floor: int = RATE_FLOOR) -> DataFrame:
    """Apply ordered percentage changes per employee.

    ``changes`` has ``pos`` (batch order), ``employee_id`` and ``rate_change``, whole or
    fractional. Each step rounds and applies the floor, so percentages never combine.
    Returns one row per applied change: ``id``, ``old_rate``, ``seq`` (1, 2, ... in batch
    order) and ``rate`` after that step. Changes for unknown employees are dropped by
    the join.

    The batch is partitioned by employee, sorted by position and folded in one pass, so
    cost is linear in the number of changes and memory doesn't grow with it.
    """
    known = employees.select("id", F.col("rate").cast("int").alias("old_rate"))
    return changes.join(known, changes["employee_id"] == known["id"]) \
        .select("id", "old_rate", "pos", "rate_change").repartition("id").sortWithinPartitions("id", "pos") \
        .mapInArrow(_fold_changes(floor), "id string, old_rate int, seq int, rate int")


def apply_rate_changes(employees: DataFrame, changes: DataFrame,
                       floor: int = RATE_FLOOR, steps: DataFrame | None = None) -> DataFrame:
    """The employees snapshot after an ordered batch of rate changes; ``steps`` may
    hand in their stored ``rate_change_steps``."""
    last = (steps or rate_change_steps(employees, changes, floor)) \
        .groupBy("id").agg(F.max_by("rate", "seq").alias("rate"))
    return update_by_key(employees, last, ["id"], ["rate"])


def rate_history(employees: DataFrame, changes: DataFrame, as_of: dt.date,
                 seed_date: dt.date = HISTORY_SEED_DATE, floor: int = RATE_FLOOR,
                 changed_only: bool = False, steps: DataFrame | None = None) -> DataFrame:
    """Seed rows at ``seed_date`` plus one row per applied change dated
    ``as_of``, even when a step leaves the rate as it was (every update is
    recorded); ``changed_only`` keeps only steps that changed the rate.
    ``history_id`` grows with time within an employee."""
    seed = employees.select(F.col("id").alias("employee_id"), "rate",
                            F.lit(seed_date).alias("from_date"), F.lit(0).alias("_seq"))
    steps = steps or rate_change_steps(employees, changes, floor)
    if changed_only:
        before = F.lag("rate").over(Window.partitionBy("id").orderBy("seq"))
        steps = steps.withColumn("_before", F.when(F.col("seq") == 1, F.col("old_rate"))
                                 .otherwise(before)) \
            .where(~F.col("rate").eqNullSafe(F.col("_before")))
    rows = seed.unionByName(steps.select(F.col("id").alias("employee_id"), "rate",
                                         F.lit(as_of).alias("from_date"),
                                         F.col("seq").alias("_seq")))
    return assign_ids(rows, ["employee_id", "_seq"], "history_id") \
        .select("history_id", "employee_id", F.col("rate").cast("int"), "from_date")


def _indexed_rate(employees: DataFrame, pct: int, bonus_points: int) -> Column:
    mean = employees.agg(rounded_ratio(F.sum("rate"), F.count("rate"))).scalar()
    low = F.col("rate") < mean
    return F.when(low, scale_rate(F.col("rate"), pct + bonus_points)) \
        .otherwise(scale_rate(F.col("rate"), pct))


def index_rates(employees: DataFrame, pct: int = 2, bonus_points: int = 2) -> DataFrame:
    """Raise every rate by ``pct`` percent, ``pct + bonus_points`` for rates
    strictly below the rounded mean rate; no floor."""
    return employees.select("id", _indexed_rate(employees, pct, bonus_points).alias("new_rate"))


def close_projects(projects: DataFrame, logs: DataFrame, requests: DataFrame,
                   as_of: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Close the requested projects.

    ``requests`` has ``pos`` and ``project_id``. An inactive project (or a
    repeat of an id earlier in the batch) is rejected as already closed; an
    active one is deactivated. When it has an estimate and its logged hours
    are positive and under it, each distinct worker gets a log of
    ``round((estimate - hours) * 0.75 / workers)`` hours, at most 16, dated
    ``as_of``. Returns (outcomes, projects snapshot, bonus logs).
    """
    first = requests.groupBy("project_id").agg(F.min("pos").alias("pos"))
    repeats = requests.join(first, ["project_id", "pos"], "left_anti") \
        .select("project_id", F.lit("rejected").alias("outcome"))
    stats = logs.groupBy("project_id").agg(
        F.sum("work_hours").alias("_hours"), F.count_distinct("employee_id").alias("_workers"))
    req = first.join(projects.select(F.col("id").alias("project_id"), "is_active",
                                     "estimated_time"), "project_id") \
        .join(stats, "project_id", "left")
    saved = F.col("estimated_time") - F.col("_hours")
    bonus = F.when(F.col("is_active") & F.col("estimated_time").isNotNull() & (F.col("_hours") > 0)
                   & (saved > 0),
                   F.least(rounded_ratio(saved * 3, F.col("_workers") * 4).cast("int"),
                           F.lit(MAX_BONUS_HOURS)))
    decided = req.select("project_id",
                         F.when(F.col("is_active"), "closed").otherwise("rejected").alias("outcome"),
                         bonus.alias("bonus_hours"),
                         F.when(bonus.isNotNull(), F.col("_workers")).otherwise(F.lit(0))
                         .cast("long").alias("bonus_logs"))
    outcomes = decided.unionByName(repeats.select(
        "project_id", "outcome", F.lit(None).cast("int").alias("bonus_hours"),
        F.lit(0).cast("long").alias("bonus_logs")))
    closed = decided.where(F.col("outcome") == "closed").select(
        F.col("project_id").alias("id"), F.lit(False).alias("is_active"))
    snapshot = update_by_key(projects, closed, ["id"], ["is_active"])
    workers = logs.select("project_id", "employee_id").distinct() \
        .join(decided.where(F.col("bonus_hours").isNotNull()), "project_id")
    next_id = logs.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    bonus_logs = assign_ids(workers, ["project_id", "employee_id"], "id", next_id).select(
        "id", "employee_id", "project_id", F.lit(as_of).alias("work_date"),
        F.col("bonus_hours").alias("work_hours"), F.lit(False).alias("required_review"),
        F.lit(False).alias("is_paid"), F.lit(dt.datetime.combine(as_of, dt.time()))
        .cast("timestamp_ntz").alias("created_at"))
    return outcomes, snapshot, bonus_logs


def validate_work(entries: DataFrame, projects: DataFrame, as_of: dt.date,
                  review_days: int = 7, review_hours: int = 16,
                  flag_stale: bool = False) -> DataFrame:
    """Decide each time entry: ``invalid_hours`` outside 1..24, else
    ``project_closed`` for a known inactive project; accepted entries need
    review above ``review_hours`` hours or when dated on or after
    ``as_of - review_days``. With ``flag_stale`` the date rule flags entries
    dated after ``as_of`` or before ``as_of - review_days`` instead, i.e.
    future and late-logged work. Keeps the entry columns and adds
    ``accepted``, ``reason`` and ``review``."""
    state = projects.select(F.col("id").alias("_pid"), F.col("is_active").alias("_active"))
    joined = entries.join(state,
                          entries["project_id"] == state["_pid"], "left")
    reason = (F.when(~F.col("work_hours").between(1, 24) | F.col("work_hours").isNull(),
                     "invalid_hours")
              .when(F.col("_pid").isNotNull() & ~F.col("_active"), "project_closed"))
    since = F.date_sub(F.lit(as_of), review_days)
    dated = ((F.col("work_date") > F.lit(as_of)) | (F.col("work_date") < since)) if flag_stale \
        else (F.col("work_date") >= since)
    review = (F.col("work_hours") > review_hours) | dated
    return joined.withColumn("reason", reason) \
        .withColumn("accepted", F.col("reason").isNull()) \
        .withColumn("review", F.when(F.col("accepted"), F.coalesce(review, F.lit(False)))) \
        .drop("_pid", "_active")


def log_work(entries: DataFrame, projects: DataFrame, as_of: dt.date,
             flag_stale: bool = False) -> DataFrame:
    """Per entry id: accepted, reason and the review flag."""
    return validate_work(entries, projects, as_of, flag_stale=flag_stale).select(
        "id", "accepted", "reason", F.col("review").alias("required_review"))


def project_workers(logs: DataFrame, employees: DataFrame, n: int = 3,
                    descending: bool = False) -> DataFrame:
    """Per project, the ``n`` workers with the fewest hours (most hours with
    ``descending``), more log entries first on ties; logs of unknown
    employees form one group with a NULL employee."""
    staff = employees.select(F.col("id").alias("_eid"), "name")
    per = logs.join(staff, logs["employee_id"] == staff["_eid"], "left") \
        .groupBy("project_id", F.col("_eid").alias("employee_id"), "name") \
        .agg(F.sum("work_hours").cast("long").alias("hours_count"),
             F.count(F.lit(1)).alias("_logs"))
    hours = F.col("hours_count").desc() if descending else F.col("hours_count").asc()
    ranked = top_n(per, ["project_id"],
                   [hours, F.col("_logs").desc(), F.col("employee_id").asc_nulls_last()], n)
    return ranked.select("project_id", F.col("rank").cast("int"), "employee_id", "name",
                         "hours_count")


def salary(logs: DataFrame, employees: DataFrame, start: dt.date, end: dt.date,
           threshold: int = OVERTIME_THRESHOLD,
           overtime_premium: Decimal = OVERTIME_PREMIUM) -> DataFrame:
    """Hours and pay per employee from unpaid, unreviewed logs dated within
    ``[start, end]``; hours above ``threshold`` add
    ``round((h - threshold) * rate * overtime_premium)``."""
    due = logs.where(F.col("work_date").between(F.lit(start), F.lit(end))
                     & ~F.col("is_paid") & ~F.col("required_review"))
    staff = employees.select(F.col("id").alias("_eid"), "name", "rate")
    per = due.join(staff, due["employee_id"] == staff["_eid"], "left") \
        .groupBy(F.col("_eid").alias("id"), F.col("name").alias("employee"), "rate") \
        .agg(F.sum("work_hours").cast("long").alias("worked_hours"))
    h, rate = F.col("worked_hours"), F.col("rate").cast("long")
    premium = Decimal(str(overtime_premium))
    scale = 10 ** max(0, -premium.as_tuple().exponent)
    extra = rounded_ratio((h - threshold) * rate * int(premium * scale), F.lit(scale))
    pay = F.when(h <= threshold, h * rate).otherwise(h * rate + extra.cast("long"))
    return per.select("id", "employee", "worked_hours", pay.cast("long").alias("salary"))


def quality_report(employees: DataFrame, projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Offending row counts for the payroll tables' declared rules."""
    return rule_report([
        orphan_rows(logs, "employee_id", employees, "id", "log_unknown_employee"),
        orphan_rows(logs, "project_id", projects, "id", "log_unknown_project"),
        count_where(logs, {
            "log_hours_range": ~F.col("work_hours").between(1, 24),
            "log_created_before_work": F.col("created_at") < F.col("work_date").cast("timestamp_ntz"),
        }),
        count_where(employees, {"employee_rate_missing": F.col("rate").isNull(),
                                "employee_email_missing": F.col("email").isNull()}),
        count_where(projects, {"project_estimate_missing": F.col("estimated_time").isNull()}),
    ])


def project_burn(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Per project and month of work: hours logged that month, the running
    total, the estimate and whether the running total has passed it.

    Logs are summed per (project, month) before the running window, which
    then spans one row per month of a project however many logs it has."""
    monthly = logs.groupBy("project_id", F.trunc("work_date", "month").alias("month")) \
        .agg(F.sum("work_hours").cast("long").alias("hours"))
    upto = Window.partitionBy("project_id").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    burned = monthly.withColumn("cumulative_hours", F.sum("hours").over(upto))
    est = projects.select(F.col("id").alias("project_id"), "estimated_time")
    return burned.join(est, "project_id", "left").select(
        "project_id", "month", "hours", "cumulative_hours", "estimated_time",
        (F.col("cumulative_hours") > F.col("estimated_time")).alias("over_estimate"))
