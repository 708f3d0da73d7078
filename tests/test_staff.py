"""Staff updates and the payroll month on hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsledger.plans.payroll import month, staff
from opsledger.sources import TableStore

DAY = dt.date(2023, 10, 20)
EMPLOYEES = "id string, name string, email string, rate int"
LOGS = ("id long, employee_id string, project_id string, work_date date, work_hours int, "
        "required_review boolean, is_paid boolean, created_at timestamp_ntz")


@pytest.fixture()
def store(spark, scratch):
    store = TableStore(spark, scratch)
    with store.change() as change:
        change.append("employees", spark.createDataFrame([("a", "Ann", None, 1000), ("b", "Bob", None, None)], EMPLOYEES))
    return store


def _history(df):
    out = {}
    for r in df.orderBy("employee_id", "entry").collect():
        out.setdefault(r.employee_id, []).append((r.entry, r.rate, str(r.from_date)))
    return out


def test_changes_spread_over_arrays_apply_in_order(spark, store):
    hires = spark.createDataFrame([("c", "Cy", None, 550)], EMPLOYEES)
    requests = spark.createDataFrame([
        (2, '[{"employee_id": "a", "rate_change": -50}, {"employee_id": "c", "rate_change": -50}]'),
        (1, '[{"employee_id": "a", "rate_change": 10}, {"employee_id": "x", "rate_change": 1}, {"employee_id": "a", "rate_change": 0}]'),
        (3, '[{"employee_id": "b", "rate_change": 5}]')], "request_no int, changes string")
    got = _history(staff.update_staff(store, hires, requests, DAY))
    assert got == {
        "a": [(1, 1000, "2020-12-26"), (2, 1100, "2023-10-20"), (3, 1100, "2023-10-20"), (4, 550, "2023-10-20")],
        "b": [(1, None, "2020-12-26"), (2, None, "2023-10-20")],
        "c": [(1, 550, "2023-10-20"), (2, 500, "2023-10-20")]}
    assert {(r.id, r.name, r.rate) for r in store.read("employees").collect()} == {("a", "Ann", 550), ("b", "Bob", None), ("c", "Cy", 500)}
    events = {(r.id, r.op, r.seq, r.rate) for r in store.read("employees_events").collect()}
    assert {("c", "insert", 0, 550), ("c", "update", 1, 500), ("b", "update", 1, None)} < events and len(events) == 6
    # the next update goes on from there
    more = spark.createDataFrame([(1, '[{"employee_id": "c", "rate_change": 20}]')], "request_no int, changes string")
    later = _history(staff.update_staff(store, hires.limit(0), more, dt.date(2023, 11, 1)))
    assert later["c"] == [*got["c"], (3, 600, "2023-11-01")] and later["a"] == got["a"]


def test_dated_pay(spark):
    logs = [("a", 1, 8), ("a", 20, 5), ("b", 1, 4), ("b", 21, 2), ("c", 3, 1), ("d", 5, 3), ("x", 5, 9)]
    logs = spark.createDataFrame([(i, e, "p", dt.date(2023, 10, day), h, False, False, None) for i, (e, day, h) in enumerate(logs)], LOGS)
    people = spark.createDataFrame([(i, i, None, 1) for i in "abcd"], EMPLOYEES)
    history = spark.createDataFrame(
        [("a", 1, 10, dt.date(2020, 1, 1)), ("a", 2, 20, DAY), ("a", 3, 30, DAY), ("b", 1, 7, DAY),
         ("c", 1, None, dt.date(2020, 1, 1))], "employee_id string, entry int, rate int, from_date date")
    got = {r[0]: tuple(r[1:]) for r in staff.dated_pay(logs, people, history, dt.date(2023, 10, 1), dt.date(2023, 11, 1)).collect()}
    assert got == {"a": (13, 0, 8 * 10 + 5 * 30, 13 * 30), "b": (6, 4, 14, 42), "c": (1, 0, None, None), "d": (3, 3, None, None)}


def test_month_steps_see_each_other(spark, store):
    with store.change() as change:
        change.append("projects", spark.createDataFrame([("p", True, 20), ("q", False, 50)], "id string, is_active boolean, estimated_time int"))
        change.append("work_logs", spark.createDataFrame([(1, "a", "p", dt.date(2023, 9, 1), 6, False, True, None)], LOGS))
    entries = spark.createDataFrame([
        (2, "a", "p", dt.date(2023, 10, 2), 4, True, True, None), (3, "z", "p", dt.date(2023, 10, 3), 2, False, False, None),
        (4, "a", "q", dt.date(2023, 10, 3), 5, False, False, None), (5, "a", "p", dt.date(2023, 10, 3), 30, False, False, None)], LOGS)
    closings = spark.createDataFrame([(1, "p"), (2, "q")], "pos long, project_id string")
    got = month.run_month(store, entries, closings, DAY, dt.date(2023, 10, 1), dt.date(2023, 11, 1))
    # 12 hours logged of 20: (20 - 12) * 0.75 / 2 = 3 bonus hours for each worker
    assert {tuple(r) for r in got.collect()} == {("a", "Ann", 7, 3, 7000), (None, None, 5, 3, None)}
    assert {(r.id, r.reason) for r in store.read("work_logs_rejected").collect()} == {(4, "project_closed"), (5, "invalid_hours")}
    assert store.read("projects").where("is_active").count() == 0
    logs = store.read("work_logs")
    assert logs.count() == 5 and logs.select("id").distinct().count() == 5
    assert logs.where(F.col("id") == 2).first().is_paid is False
