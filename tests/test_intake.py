"""Order intake and stored totals: new rows join the old ones, together or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsledger.plans.delivery import intake, jobs
from opsledger.plans.venues import jobs as venues
from opsledger.sources import SCHEMAS, TableStore, read_table
from tests.support import data_dir, rows_of

NOW = dt.datetime(2024, 1, 1)


def _orders(spark, *rows):
    return spark.createDataFrame([(i, dt.datetime(2023, 1, day), user, None, 1, cost, None, cost) for i, day, user, cost in rows],
                                 "order_id long, order_dt timestamp_ntz, user_id string, device_type string, city_id int, "
                                 "total_cost int, discount int, final_cost int") \
        .select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["delivery_orders"]])


def _statuses(spark, *rows):
    return spark.createDataFrame([(i, s, dt.datetime(2023, 2, 1)) for i, s in rows], SCHEMAS["order_statuses"])


@pytest.fixture()
def store(spark, scratch):
    store = TableStore(spark, scratch)
    with store.change() as change:
        change.append("delivery_orders", _orders(spark, (1, 1, "a", 10), (5, 2, "b", 20)))
        change.append("order_statuses", _statuses(spark, (1, 1), (1, 2), (1, 2)))
    return store


def test_orders_and_payments_join_their_tables(spark, store):
    batch = _orders(spark, (9, 4, "a", 7), (8, 3, "c", 5)).withColumnRenamed("order_id", "old_id")
    report = intake.take_orders(store, batch, ["old_id"], NOW)
    assert [tuple(r) for r in report.collect()] == [(1, 4, 1, 22, NOW)]
    assert {(r.order_id, r.user_id) for r in store.read("delivery_orders").collect()} == {(1, "a"), (5, "b"), (6, "c"), (7, "a")}
    assert {(r.payment_id, r.order_id, int(r.payment_sum)) for r in store.read("payments").collect()} == {(1, 6, 5), (2, 7, 7)}
    more = intake.append_orders(store, batch.limit(1), ["old_id"], NOW)
    assert more.first().order_id == 8


def test_statuses_and_payments_land_together(spark, store):
    before = store.read("order_statuses").count()
    requests = spark.createDataFrame([(5, "20"), (1, "not a sum")], "order_id long, payment_sum string")
    with pytest.raises(Exception, match="not a sum"):
        intake.add_payments(store, requests, NOW)
    assert store.read("order_statuses").count() == before and "payments" not in store.names()
    again = intake.add_payments(store, requests.withColumn("payment_sum", F.lit("20")), NOW)
    assert sorted(r.payment_id for r in again.collect()) == [1, 2]
    assert store.read("order_statuses").count() == before + 2


def test_refreshed_totals_equal_full_ones(spark, store):
    intake.begin_totals(store)
    for orders, statuses in [
        (_orders(spark, (6, 5, "b", 3), (7, 5, "c", 4)), _statuses(spark, (5, 2), (9, 2), (1, 2), (7, 1))),      # order 9 comes later
        (_orders(spark, (9, 6, "d", 8)), _statuses(spark, (5, 2), (6, 3))),
    ]:
        changed = intake.refresh_totals(store, orders, statuses)
    full = jobs.user_order_summary(store.read("delivery_orders"), store.read("order_statuses"))
    assert rows_of(store.read("user_order_totals")) == rows_of(full)
    assert [(r.user_id, r.orders_before, r.orders, r.paid_before, r.paid_orders, int(r.spend)) for r in changed.collect()] == [("d", 0, 1, 0, 1, 8)]


def test_forgotten_users_leave_their_orders(spark, scratch):
    store = TableStore(spark, scratch)
    with store.change() as change:
        change.append("users", spark.createDataFrame([(" A ",), ("a",), ("b",)], "user_id string"))
        change.append("orders", _orders(spark, (1, 1, "a", 10), (2, 1, "b", 10), (3, 1, "A\n", 1)))
        change.append("user_logs", spark.createDataFrame([(1, None), (2, "x")], "log_id long, user_id string"))
    got = intake.forget_users(store, spark.createDataFrame([("A",), (None,)], "user_id string"))
    assert {tuple(r) for r in got.collect()} == {("users", 1, 2), ("orders", 3, 2), ("user_logs", 2, 0)}
    assert {(r.order_id, r.user_id) for r in store.read("orders").collect()} == {(1, None), (2, "b"), (3, None)}


def test_year_over_year_takes_in_new_days_only(spark, scratch):
    reports = read_table(spark, data_dir("0.01"), "venue_reports")
    last = reports.where("year(report_date) < 2023").agg(F.max("report_date")).first()[0]
    store, full = TableStore(spark, f"{scratch}/days"), TableStore(spark, f"{scratch}/full")
    venues.refresh_yoy(store, reports.where(F.col("report_date") < last))
    got = venues.refresh_yoy(store, reports.where(F.col("report_date") >= last))
    assert rows_of(got) == rows_of(venues.refresh_yoy(full, reports, rebuild=True))
    assert rows_of(venues.refresh_yoy(full, reports, rebuild=True)) == rows_of(got)


def test_preferences_take_in_new_days_only(spark, scratch):
    users, orders, lines, dishes = (read_table(spark, data_dir("0.01"), n) for n in ("delivery_users", "delivery_orders", "order_lines", "dishes"))
    users, cut = jobs.migrate_users(users)[0], F.lit(dt.datetime(2023, 12, 31)).cast("timestamp_ntz")
    store, as_of = TableStore(spark, scratch), dt.date(2024, 1, 1)
    full = rows_of(jobs.refresh_preferences(store, users, orders, lines, dishes, as_of, rebuild=True))
    jobs.refresh_preferences(store, users, orders.where(F.col("order_dt") < cut), lines, dishes, as_of, rebuild=True)
    old = set(store.read("preferences_by_age").inputFiles())
    assert rows_of(jobs.refresh_preferences(store, users, orders.where(F.col("order_dt") >= cut), lines, dishes, as_of)) == full
    assert old < set(store.read("preferences_by_age").inputFiles())
