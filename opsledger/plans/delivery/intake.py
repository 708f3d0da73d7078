"""Order intake: new orders, payments and statuses join their tables, and stored totals follow them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions import strip_space
from opsledger.operators import assign_ids
from opsledger.plans.delivery.jobs import PAID, paid_orders, user_totals
from opsledger.sources import Change, TableStore

ORDERS, STATUSES, PAYMENTS = "delivery_orders", "order_statuses", "payments"
TOTALS, PAID_ORDERS = "user_order_totals", "paid_orders"


def _number(change: Change, table: str, rows: DataFrame, order_cols: Sequence[str], id_col: str) -> DataFrame:
    """``rows`` with the ids that follow those of ``table``, whose last one is looked up only the first time."""
    first = change.next_ids(id_col, rows.count(), lambda: 1 + (
        (change.read(table).agg(F.max(id_col)).first()[0] or 0) if table in change.names() else 0))
    return assign_ids(rows, list(order_cols), id_col, first)


def _place(change: Change, batch: DataFrame, order_cols: Sequence[str], as_of: dt.datetime) -> DataFrame:
    return change.append(ORDERS, _number(change, ORDERS, batch, order_cols, "order_id")
                         .withColumn("order_dt", F.lit(as_of).cast("timestamp_ntz")))


def _pay(change: Change, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    change.append(STATUSES, requests.select("order_id", F.lit(PAID).alias("status_id"), F.lit(as_of).cast("timestamp_ntz").alias("status_dt")))
    return change.append(PAYMENTS, _number(change, PAYMENTS, requests, ["order_id", "payment_sum"], "payment_id")
                         .select("payment_id", "order_id", F.col("payment_sum").cast("decimal(14,2)").alias("payment_sum")))


def append_orders(store: TableStore, batch: DataFrame, order_cols: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Add the orders of ``batch`` with the next free ids, in ``order_cols`` order, dated ``as_of``; returns them.

    A batch that failed can be repeated and gets the same ids.
    """
    with store.change() as change:
        return _place(change, batch, order_cols, as_of)


def add_payments(store: TableStore, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Record a payment and a paid status per request (``order_id``, ``payment_sum``), both or neither; returns the payments."""
    with store.change() as change:
        return _pay(change, requests, as_of)


def take_orders(store: TableStore, batch: DataFrame, order_cols: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Add the orders of ``batch``, each paid in full, and report every city from old and new rows together.

    Orders, statuses and payments are published in one step.
    """
    with store.change() as change:
        placed = _place(change, batch, order_cols, as_of)
        _pay(change, placed.select("order_id", F.col("final_cost").alias("payment_sum")), as_of)
    return city_report(store.read(ORDERS), store.read(STATUSES))


def city_report(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per city: orders, those never paid, the sum of the paid ones and the latest order."""
    paid = F.coalesce(F.col("_paid"), F.lit(False))
    return orders.join(paid_orders(statuses).withColumn("_paid", F.lit(True)), "order_id", "left").groupBy("city_id").agg(
        F.count("*").alias("orders"), F.count_if(~paid).alias("unpaid_orders"),
        F.coalesce(F.sum(F.when(paid, F.col("final_cost"))), F.lit(0)).cast("decimal(24,2)").alias("paid_total"),
        F.max("order_dt").alias("last_order"))


def begin_totals(store: TableStore) -> None:
    """Store the totals per user of all orders, and which orders are paid."""
    with store.change() as change:
        paid = change.replace(PAID_ORDERS, paid_orders(change.read(STATUSES)))
        change.replace(TOTALS, user_totals(change.read(ORDERS), paid))


def refresh_totals(store: TableStore, orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Take new orders and statuses into their tables and into the stored totals per user.

    Only the new rows are added up, with the stored orders that a new status marks as paid for
    the first time; statuses may come before their order. Returns the users whose figures
    changed, with the figures before and after.
    """
    with store.change() as change:
        first_paid = change.append(PAID_ORDERS, paid_orders(statuses).join(change.read(PAID_ORDERS), "order_id", "left_anti"))
        paid_late = change.read(ORDERS).join(first_paid, "order_id", "left_semi")
        change.append(STATUSES, statuses)
        added = user_totals(change.append(ORDERS, orders), change.read(PAID_ORDERS))
        late = user_totals(paid_late, first_paid).withColumns(
            {"orders": F.lit(0).cast("long")} | {c: F.lit(None).cast("timestamp_ntz") for c in ("first_order", "last_order")})
        old, new = F.lit(False).alias("_new"), F.lit(True).alias("_new")
        rows = change.read(TOTALS).select("*", old).unionByName(added.unionByName(late).select("*", new))
        counts = ["orders", "paid_orders", "spend"]
        both = change.replace(f"{TOTALS}_refresh", rows.groupBy("user_id").agg(
            *[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in counts],
            *[F.coalesce(F.sum(F.when(~F.col("_new"), F.col(c))), F.lit(0)).cast(rows.schema[c].dataType).alias(f"{c}_before") for c in counts],
            F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order")))
        change.replace(TOTALS, both.select("user_id", *counts, "first_order", "last_order"))
    changed = [F.col(c) != F.col(f"{c}_before") for c in counts]
    return both.where(changed[0] | changed[1] | changed[2]).select(
        "user_id", "orders_before", "orders", F.col("paid_orders_before").alias("paid_before"), "paid_orders",
        "spend_before", "spend", "last_order")


def forget_users(store: TableStore, requests: DataFrame, tables: Sequence[str] = ("orders", "user_logs")) -> DataFrame:
    """Delete the users whose ``user_id`` is requested and remove their ids from the other ``tables``.

    Ids compare without surrounding white space and letter case. No order or event is lost. All
    tables change together; returns rows and changes per table.
    """
    def key(column: str) -> Column:
        return F.lower(strip_space(F.col(column)))

    gone = requests.select(key("user_id").alias("_gone")).where("_gone is not null").distinct()
    counts = []
    with store.change() as change:
        users = change.read("users")
        left = change.replace("users", users.join(gone, key("user_id") == F.col("_gone"), "left_anti"))
        counts.append(("users", users.count() - left.count(), left))
        for name in tables:
            old = change.read(name)
            cleared = old.join(gone, key("user_id") == F.col("_gone"), "left") \
                .withColumn("user_id", F.when(F.col("_gone").isNull(), F.col("user_id"))).drop("_gone")
            new = change.replace(name, cleared)
            counts.append((name, new.where("user_id is null").count() - old.where("user_id is null").count(), new))
    rows = [(name, df.count(), changed) for name, changed, df in counts]
    return store.spark.createDataFrame(rows, "table_name string, rows long, changed long")
