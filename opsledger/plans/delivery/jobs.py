"""Delivery jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.functions import (UUID_PATTERN, anniversary_offset, completed_years,
                                 exact_mean, rounded_ratio, strip_space)
from opsledger.operators import (count_where, latest_before, orphan_rows, row_counts, rule_report,
                                 sessionize, top_n, valid_at)
from opsledger.sources import TableStore, write_clustered

PAID = 2
AGE_BANDS = [(0, 20), (20, 30), (30, 40), (40, 100)]
SESSION_GAP_SECONDS = 30 * 60
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


# ---------------------------------------------------------------- users

def migrate_users(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the raw user table: ``user_id`` trimmed and lower-cased must be a
    canonical UUID, ``birth_date`` trimmed must be a real ``YYYY-MM-DD`` date
    (NULL stays NULL). Returns (typed users, rejected raw rows with reason)."""
    uid = F.lower(strip_space(F.col("user_id")))
    text = strip_space(F.col("birth_date"))
    parsed = F.when(text.rlike(_DATE_TEXT),
                    F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))
    checked = users.select("*", uid.alias("_uid"), parsed.alias("_bd"))
    reason = (F.when(~F.coalesce(F.col("_uid").rlike(UUID_PATTERN), F.lit(False)),
                     "invalid_user_id")
              .when(F.col("birth_date").isNotNull() & F.col("_bd").isNull(), "invalid_birth_date"))
    checked = checked.withColumn("reason", reason)
    typed = checked.where(F.col("reason").isNull()).select(
        F.col("_uid").alias("user_id"), "first_name", "last_name", "city_id", "gender",
        F.col("_bd").alias("birth_date"))
    rejected = checked.where(F.col("reason").isNotNull()).drop("_uid", "_bd")
    return typed, rejected


def migrate_users_job(store: TableStore, users: DataFrame) -> DataFrame:
    """Store the typed users and, with their reason, the rejected rows; returns the typed users."""
    typed, rejected = migrate_users(users)
    with store.change() as change:
        change.replace("users_rejected", rejected)
        return change.replace("users", typed)


def birthdays_on(users: DataFrame, city_id: int, day: dt.date) -> DataFrame:
    """Users of ``city_id`` born on the day and month of ``day``, any year."""
    return users.where((F.col("city_id") == city_id) & (F.month("birth_date") == day.month)
                       & (F.dayofmonth("birth_date") == day.day)) \
        .select("user_id", "first_name", "last_name", "city_id", "gender")


def birthday_window(users: DataFrame, city_id: int, as_of: dt.date, days: int = 3) -> DataFrame:
    """Users of ``city_id`` born within ``days`` of ``as_of`` (year included),
    with ``as_of - birth_date`` in days."""
    lo, hi = as_of - dt.timedelta(days=days), as_of + dt.timedelta(days=days)
    return users.where((F.col("city_id") == city_id)
                       & F.col("birth_date").between(F.lit(lo), F.lit(hi))) \
        .select("user_id", F.datediff(F.lit(as_of), "birth_date").cast("int").alias("day_offset"))


def birthday_anniversary_window(users: DataFrame, city_id: int, as_of: dt.date,
                                days: int = 3) -> DataFrame:
    """Users of ``city_id`` whose nearest birthday anniversary is within
    ``days`` of ``as_of``, across year ends, with its offset in days."""
    offset = anniversary_offset("birth_date", as_of)
    return users.where(F.col("city_id") == city_id) \
        .select("user_id", offset.cast("int").alias("day_offset")) \
        .where(F.abs("day_offset") <= days)


def users_by_surname(users: DataFrame, names: Sequence[str]) -> DataFrame:
    """Id and first name of users whose last name is exactly one of ``names``."""
    return users.where(F.col("last_name").isin(list(names))).select("user_id", "first_name")


# ---------------------------------------------------------------- orders

def order_date(orders: DataFrame, order_id: int) -> DataFrame:
    """The timestamp of one order, by id."""
    return orders.where(F.col("order_id") == order_id).select("order_id", "order_dt")


def orders_since(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Ids of orders placed strictly after midnight of ``as_of``."""
    return orders.where(F.col("order_dt") > _midnight(as_of)).select("order_id")


def user_order_counts(orders: DataFrame) -> DataFrame:
    """Orders per user id (exact text)."""
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))


def city_ranking(orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Cities by revenue in ``[start, end)``: position, city, revenue.

    The ranking window runs after aggregation, over one row per city."""
    revenue = orders.where((F.col("order_dt") >= F.lit(start).cast("timestamp_ntz"))
                           & (F.col("order_dt") < F.lit(end).cast("timestamp_ntz"))) \
        .groupBy("city_id").agg(F.sum("final_cost").alias("revenue"))
    pos = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("city_id").asc()))
    return revenue.select(pos.cast("int").alias("position"), "city_id", "revenue")


def paid_orders(statuses: DataFrame, paid: int = PAID) -> DataFrame:
    """Ids of the orders that have a paid status."""
    return statuses.where(F.col("status_id") == paid).select("order_id").distinct()


def current_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each order's status rows stamped at its latest status time (ties and
    exact repeats kept). The latest time is a grouped max joined back, which
    stays balanced even when one order holds many rows."""
    latest = statuses.groupBy("order_id").agg(F.max("status_dt").alias("status_dt"))
    current = statuses.join(latest, ["order_id", "status_dt"], "left_semi")
    return current.join(orders, "order_id").select("order_id", "order_dt", "final_cost",
                                                   "status_id")


def current_status_highest(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each order with the highest status id it reached."""
    top = statuses.groupBy("order_id").agg(F.max("status_id").alias("status_id"))
    return top.join(orders, "order_id").select("order_id", "order_dt", "final_cost", "status_id")


def unpaid_orders(orders: DataFrame, statuses: DataFrame, city_id: int) -> DataFrame:
    """Status rows (repeats included) of ``city_id`` orders never paid."""
    city = orders.where(F.col("city_id") == city_id).select("order_id")
    rows = statuses.join(city, "order_id", "left_semi").join(paid_orders(statuses), "order_id",
                                                             "left_anti")
    return rows.agg(F.count(F.lit(1)).alias("unpaid"))


def unpaid_orders_tuned(orders: DataFrame, statuses: DataFrame, city_id: int) -> DataFrame:
    """``city_id`` orders whose highest status is below paid.

    The city's orders filter the statuses before the per-order maximum, so
    only that city's status rows are aggregated."""
    city = orders.where(F.col("city_id") == city_id).select("order_id")
    top = statuses.join(city, "order_id", "left_semi") \
        .groupBy("order_id").agg(F.max("status_id").alias("_top")).where(F.col("_top") < PAID)
    return top.agg(F.count(F.lit(1)).alias("unpaid"))


def city_payment_range(payments: DataFrame, orders: DataFrame, city_id: int) -> DataFrame:
    """Largest and smallest payment for orders of ``city_id``."""
    city = orders.where(F.col("city_id") == city_id).select("order_id")
    return payments.join(city, "order_id", "left_semi").agg(
        F.max("payment_sum").alias("max_payment"), F.min("payment_sum").alias("min_payment"))


def user_order_summary(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per user: orders, paid orders, spend on paid orders, first and last order."""
    return user_totals(orders, paid_orders(statuses))


def user_totals(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """:func:`user_order_summary` from the ids of the orders that are ``paid``."""
    flagged = orders.join(paid.withColumn("_paid", F.lit(True)), "order_id", "left")
    is_paid = F.coalesce(F.col("_paid"), F.lit(False))
    return flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(is_paid).alias("paid_orders"),
        F.coalesce(F.sum(F.when(is_paid, F.col("final_cost"))), F.lit(0))
        .cast("decimal(24,2)").alias("spend"),
        F.min("order_dt").alias("first_order"), F.max("order_dt").alias("last_order"))


def order_cost_quantiles_approx(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: order count and approximate median and 90th percentile of
    ``final_cost``; rank error at most ``n / accuracy``."""
    q = F.percentile_approx("final_cost", [0.5, 0.9], accuracy)
    return orders.groupBy("city_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")) \
        .select("city_id", "orders", F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90"))


# ---------------------------------------------------------------- dishes

def price_periods(dishes: DataFrame) -> DataFrame:
    """One row per price period: dishes_id, price, date_begin, date_end and
    the dish's rest_id and flags."""
    return dishes.select(F.col("object_id").alias("dishes_id"), "rest_id", "spicy", "fish",
                         "meat", F.explode("prices").alias("p")) \
        .select("dishes_id", "rest_id", "spicy", "fish", "meat", "p.price", "p.date_begin",
                "p.date_end")


def _open(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("date_end").isNull())


def restaurant_avg_price(dishes: DataFrame, as_of: dt.date) -> DataFrame:
    """Per restaurant, the mean price of periods valid on ``as_of`` (both
    ends inclusive, NULL end open), rounded once to 6 places."""
    valid = valid_at(price_periods(dishes), "date_begin", "date_end", as_of)
    return valid.groupBy("rest_id").agg(
        exact_mean(F.sum("price"), F.count("price"), 6, 2, 20).alias("avg_price"))


def dishes_by_prefix(dishes: DataFrame, prefix: str = "salat") -> DataFrame:
    """Dishes whose name starts with ``prefix`` (case-sensitive)."""
    return dishes.where(F.col("name").startswith(prefix)).select("object_id", "name")


def expensive_share(dishes: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Share of open-ended prices above ``threshold``; NULL with none."""
    periods = _open(price_periods(dishes))
    n = F.count(F.lit(1))
    return periods.agg(F.when(n > 0, F.count_if(F.col("price") > threshold) / n)
                       .cast("double").alias("share"))


CATEGORY_LABELS = [("fish", "average price with fish"), ("meat", "average price with meat"),
                   ("spicy", "average price of spicy food")]


def category_prices(dishes: DataFrame) -> DataFrame:
    """Mean open-ended price of fish, meat and spicy dishes in one pass;
    always three labelled rows."""
    periods = _open(price_periods(dishes))
    aggs = []
    for flag, _ in CATEGORY_LABELS:
        hit = F.col(flag) == 1
        aggs.append(exact_mean(F.sum(F.when(hit, F.col("price"))), F.count(F.when(hit, 1)),
                               6, 2, 20).alias(flag))
    wide = periods.agg(*aggs)
    pairs = ", ".join(f"'{label}', {flag}" for flag, label in CATEGORY_LABELS)
    return wide.selectExpr(f"stack({len(CATEGORY_LABELS)}, {pairs}) as (label, avg_price)")


def _item_totals(lines: DataFrame) -> tuple[DataFrame, Column, Column]:
    totals = lines.groupBy("item").agg(F.sum("count").alias("total"))
    grand = totals.agg(F.sum("total")).scalar()
    items = totals.agg(F.count(F.lit(1))).scalar()
    return totals, grand, items


def above_average_dishes(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Dish names whose items each sold more than the mean per sold item,
    with the quantities of those items summed per name."""
    totals, grand, items = _item_totals(lines)
    above = totals.where(F.col("total") * items > grand)
    return above.join(dishes.select(F.col("object_id").alias("item"), "name"), "item") \
        .groupBy("name").agg(F.sum("total").cast("decimal(24,0)").alias("orders_quantity"))


def above_average_dishes_tuned(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Items that sold more than the mean per sold item, one row per dish."""
    totals, grand, items = _item_totals(lines)
    above = totals.where(F.col("total") * items > grand)
    return above.join(dishes.select(F.col("object_id").alias("item"), "name"), "item").select(
        F.col("item").alias("object_id"), "name",
        F.col("total").cast("decimal(24,0)").alias("orders_quantity"))


def preferences(users: DataFrame, orders: DataFrame, lines: DataFrame, dishes: DataFrame,
                as_of: dt.date, bands: Sequence[tuple[int, int]] = AGE_BANDS) -> DataFrame:
    """Per order day before ``as_of`` and age band: whole percentages of
    spicy, fish and meat lines among lines whose dish is known.

    Lines are reduced to per-order counts before meeting the orders, so the
    large line table is aggregated map-side instead of shuffled whole."""
    age = completed_years("birth_date", as_of)
    band = None
    for lo, hi in bands:
        hit = (age >= lo) & (age < hi)
        band = F.when(hit, f"{lo}-{hi}") if band is None else band.when(hit, f"{lo}-{hi}")
    people = users.select("user_id", band.alias("age")).where(F.col("age").isNotNull())
    placed = orders.where(F.col("order_dt") < _midnight(as_of)) \
        .select("order_id", "user_id", F.to_date("order_dt").alias("day"))
    flags = dishes.select(F.col("object_id").alias("item"), "spicy", "fish", "meat")
    per_order = lines.join(flags, "item").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("spicy").alias("_s"), F.sum("fish").alias("_f"),
        F.sum("meat").alias("_m"))
    daily = placed.join(people, "user_id").join(per_order, "order_id", "left") \
        .groupBy("day", "age").agg(*[F.sum(c).alias(c) for c in ("_n", "_s", "_f", "_m")])
    return daily.select("day", "age", _share("_s").alias("spicy"), _share("_f").alias("fish"),
                        _share("_m").alias("meat"))


def refresh_preferences(store: TableStore, users: DataFrame, orders: DataFrame, lines: DataFrame, dishes: DataFrame,
                        as_of: dt.date, rebuild: bool = False) -> DataFrame:
    """Bring the stored preferences of all age bands up to date and return them.

    ``orders`` are those of days not taken in yet; each day's rows depend on its own orders alone
    and are added to the table. With ``rebuild`` they are all orders, and the table starts anew.
    """
    name, days = "preferences_by_age", preferences(users, orders, lines, dishes, as_of, AGE_BANDS)
    with store.change() as change:
        change.replace(name, days) if rebuild else change.append(name, days)
        return change.read(name)


def _share(flagged: str) -> Column:
    return rounded_ratio(F.col(flagged) * 100, F.col("_n")).cast("int")


def quality_report(users: DataFrame, orders: DataFrame, statuses: DataFrame, lines: DataFrame,
                   dishes: DataFrame) -> DataFrame:
    """Offending row counts across the delivery tables."""
    typed, rejected = migrate_users(users)
    step = statuses.groupBy("order_id", "status_id").agg(F.max("status_dt").alias("_latest"))
    below = Window.partitionBy("order_id").orderBy("status_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    step = step.withColumn("_prior_latest", F.max("_latest").over(below))
    regress = statuses.join(step.select("order_id", "status_id", "_prior_latest"),
                            ["order_id", "status_id"]) \
        .where(F.col("status_dt") < F.col("_prior_latest"))
    repeated = statuses.groupBy("order_id", "status_id", "status_dt") \
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
    return rule_report([
        orphan_rows(statuses, "order_id", orders, "order_id", "status_unknown_order"),
        repeated.agg(F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("status_repeated_row").alias("rule"), "violations"),
        regress.agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("status_time_regression").alias("rule"), "violations"),
        orphan_rows(lines, "order_id", orders, "order_id", "line_unknown_order"),
        orphan_rows(lines, "item", dishes, "object_id", "line_unknown_dish"),
        orphan_rows(orders, "user_id", typed, "user_id", "order_unknown_user"),
        rejected.agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("user_rejected").alias("rule"), "violations"),
        count_where(dishes, {"dish_without_open_price":
                             ~F.exists("prices", lambda p: p["date_end"].isNull())}),
    ])


# ---------------------------------------------------------------- event log

def recent_logs(logs: DataFrame, as_of: dt.date) -> DataFrame:
    """Log rows whose event day is after ``as_of``; written as a bare range
    on ``datetime`` so Parquet statistics can skip row groups."""
    return logs.where(F.col("datetime") >= _midnight(as_of + dt.timedelta(days=1)))


def recent_logs_tuned(logs: DataFrame, as_of: dt.date) -> DataFrame:
    """Log rows from midnight of ``as_of`` onward."""
    return logs.where(F.col("datetime") >= _midnight(as_of))


def logs_dedup(logs: DataFrame) -> DataFrame:
    """One row per ``log_id`` (rows sharing an id are copies)."""
    return logs.dropDuplicates(["log_id"])


def top_visitor(logs: DataFrame) -> DataFrame:
    """The visitor with the most rows (ties: smallest text), one row."""
    return logs.groupBy("visitor_uuid").agg(F.count(F.lit(1)).alias("_n")) \
        .orderBy(F.col("_n").desc(), F.col("visitor_uuid").asc()).limit(1).select("visitor_uuid")


def visitor_events(logs: DataFrame, visitor: str) -> DataFrame:
    """One visitor's events and times in time order."""
    return logs.where(F.col("visitor_uuid") == visitor).select("event", "datetime") \
        .orderBy("datetime")


def quarter_label(day: Column) -> Column:
    """``YYYY-Qn`` of a date."""
    return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))


def logs_partitioned_write(spark: SparkSession, logs: DataFrame, path: str) -> DataFrame:
    """Store de-duplicated logs partitioned by the quarter of ``log_date``,
    clustered by visitor and time within each quarter; returns rows per quarter."""
    dedup = logs_dedup(logs).withColumn("quarter", quarter_label(F.col("log_date")))
    write_clustered(dedup, path, "quarter", "visitor_uuid", "datetime")
    return spark.read.parquet(path).groupBy("quarter").agg(F.count(F.lit(1)).alias("rows"))


def visitor_sessions(logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per visitor: start, end, event count and whether it checked out."""
    events = sessionize(logs, "visitor_uuid", "datetime", gap_seconds, distinct_on="log_id")
    return events.groupBy("visitor_uuid", "session_start").agg(
        F.max("datetime").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.max(F.col("event") == "checkout").alias("checkout"))


def daily_visitors_approx(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors and logged-in users per event day
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return logs.groupBy(F.to_date("datetime").alias("day")).agg(
        F.approx_count_distinct("visitor_uuid", rsd).cast("double").alias("visitors_approx"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("logged_in_approx"))


# ---------------------------------------------------------------- ingest

def ingest(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Type, validate and store the raw delivery tables, all or none:
    typed users and their rejects, orders and lines as given, statuses and
    logs without exact repeats (logs partitioned by quarter), dishes without
    prices and one row per price period. Returns rows per written table."""
    typed, rejected = migrate_users(tables["delivery_users"])
    periods = price_periods(tables["dishes"]).select("dishes_id", "price", "date_begin",
                                                     "date_end")
    plain = {
        "users": typed, "users_rejected": rejected, "orders": tables["delivery_orders"],
        "order_statuses": tables["order_statuses"].distinct(),
        "order_lines": tables["order_lines"], "dishes": tables["dishes"].drop("prices"),
        "dish_prices": periods,
    }
    logs = logs_dedup(tables["user_logs"]).withColumn("quarter", quarter_label(F.col("log_date")))
    with store.change() as change:
        written = {name: change.replace(name, df) for name, df in plain.items()}
        written["user_logs"] = change.replace("user_logs", logs, _by_quarter)
    return row_counts(written)


def _by_quarter(logs: DataFrame, path: str) -> None:
    write_clustered(logs, path, "quarter", "visitor_uuid", "datetime")


def partners(partner: DataFrame, cities: DataFrame, partner_type: str, city_name: str) -> DataFrame:
    """Id and chain of partners of ``partner_type`` in the city named ``city_name``."""
    city = cities.where(F.col("city_name") == city_name).select("city_id")
    return partner.where(F.col("type") == partner_type).join(city, "city_id", "left_semi") \
        .select(F.col("id").alias("partner_id"), F.col("chain").alias("partner_name"))


STATUS_IDS = [1, 2, 3, 4, 5, 6]


def status_funnel(orders: DataFrame, statuses: DataFrame,
                  status_ids: Sequence[int] = STATUS_IDS) -> DataFrame:
    """Per city and order day: orders placed and how many of them reached
    each status at least once (columns ``reached_<id>``).

    Statuses are reduced to one row of flags per order before meeting the
    orders, so repeated status rows and busy orders shuffle nothing extra."""
    flags = statuses.groupBy("order_id").agg(
        *[F.max(F.col("status_id") == k).alias(f"_s{k}") for k in status_ids])
    placed = orders.select("order_id", "city_id", F.to_date("order_dt").alias("day"))
    joined = placed.join(flags, "order_id", "left")
    return joined.groupBy("city_id", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.coalesce(F.col(f"_s{k}"), F.lit(False))).alias(f"reached_{k}")
          for k in status_ids])


def user_current_status(orders: DataFrame, statuses: DataFrame, user_id: str | None) -> DataFrame:
    """``current_status`` of one user's orders; only their statuses are aggregated."""
    own = orders.where(F.col("user_id") == F.lit(user_id))
    return current_status(own, statuses.join(own.select("order_id"), "order_id", "left_semi"))


def status_durations(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per city and order day: exact median minutes between an order's consecutive
    statuses. Exact repeats count once; orders with one status add nothing."""
    previous = F.lag("status_dt").over(Window.partitionBy("order_id").orderBy("status_dt"))
    gap = F.unix_micros(F.col("status_dt").cast("timestamp")) - F.unix_micros(previous.cast("timestamp"))
    gaps = statuses.where(F.col("status_dt").isNotNull()).select("order_id", "status_id", "status_dt") \
        .distinct().select("order_id", (gap / 60_000_000).alias("minutes")).where("minutes is not null")
    placed = orders.select("order_id", "city_id", F.to_date("order_dt").alias("day"))
    return gaps.join(placed, "order_id").groupBy("city_id", "day") \
        .agg(F.median("minutes").alias("median_minutes"))


def user_retention(orders: DataFrame) -> DataFrame:
    """Of the users who first ordered in a month (``cohort``), how many ordered
    again ``months_after`` months later. Months without any have no row."""
    months = orders.where(F.col("user_id").isNotNull()) \
        .select("user_id", F.trunc("order_dt", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    active = months.withColumn("cohort", cohort) \
        .withColumn("months_after", F.months_between("month", "cohort").cast("int")) \
        .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active_users"))
    # every user is active in the first month, so its count is the cohort's size
    users = F.max("active_users").over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_after", users.alias("cohort_users"), "active_users",
                         (F.col("active_users") / users).alias("retention"))


def restaurant_revenue(orders: DataFrame, lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Monthly portions and revenue per restaurant at the prices of the order day.

    Of several prices valid that day the latest begun counts, then the highest.
    Lines without a valid price count in ``portions`` and ``unpriced_lines``.
    Lines are summed per dish and day before they meet the price lists."""
    placed = orders.select("order_id", F.to_date("order_dt").alias("day"))
    sold = lines.join(placed, "order_id").groupBy("item", "day").agg(
        F.sum("count").alias("portions"), F.count(F.lit(1)).alias("lines"))
    valid = F.filter("prices", lambda p: p["price"].isNotNull() & (F.to_date(p["date_begin"]) <= F.col("day"))
                     & (p["date_end"].isNull() | (F.to_date(p["date_end"]) >= F.col("day"))))
    price = F.array_max(F.transform(valid, lambda p: F.struct(p["date_begin"], p["price"].alias("price"))))["price"]
    priced = sold.join(dishes.select(F.col("object_id").alias("item"), "rest_id", "prices"), "item") \
        .select("rest_id", F.trunc("day", "month").alias("month"), "portions", "lines", price.alias("price"))
    paid = F.col("portions").cast("decimal(20,0)") * F.col("price").cast("decimal(14,2)")
    return priced.groupBy("rest_id", "month").agg(
        F.sum("portions").cast("decimal(24,0)").alias("portions"),
        F.coalesce(F.sum(paid), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.sum(F.when(F.col("price").isNull(), F.col("lines")).otherwise(0)).alias("unpriced_lines"))


def payment_issues(orders: DataFrame, statuses: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments, cost and paid status disagree, each with the first ``issue`` that applies.

    Orders known from their statuses alone are left out."""
    paid = payments.groupBy("order_id").agg(F.sum("payment_sum").cast("decimal(24,2)").alias("total"))
    marked = paid_orders(statuses).select(F.col("order_id").alias("_marked"))
    known = orders.select("order_id", "final_cost", F.lit(True).alias("_known"))
    total, cost = F.coalesce(F.col("total"), F.lit(0)).cast("decimal(24,2)"), F.col("final_cost")
    issue = (F.when(F.col("_known").isNull(), "unknown_order")
             .when(F.col("_marked").isNotNull() & F.col("total").isNull(), "payment_missing")
             .when(F.col("_marked").isNull() & F.col("total").isNotNull(), "status_missing")
             .when(F.col("total") < cost, "underpaid").when(F.col("total") > cost, "overpaid"))
    return known.join(paid, "order_id", "full").join(marked, F.col("order_id") == F.col("_marked"), "left") \
        .select("order_id", issue.alias("issue"), "final_cost", total.alias("paid_total")).where("issue is not null")


def order_origin(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """The last app event of each order's user up to the order, and the minutes between them.

    Orders of users without an earlier event stay, with nulls. The greatest ``log_id`` decides
    between events of one time."""
    found = latest_before(orders.select("order_id", "user_id", "order_dt"),
                          logs.select("user_id", "datetime", "log_id", "visitor_uuid", "event"),
                          "user_id", "order_dt", "datetime", ["log_id"], out="origin")
    waited = F.unix_micros(F.col("order_dt").cast("timestamp")) - F.unix_micros(F.col("origin.datetime").cast("timestamp"))
    return found.select("order_id", "origin.visitor_uuid", "origin.event", F.col("origin.datetime").alias("event_dt"),
                        (waited / 60_000_000).alias("minutes"))


def dish_companions(lines: DataFrame, dishes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` dishes most often ordered together with each dish.

    ``together`` counts the orders that have both, ``share`` is its part of the orders that have
    the dish. Each pair of an order is formed once, in the direction of ascending ids, and summed
    before it is turned into a row for either dish."""
    baskets = lines.join(dishes.select(F.col("object_id").alias("item")), "item", "left_semi") \
        .select("order_id", "item").distinct()
    other = baskets.select("order_id", F.col("item").alias("companion"))
    pairs = baskets.join(other, "order_id").where("item < companion") \
        .groupBy("item", "companion").agg(F.count(F.lit(1)).alias("together"))
    sides = F.array(F.struct(F.col("item").alias("object_id"), F.col("companion").alias("companion_id")),
                    F.struct(F.col("companion").alias("object_id"), F.col("item").alias("companion_id")))
    either = pairs.select("together", F.explode(sides).alias("pair")).select("pair.*", "together")
    best = top_n(either, ["object_id"], [F.col("together").desc(), F.col("companion_id").asc()], n)
    ordered = baskets.groupBy(F.col("item").alias("object_id")).agg(F.count(F.lit(1)).alias("orders"))
    return best.join(ordered, "object_id").select("object_id", F.col("rank").cast("int"), "companion_id", "together",
                                                  (F.col("together") / F.col("orders")).alias("share"))
