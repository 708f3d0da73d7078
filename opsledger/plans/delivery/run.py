"""Runnable delivery jobs: each takes a session and the folder holding the
raw tables and returns the job's result DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.plans.delivery import jobs
from opsledger.session import job_dir, run_dir
from opsledger.sources import TableStore, read_table

PREFERENCES_AS_OF = dt.date(2024, 1, 1)
SURNAMES = ["Novak", "Øvergaard", "García Márquez", "O'Hara"]
LOG_DAY = dt.date(2023, 12, 24)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.migrate_users(_t(spark, folder, "delivery_users"))[0]


def delivery_migrate_users(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Type the user table, storing typed users and rejected rows."""
    store = TableStore(spark, out_dir or job_dir(spark, "delivery_users_typed", folder))
    return jobs.migrate_users_job(store, _t(spark, folder, "delivery_users"))


def delivery_birthdays_on(spark: SparkSession, folder: str, city_id: int = 4,
                          day: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    return jobs.birthdays_on(_users(spark, folder), city_id, day)


def delivery_birthday_window(spark: SparkSession, folder: str, city_id: int = 1,
                             as_of: dt.date = dt.date(2000, 3, 1), days: int = 3) -> DataFrame:
    return jobs.birthday_window(_users(spark, folder), city_id, as_of, days)


def delivery_birthday_window_anniversary(spark: SparkSession, folder: str, city_id: int = 1,
                                         as_of: dt.date = dt.date(2023, 12, 30),
                                         days: int = 3) -> DataFrame:
    return jobs.birthday_anniversary_window(_users(spark, folder), city_id, as_of, days)


def delivery_users_by_surname(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.users_by_surname(_users(spark, folder), SURNAMES)


def delivery_order_date(spark: SparkSession, folder: str, order_id: int | None = None) -> DataFrame:
    """Look up one order; by default the smallest id, resolved first so the
    lookup itself is a literal filter pushed to the Parquet scan."""
    orders = _t(spark, folder, "delivery_orders")
    if order_id is None:
        order_id = orders.agg(F.min("order_id")).first()[0]
    return jobs.order_date(orders, order_id)


def delivery_orders_since(spark: SparkSession, folder: str,
                          as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    return jobs.orders_since(_t(spark, folder, "delivery_orders"), as_of)


def delivery_user_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.user_order_counts(_t(spark, folder, "delivery_orders"))


def delivery_city_ranking(spark: SparkSession, folder: str,
                          start: dt.datetime = dt.datetime(2023, 1, 1),
                          end: dt.datetime = dt.datetime(2023, 2, 1)) -> DataFrame:
    return jobs.city_ranking(_t(spark, folder, "delivery_orders"), start, end)


def delivery_current_status(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.current_status(_t(spark, folder, "delivery_orders"),
                               _t(spark, folder, "order_statuses"))


def delivery_current_status_highest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.current_status_highest(_t(spark, folder, "delivery_orders"),
                                       _t(spark, folder, "order_statuses"))


def delivery_unpaid_orders(spark: SparkSession, folder: str, city_id: int = 1) -> DataFrame:
    return jobs.unpaid_orders(_t(spark, folder, "delivery_orders"),
                              _t(spark, folder, "order_statuses"), city_id)


def delivery_unpaid_orders_tuned(spark: SparkSession, folder: str, city_id: int = 1) -> DataFrame:
    return jobs.unpaid_orders_tuned(_t(spark, folder, "delivery_orders"),
                                    _t(spark, folder, "order_statuses"), city_id)


def delivery_user_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.user_order_summary(_t(spark, folder, "delivery_orders"),
                                   _t(spark, folder, "order_statuses"))


def delivery_order_cost_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.order_cost_quantiles_approx(_t(spark, folder, "delivery_orders"))


def delivery_restaurant_avg_price(spark: SparkSession, folder: str,
                                  as_of: dt.date = dt.date(2023, 6, 1)) -> DataFrame:
    return jobs.restaurant_avg_price(_t(spark, folder, "dishes"), as_of)


def delivery_dishes_by_prefix(spark: SparkSession, folder: str, prefix: str = "salat") -> DataFrame:
    return jobs.dishes_by_prefix(_t(spark, folder, "dishes"), prefix)


def delivery_expensive_share(spark: SparkSession, folder: str,
                             threshold: float = 1000.0) -> DataFrame:
    return jobs.expensive_share(_t(spark, folder, "dishes"), threshold)


def delivery_category_prices(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.category_prices(_t(spark, folder, "dishes"))


def delivery_above_average_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.above_average_dishes(_t(spark, folder, "order_lines"), _t(spark, folder, "dishes"))


def delivery_above_average_dishes_tuned(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.above_average_dishes_tuned(_t(spark, folder, "order_lines"),
                                           _t(spark, folder, "dishes"))


def delivery_preferences(spark: SparkSession, folder: str, from_age: int = 20, to_age: int = 30,
                         as_of: dt.date = PREFERENCES_AS_OF) -> DataFrame:
    return jobs.preferences(_users(spark, folder), _t(spark, folder, "delivery_orders"),
                            _t(spark, folder, "order_lines"), _t(spark, folder, "dishes"),
                            as_of, [(from_age, to_age)])


def delivery_preferences_by_age(spark: SparkSession, folder: str,
                                as_of: dt.date = PREFERENCES_AS_OF,
                                out_dir: str | None = None) -> DataFrame:
    """Recompute the stored daily preferences for the four age bands."""
    store = TableStore(spark, out_dir or job_dir(spark, "delivery_preferences_by_age", folder))
    return jobs.refresh_preferences(store, _users(spark, folder), _t(spark, folder, "delivery_orders"),
                                    _t(spark, folder, "order_lines"), _t(spark, folder, "dishes"), as_of, rebuild=True)


def delivery_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quality_report(_t(spark, folder, "delivery_users"),
                               _t(spark, folder, "delivery_orders"),
                               _t(spark, folder, "order_statuses"),
                               _t(spark, folder, "order_lines"), _t(spark, folder, "dishes"))


def delivery_recent_logs(spark: SparkSession, folder: str, as_of: dt.date = LOG_DAY) -> DataFrame:
    return jobs.recent_logs(_t(spark, folder, "user_logs"), as_of)


def delivery_recent_logs_tuned(spark: SparkSession, folder: str,
                               as_of: dt.date = LOG_DAY) -> DataFrame:
    return jobs.recent_logs_tuned(_t(spark, folder, "user_logs"), as_of)


def delivery_logs_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.logs_dedup(_t(spark, folder, "user_logs"))


def delivery_visitor_events(spark: SparkSession, folder: str, visitor: str | None = None) -> DataFrame:
    """One visitor's events; by default the busiest visitor, resolved first so
    the lookup is a literal filter the Parquet scan can use."""
    logs = _t(spark, folder, "user_logs")
    if visitor is None:
        top = jobs.top_visitor(logs).first()
        visitor = top[0] if top else ""      # an empty log has no visitor and no events
    return jobs.visitor_events(logs, visitor)


def delivery_logs_partitioned_write(spark: SparkSession, folder: str,
                                    out_path: str | None = None) -> DataFrame:
    return jobs.logs_partitioned_write(spark, _t(spark, folder, "user_logs"),
                                       out_path or run_dir(spark, "delivery_user_logs"))


def delivery_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.visitor_sessions(_t(spark, folder, "user_logs"))


def delivery_daily_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.daily_visitors_approx(_t(spark, folder, "user_logs"))


def delivery_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    names = ["delivery_users", "delivery_orders", "order_statuses", "order_lines", "dishes",
             "user_logs"]
    return jobs.ingest(TableStore(spark, out_dir or job_dir(spark, "delivery_ingest", folder)),
                       {n: _t(spark, folder, n) for n in names})


def delivery_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.status_funnel(_t(spark, folder, "delivery_orders"),
                              _t(spark, folder, "order_statuses"))


def delivery_user_current_status(spark: SparkSession, folder: str, user_id: str | None = None) -> DataFrame:
    """One user's orders with their current status; by default the user of the first order."""
    orders = _t(spark, folder, "delivery_orders")
    if user_id is None:
        user_id = orders.agg(F.min_by("user_id", "order_id")).first()[0]
    return jobs.user_current_status(orders, _t(spark, folder, "order_statuses"), user_id)


def delivery_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.status_durations(_t(spark, folder, "delivery_orders"), _t(spark, folder, "order_statuses"))


def delivery_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.user_retention(_t(spark, folder, "delivery_orders"))


def delivery_restaurant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.restaurant_revenue(_t(spark, folder, "delivery_orders"), _t(spark, folder, "order_lines"),
                                   _t(spark, folder, "dishes"))


def delivery_partners(spark: SparkSession, folder: str, partner_type: str = "Пекарня", city: str = "Владивосток") -> DataFrame:
    return jobs.partners(_t(spark, folder, "delivery_partners"), _t(spark, folder, "cities"), partner_type, city)


def delivery_payment_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.payment_issues(_t(spark, folder, "delivery_orders"), _t(spark, folder, "order_statuses"), _t(spark, folder, "payments"))


def delivery_order_origin(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.order_origin(_t(spark, folder, "delivery_orders"), _t(spark, folder, "user_logs"))


def delivery_dish_companions(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return jobs.dish_companions(_t(spark, folder, "order_lines"), _t(spark, folder, "dishes"), n)
