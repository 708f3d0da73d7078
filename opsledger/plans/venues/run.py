"""Runnable venue jobs: each takes a session and the folder holding the raw
tables and returns the job's result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.plans.venues import jobs
from opsledger.session import job_dir
from opsledger.sources import TableStore, read_table


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "venue_reports")


def _restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.restaurants(_reports(spark, folder), read_table(spark, folder, "venue_menus"))


def venue_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return _restaurants(spark, folder)


def venue_managers(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.managers(_reports(spark, folder))


def venue_manager_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.manager_tenure(_reports(spark, folder))


def venue_manager_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.manager_overlap(_reports(spark, folder))


def venue_sales(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sales(_reports(spark, folder))


def venue_top_by_type(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return jobs.top_by_type(_restaurants(spark, folder), jobs.sales(_reports(spark, folder)), n)


def venue_yoy_check(spark: SparkSession, folder: str, exclude_year: int = 2023,
                    out_dir: str | None = None) -> DataFrame:
    """Recompute the stored year-over-year table and return it."""
    store = TableStore(spark, out_dir or job_dir(spark, "venue_yoy_check", folder))
    return jobs.refresh_yoy(store, _reports(spark, folder), exclude_year, rebuild=True)


def venue_check_forecast(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    return jobs.check_forecast(jobs.sales(_reports(spark, folder)), year)


def venue_manager_turnover(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return jobs.manager_turnover(jobs.manager_tenure(_reports(spark, folder)), n)


def venue_largest_menu(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.largest_menu(_restaurants(spark, folder))


def venue_priciest_dish(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.priciest_dish(_restaurants(spark, folder))


def venue_priciest_dish_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.priciest_dish(_restaurants(spark, folder), numeric=True)


def venue_menu_items(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.menu_items(read_table(spark, folder, "venue_menus"))


def venue_closest_pair(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.closest_pair(_restaurants(spark, folder))


def venue_nearest_same_type(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.nearest_same_type(_restaurants(spark, folder))


def venue_district_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.district_extremes(jobs.districts(spark), _restaurants(spark, folder))


def venue_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    reports = _reports(spark, folder)
    return jobs.constraint_report(_restaurants(spark, folder), jobs.managers(reports),
                                  jobs.manager_tenure(reports), jobs.sales(reports))


def venue_load_normalise(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    store = TableStore(spark, out_dir or job_dir(spark, "venue_load", folder))
    return jobs.load_normalise(store, _reports(spark, folder), read_table(spark, folder, "venue_menus"))
