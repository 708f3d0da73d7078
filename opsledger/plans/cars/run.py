"""Runnable car-sales jobs: each takes a session and the folder holding the
raw tables and returns the job's result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.plans.cars import jobs
from opsledger.session import job_dir
from opsledger.sources import TableStore, read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_sales_raw")


def car_countries(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.countries(_raw(spark, folder))


def car_brands(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return jobs.brands(jobs.good_rows(raw), jobs.countries(raw))


def car_models(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.models(jobs.good_rows(_raw(spark, folder)))


def car_colors(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.colors(jobs.good_rows(_raw(spark, folder)))


def car_customers(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.customers(_raw(spark, folder))


def car_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.fact_from_raw(_raw(spark, folder))


def car_raw_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Report the broken constraints of the export and quarantine the rows behind them."""
    return jobs.raw_validation(TableStore(spark, out_dir or job_dir(spark, "car_quarantine", folder)), _raw(spark, folder))


def car_null_consumption_pct(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.null_consumption_pct(jobs.models(jobs.good_rows(_raw(spark, folder))))


def car_brand_year_price(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.brand_year_price(jobs.fact_from_raw(_raw(spark, folder)))


def car_monthly_price(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    return jobs.monthly_price(jobs.fact_from_raw(_raw(spark, folder)), year)


def car_monthly_price_filled(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    return jobs.monthly_price_filled(jobs.fact_from_raw(_raw(spark, folder)), year)


def car_customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.customer_purchases(jobs.fact_from_raw(_raw(spark, folder)))


def car_origin_price_range(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    country = jobs.countries(raw)
    return jobs.origin_price_range(country, jobs.brands(jobs.good_rows(raw), country),
                                   jobs.fact_from_raw(raw))


def car_phone_prefix_count(spark: SparkSession, folder: str, prefix: str = "+1") -> DataFrame:
    return jobs.phone_prefix_count(jobs.customers(_raw(spark, folder)), prefix)


def car_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    brand = jobs.brands(jobs.good_rows(raw), jobs.countries(raw))
    return jobs.reconcile(raw, jobs.fact_from_raw(raw), brand)


def car_load_normalise(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return jobs.load_normalise(TableStore(spark, out_dir or job_dir(spark, "car_load", folder)), _raw(spark, folder))
