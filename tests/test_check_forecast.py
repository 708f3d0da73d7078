"""Forecasts of venue checks: accuracy on a year held out, and no look ahead."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsledger.plans.venues import jobs
from opsledger.plans.venues import run as venues
from opsledger.sources import read_table
from tests.support import data_dir


@pytest.mark.parametrize("year", [2019, 2021, 2023])
def test_beats_repeating_the_previous_year(spark, year):
    found = venues.venue_check_forecast(spark, data_dir("0.1"), year)
    ours, repeated, rows = found.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))),
                                     F.avg(F.abs(F.col("previous") - F.col("actual"))), F.count("forecast")).first()
    assert rows == found.count() > 500
    assert ours < 0.95 * repeated


def test_later_checks_change_no_forecast(spark):
    sale = jobs.sales(read_table(spark, data_dir("0.01"), "venue_reports"))
    later = sale.withColumn("avg_check", F.when(F.year("date") >= 2022, F.lit(7)).otherwise(F.col("avg_check")).cast("decimal(6,2)"))
    before, after = ({(r.venue_name, r.month): r.forecast for r in jobs.check_forecast(s, 2022).collect()} for s in (sale, later))
    assert before == pytest.approx(after)


def test_scales_the_latest_earlier_year(spark):
    def day(year, month):
        return dt.date(year, month, 3)

    rows = [("a", day(2019, 1), 90), ("a", day(2019, 7), 110), ("a", day(2020, 1), 180), ("a", day(2020, 7), 220),
            ("a", day(2022, 7), 500), ("new", day(2022, 1), 70), ("b", day(2022, 2), 10), ("b", day(2020, 1), None)]
    sale = spark.createDataFrame([(n, d, c and Decimal(c)) for n, d, c in rows], "venue_name string, date date, avg_check decimal(6,2)")
    (row,) = jobs.check_forecast(sale, 2022).collect()
    # checks doubled in a year, so two years on they are four times as high, and July is a tenth above its year
    assert (row.venue_name, row.month, row.actual, row.previous) == ("a", dt.date(2022, 7, 1), 500, 200)
    assert row.forecast == pytest.approx(200 * 4 * 1.1)
