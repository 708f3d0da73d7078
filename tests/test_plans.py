"""Physical plans stay scalable: no Cartesian products or nested-loop joins,
no Python evaluation, filters reach the Parquet scan, and scans read only the
needed columns."""

import pytest

from opsledger.plans import SQL_PACKAGES, reference_sql_names
from opsledger.plans.delivery import run as delivery
from tests.support import data_dir
from tests.test_reference_sql import _runner

WRITERS = {"car_load_normalise", "venue_load_normalise", "venue_yoy_check", "delivery_ingest",
           "delivery_preferences_by_age", "delivery_logs_partitioned_write",
           "payroll_log_work_stream", "delivery_status_stream_current",
           "delivery_log_stream_daily_events", "venue_report_stream_sales", "payroll_index_rates",
           "payroll_log_work", "delivery_migrate_users"}
PURE = [n for pkg in SQL_PACKAGES for n in reference_sql_names(pkg) if n not in WRITERS]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_cartesian_or_nested_loop(spark, name):
    plan = _plan(_runner(name)(spark, data_dir("0.001")))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"))


def test_log_day_filter_is_pushed_to_the_scan(spark):
    plan = _plan(delivery.delivery_recent_logs(spark, data_dir("0.001")))
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime," in plan


def test_order_lookup_is_pushed_to_the_scan(spark):
    plan = _plan(delivery.delivery_order_date(spark, data_dir("0.001")))
    assert "EqualTo(order_id," in plan


def test_counts_read_one_column(spark):
    plan = _plan(delivery.delivery_user_order_counts(spark, data_dir("0.001")))
    assert "ReadSchema: struct<user_id:string>" in plan
