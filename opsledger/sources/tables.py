"""Declared schemas of the raw inputs and a typed reader.

Every raw table is read with its declared ``StructType``; nothing is inferred,
so a file whose columns drift fails at read time instead of producing silently
re-typed results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PRICE_PERIOD = T.StructType([
    T.StructField("price", T.DecimalType(14, 2)),
    T.StructField("date_begin", T.TimestampNTZType()),
    T.StructField("date_end", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # flat dealer export, one row per sale (a sale may be exported twice)
    "car_sales_raw": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("auto", T.StringType()),
        T.StructField("gasoline_consumption", T.DecimalType(4, 2)),
        T.StructField("price", T.DecimalType(9, 2)),
        T.StructField("date", T.DateType()),
        T.StructField("person", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("discount", T.ShortType()),
        T.StructField("brand_origin", T.StringType()),
    ]),
    # daily venue reports
    "venue_reports": T.StructType([
        T.StructField("report_date", T.DateType()),
        T.StructField("cafe_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("avg_check", T.DecimalType(6, 2)),
        T.StructField("manager", T.StringType()),
        T.StructField("manager_phone", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "venue_menus": T.StructType([
        T.StructField("cafe_name", T.StringType()),
        T.StructField("menu", T.StringType()),
    ]),
    # payroll
    "employees": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("rate", T.IntegerType()),
    ]),
    "projects": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("estimated_time", T.IntegerType()),
    ]),
    "work_logs": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("work_hours", T.IntegerType()),
        T.StructField("required_review", T.BooleanType()),
        T.StructField("is_paid", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    # food delivery
    "delivery_users": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.StringType()),
    ]),
    "delivery_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("order_dt", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("total_cost", T.DecimalType(14, 2)),
        T.StructField("discount", T.DecimalType(14, 2)),
        T.StructField("final_cost", T.DecimalType(14, 2)),
    ]),
    "order_statuses": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_dt", T.TimestampNTZType()),
    ]),
    "order_lines": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("item", T.LongType()),
        T.StructField("count", T.DecimalType(14, 0)),
    ]),
    "dishes": T.StructType([
        T.StructField("object_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("rest_id", T.StringType()),
        T.StructField("spicy", T.IntegerType()),
        T.StructField("fish", T.IntegerType()),
        T.StructField("meat", T.IntegerType()),
        T.StructField("prices", T.ArrayType(_PRICE_PERIOD)),
    ]),
    "user_logs": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("visitor_uuid", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("log_date", T.DateType()),
    ]),
    "cities": T.StructType([
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
    ]),
    "delivery_partners": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("chain", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]),
    "payments": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("payment_sum", T.DecimalType(14, 2)),
    ]),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
