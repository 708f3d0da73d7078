"""Sources and sinks: CSV round trip, SQL views, catalog tables, snapshots,
partition pruning on the clustered log layout, and shared operators."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from opsledger.functions.sql import register_sql_functions
from opsledger.operators import except_distinct, union_distinct, update_where
from opsledger.plans.delivery import jobs as delivery
from opsledger.sources import (SCHEMAS, create_tables, load_csv, read_table, register_views, reset,
                               save_bucketed, update_partitions, write_partitioned)
from tests.support import data_dir, rows_of


def test_csv_round_trip(spark, scratch):
    raw = read_table(spark, data_dir("0.01"), "car_sales_raw")
    path = f"{scratch}/sales_csv"
    raw.write.option("header", True).option("nullValue", "null") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = load_csv(spark, path, SCHEMAS["car_sales_raw"])
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_csv_bad_row_fails_the_load(spark, scratch):
    path = f"{scratch}/bad.csv"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("id,auto,gasoline_consumption,price,date,person,phone,discount,brand_origin\n")
        fh.write("1,A B,null,10.00,2022-01-01,X Y,1,0,null\n")
        fh.write("two,A B,null,10.00,2022-01-01,X Y,1,0,null\n")
    with pytest.raises(Exception, match="NumberFormatException|MALFORMED"):
        load_csv(spark, path, SCHEMAS["car_sales_raw"]).collect()


def test_views_and_sql_function(spark):
    register_views(spark, data_dir("0.001"), ["employees"])
    register_sql_functions(spark)
    row = spark.sql("SELECT scale_value(550, 1) AS a, scale_value(CAST(NULL AS INT), 1) AS b").first()
    assert (row.a, row.b) == (556, None)
    assert spark.sql("SELECT count(*) FROM employees").first()[0] == 5


def test_create_and_reset_tables(spark, scratch):
    create_tables(spark, {"ops_sales": SCHEMAS["order_lines"]}, scratch)
    create_tables(spark, {"ops_sales": SCHEMAS["order_lines"]}, scratch)
    assert spark.catalog.tableExists("ops_sales")
    reset(spark, ["ops_sales"])
    assert not spark.catalog.tableExists("ops_sales")


def test_update_rewrites_only_touched_partitions(spark, scratch):
    path = f"{scratch}/employees"
    write_partitioned(read_table(spark, data_dir("0.01"), "employees").select("id", "name", "rate"), path, "id", 8)
    before = {r.id: r.rate for r in spark.read.parquet(path).collect()}
    one = min(before)
    old = set(glob.glob(f"{path}/bucket=*/*.parquet"))
    assert update_partitions(spark, path, spark.createDataFrame([(one, 777)], "id string, rate int"), "id", ["rate"], 8) == 1
    assert {r.id: r.rate for r in spark.read.parquet(path).collect()} == before | {one: 777}
    gone = old - set(glob.glob(f"{path}/bucket=*/*.parquet"))
    assert len({os.path.dirname(f) for f in gone}) == 1 and len(old) > 4


def test_bucketed_tables_prune_and_join_in_place(spark, scratch):
    orders = save_bucketed(read_table(spark, data_dir("0.01"), "delivery_orders"), "bucketed_orders", "order_id", 8, f"{scratch}/orders")
    statuses = save_bucketed(read_table(spark, data_dir("0.01"), "order_statuses"), "bucketed_statuses", "order_id", 8, f"{scratch}/statuses")

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")       # the plan then names the buckets
    assert "SelectedBucketsCount: 1 out of 8" in plan(statuses.where(F.col("order_id") == 7))
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    current = delivery.current_status_highest(orders.hint("merge"), statuses)
    assert "SortMergeJoin" in plan(current) and "Exchange" not in plan(current)
    raw = [read_table(spark, data_dir("0.01"), n) for n in ("delivery_orders", "order_statuses")]
    assert rows_of(current) == rows_of(delivery.current_status_highest(*raw))
    reset(spark, ["bucketed_orders", "bucketed_statuses"])


def test_quarterly_log_layout_prunes_partitions(spark, scratch):
    path = f"{scratch}/logs"
    counts = delivery.logs_partitioned_write(spark, read_table(spark, data_dir("0.01"), "user_logs"), path)
    assert counts.agg(F.sum("rows")).first()[0] == \
        read_table(spark, data_dir("0.01"), "user_logs").select("log_id").distinct().count()
    assert glob.glob(f"{path}/quarter=2023-Q1/*.parquet")
    q = spark.read.parquet(path).where((F.col("quarter") == "2023-Q4") & (F.col("visitor_uuid") == "x"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(quarter" in plan and "2023-Q4" in plan
    assert "EqualTo(visitor_uuid,x)" in plan


def test_update_and_set_operations(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None)], "k int, v string")
    upd = update_where(df, F.col("k") == 2, {"v": F.lit("z")})
    assert sorted(r.v or "" for r in upd.collect()) == ["", "a", "z", "z"]
    other = spark.createDataFrame([(3, None)], "k int, v string")
    assert sorted(r.k for r in except_distinct(df, other).collect()) == [1, 2]
    assert union_distinct(df, other).count() == 3


def test_valid_at_is_inclusive(spark):
    from opsledger.operators import valid_at
    df = spark.createDataFrame([(dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 1, 12)),
                                (dt.datetime(2023, 6, 2), None), (dt.datetime(2023, 1, 1), None)],
                               "b timestamp_ntz, e timestamp_ntz")
    assert valid_at(df, "b", "e", dt.date(2023, 6, 1)).count() == 2


def test_update_by_key_and_lookup_or_default(spark):
    from opsledger.operators import lookup_or_default, update_by_key
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", None)], "k int, v string, n int")
    changes = spark.createDataFrame([(2, None), (3, 5), (9, 1)], "k int, n int")
    got = sorted((r.k, r.v, r.n) for r in update_by_key(df, changes, ["k"], ["n"]).collect())
    assert got == [(1, "a", 10), (2, "b", None), (3, "c", 5)]
    facts = spark.createDataFrame([("x", "Italy"), ("y", None)], "brand string, origin string")
    dims = spark.createDataFrame([("Italy", 1), ("Germany", 2)], "name string, id int")
    looked = sorted((r.brand, r.id) for r in lookup_or_default(facts, "origin", dims, "name", "Germany").collect())
    assert looked == [("x", 1), ("y", 2)]
    missing = lookup_or_default(facts, "origin", dims.where("name = 'Italy'"), "name", "Germany")
    assert sorted((r.brand, r.id) for r in missing.collect()) == [("x", 1), ("y", None)]
