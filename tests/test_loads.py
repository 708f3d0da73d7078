"""The normalising loads: ids unique and positive, foreign keys resolve,
UUID keys derive from natural keys, and a rerun rewrites identical tables."""

from pyspark.sql import functions as F

from opsledger.plans.cars import run as cars
from opsledger.plans.delivery import run as delivery
from opsledger.plans.venues import run as venues
from opsledger.functions import UUID_PATTERN
from opsledger.sources import TableStore
from tests.support import data_dir, rows_of


def _tables(spark, out, names):
    store = TableStore(spark, out)
    return {n: store.read(n) for n in names}


def test_car_load_keys_and_rerun(spark, scratch):
    folder = data_dir("odd")
    first = rows_of(cars.car_load_normalise(spark, folder, scratch))
    names = ["countries", "brands", "models", "colors", "customers", "sales"]
    t = _tables(spark, scratch, names)
    snapshot = {n: rows_of(df) for n, df in t.items()}
    for name, df in t.items():
        assert df.where(F.col("id") <= 0).count() == 0, name
        assert df.select("id").distinct().count() == df.count(), name
    sales = t["sales"]
    for fk, dim in (("model_id", "models"), ("color_id", "colors"), ("customer_id", "customers")):
        assert sales.join(t[dim], sales[fk] == t[dim]["id"], "left_anti").count() == 0, fk
    models = t["models"]
    assert models.join(t["brands"], models["brand_id"] == t["brands"]["id"], "left_anti").count() == 0
    again = rows_of(cars.car_load_normalise(spark, folder, scratch))
    assert again == first
    assert {n: rows_of(df) for n, df in _tables(spark, scratch, names).items()} == snapshot


def test_venue_load_uuids_are_stable(spark, scratch):
    folder = data_dir("odd")
    venues.venue_load_normalise(spark, folder, scratch)
    rest = TableStore(spark, scratch).read("restaurants")
    assert rest.where(~F.col("restaurant_uuid").rlike(UUID_PATTERN)).count() == 0
    before = rows_of(rest)
    sales = TableStore(spark, scratch).read("sales")
    assert sales.join(rest, "restaurant_uuid", "left_anti").count() == 0
    assert sales.groupBy("restaurant_uuid", "date").count().where("count > 1").count() == 0
    venues.venue_load_normalise(spark, folder, scratch)
    assert rows_of(TableStore(spark, scratch).read("restaurants")) == before


def test_ingest_rerun_replaces(spark, scratch):
    folder = data_dir("odd")
    first = rows_of(delivery.delivery_ingest(spark, folder, scratch))
    assert rows_of(delivery.delivery_ingest(spark, folder, scratch)) == first
    logs = TableStore(spark, scratch).read("user_logs")
    assert logs.select("log_id").distinct().count() == logs.count()
    assert "quarter" in logs.columns
