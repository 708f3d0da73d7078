"""Dealer exports that arrive as CSV files, one after another, into sales and customer tables with lasting ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.operators import assign_ids
from opsledger.plans.cars.jobs import customer_names
from opsledger.sources import SCHEMAS, TableStore, load_csv

CUSTOMER = ["first_name", "last_name", "phone"]


def _by_key(known: DataFrame) -> DataFrame:
    """Ids of known customers by a struct of their names and phone; structs compare with nulls being equal."""
    return _shuffled(known.select("customer_id", F.struct(*CUSTOMER).alias("customer")))


def _shuffled(stored: DataFrame) -> DataFrame:
    """``stored`` for a join by shuffle. Stored tables grow with every import, so none is broadcast through the driver."""
    return stored.hint("merge")


def import_export(store: TableStore, path: str) -> None:
    """Add the sales of the CSV export at ``path`` to ``car_sales`` and their new customers to ``car_customers``.

    Sales are known by their id, customers by first name, last name and phone, nulls being equal.
    Known ones keep their rows and ids, so importing a file again changes nothing. A line that doesn't
    fit the declared types fails the whole file, and nothing of it is stored.
    """
    rows = load_csv(store.spark, path, SCHEMAS["car_sales_raw"], multi_line=True)
    first_name, last_name = customer_names()
    sales = rows.dropDuplicates(["id"]) \
        .withColumn("customer", F.struct(first_name.alias("first_name"), last_name.alias("last_name"), "phone"))
    people = sales.select("customer").distinct()
    if "car_sales" in store.names():
        sales = sales.join(_shuffled(store.read("car_sales").select("id")), "id", "left_anti")
        people = sales.select("customer").distinct().join(_by_key(store.read("car_customers")), "customer", "left_anti")
    people = people.select("customer.*")
    with store.change() as change:
        first = change.next_ids("car_customer_id", people.count())
        change.append("car_customers", assign_ids(people, CUSTOMER, "customer_id", first).select("customer_id", *CUSTOMER))
        change.append("car_sales", sales.join(_by_key(change.read("car_customers")), "customer").select(*rows.columns, "customer_id"))
