"""Dealer exports imported one after another."""

import pytest
from pyspark.sql import functions as F

from opsledger.plans.cars import imports
from opsledger.plans.cars.imports import import_export
from opsledger.sources import SCHEMAS, TableStore
from opsledger.sources.store import Change
from tests.support import rows_of

HEADER = ",".join(SCHEMAS["car_sales_raw"].names)


def _export(folder, name, *lines):
    path = f"{folder}/{name}.csv"
    with open(path, "w", newline="") as file:
        file.write("\n".join([HEADER, *lines]) + "\n")
    return path


def test_tables_grow_and_ids_last(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    one = _export(scratch, "2020", '1,"Lada ""X""  5, red ",null,10.00,2020-01-01,Dr. Ann Lee,+1,0,""', "1,a,null,1.00,2020-01-01,Dr. Ann Lee,+1,0,null",
                  '2,"two\r\nlines",7.10,5.00,2020-02-01,null,null,5,null')
    two = _export(scratch, "2021", "3,b,null,1.00,2021-01-01,Ann Lee MD,+1,0,null", "4,c,null,1.00,null,Bo Ek,+1,0,null", "2,x,null,1.00,null,Bo Ek,+1,0,null")
    import_export(store, one)
    first = {r.id: r.customer_id for r in store.read("car_sales").collect()}
    assert sorted(first) == [1, 2] and set(first.values()) == {1, 2}
    import_export(store, two)
    sales = {r.id: r for r in store.read("car_sales").collect()}
    assert {i: r.customer_id for i, r in sales.items()} == first | {3: first[1], 4: 3}
    assert (sales[2].auto, sales[2].person, sales[2].brand_origin) == ("two\r\nlines", None, None)
    before = rows_of(store.read("car_sales"))
    import_export(store, one)
    assert rows_of(store.read("car_sales")) == before and store.read("car_customers").count() == 3


def test_broken_line_fails_its_file(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    good = "5,b,null,1.00,2021-01-01,Ann Lee,+1,0,null"
    with pytest.raises(Exception):
        import_export(store, _export(scratch, "bad", good, "six,b,null,1.00,2021-01-01,Ann Lee,+1,0,null"))
    assert store.names() == []
    import_export(store, _export(scratch, "good", good))
    assert store.read("car_sales").where(F.col("id") == 5).count() == 1


def test_stored_tables_are_joined_without_broadcast(spark, scratch, monkeypatch, capsys):
    store = TableStore(spark, f"{scratch}/tables")
    import_export(store, _export(scratch, "2020", "1,a,null,1.00,2020-01-01,Ann Lee,+1,0,null"))
    append, assign_ids, plans = Change.append, imports.assign_ids, {}

    def noted(name, rows):
        capsys.readouterr()
        rows.explain()
        plans[name] = capsys.readouterr().out
        return rows

    monkeypatch.setattr(imports, "assign_ids", lambda people, *rest: assign_ids(noted("new customers", people), *rest))
    monkeypatch.setattr(Change, "append", lambda self, name, rows: append(self, name, noted(name, rows)))
    import_export(store, _export(scratch, "2021", "2,b,null,1.00,2021-01-01,Bo Ek,+1,0,null"))
    for name in ("new customers", "car_sales"):
        assert plans[name].count("SortMergeJoin") == 2 and "Broadcast" not in plans[name]
    assert store.read("car_sales").count() == store.read("car_customers").count() == 2
