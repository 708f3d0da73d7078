"""Tables that grow by published parts."""

import os

import pytest
from pyspark.sql import functions as F

from opsledger.sources import TableStore

SCHEMA = "id long, note string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def store(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    with store.change() as change:
        change.append("orders", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
        change.append("payments", spark.createDataFrame([], SCHEMA))
    return store


def _files(df):
    return {path: os.stat(path.removeprefix("file://")).st_mtime_ns for path in df.inputFiles()}


def test_appending_leaves_old_files_alone(spark, store):
    before = store.read("orders")
    old = _files(before)
    with store.change() as change:
        added = change.append("orders", spark.createDataFrame([("3", "c")], "id string, note string"))
        assert _rows(added) == [(3, "c")]
        assert _rows(change.read("orders")) == [(1, "a"), (2, "b"), (3, "c")]
        assert _rows(store.read("orders")) == [(1, "a"), (2, "b")]       # not published yet
    assert _rows(store.read("orders")) == [(1, "a"), (2, "b"), (3, "c")]
    assert old.items() <= _files(store.read("orders")).items()
    assert _rows(before) == [(1, "a"), (2, "b")]


def test_failed_change_publishes_no_table(spark, store):
    with pytest.raises(Exception, match="broken"):
        with store.change() as change:
            change.append("payments", spark.createDataFrame([(9, "paid")], SCHEMA))
            change.append("orders", spark.range(5).select("id", F.raise_error(F.lit("broken")).cast("string").alias("note")))
    assert _rows(store.read("payments")) == []
    assert _rows(store.read("orders")) == [(1, "a"), (2, "b")]


def test_missing_column_is_refused(spark, store):
    with pytest.raises(Exception, match="note"):
        with store.change() as change:
            change.append("orders", spark.range(1))


def test_replacing_and_adopting(spark, store, scratch):
    spark.createDataFrame([(7, "given")], SCHEMA).write.parquet(f"{scratch}/given.parquet")
    store.adopt({"orders": f"{scratch}/given.parquet", "given": f"{scratch}/given.parquet"})
    assert store.names() == ["given", "orders", "payments"]
    assert _rows(store.read("orders")) == [(1, "a"), (2, "b")]
    with store.change() as change:
        change.append("given", spark.createDataFrame([(8, None)], SCHEMA))
        change.replace("orders", spark.range(2))
    assert _rows(store.read("given")) == [(7, "given"), (8, None)]
    assert store.read("orders").columns == ["id"]


def test_second_writer_is_refused(spark, store):
    with pytest.raises(Exception, match="exists"):
        with store.change() as one:
            one.append("orders", spark.createDataFrame([(3, "one")], SCHEMA))
            with store.change() as other:
                other.append("orders", spark.createDataFrame([(3, "other")], SCHEMA))
    assert _rows(store.read("orders"))[-1] == (3, "other")


def test_entry_left_empty_by_a_lost_writer_is_filled(spark, store):
    os.makedirs(f"{store.path}/log/000000000002")
    with store.change() as change:
        change.append("payments", spark.createDataFrame([(1, "late")], SCHEMA))
    assert _rows(store.read("payments")) == [(1, "late")]


def test_ids_follow_the_stored_mark(spark, store):
    with store.change() as change:
        assert change.next_ids("order_id", 10, lambda: 101) == 101
        assert change.next_ids("order_id", 5) == 111
    with pytest.raises(RuntimeError):
        with store.change() as change:
            assert change.next_ids("order_id", 3) == 116
            raise RuntimeError
    with store.change() as change:
        assert change.next_ids("order_id", 3) == 116        # the batch is repeated after its failure
