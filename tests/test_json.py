"""JSON text as rows and exact values."""

import json

import pytest
from pyspark.sql import functions as F

from opsledger.functions.json import array_rows, quote_numbers

MENU = '{"Pizza 4": {"a \\"1.50\\" : 2": 1050.50, "b": -0.10, "c":1e3 , "d": "7.0"}, "x": [1, 2.0, true, null, {"n": 3}]}'


def _quoted(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(quote_numbers(F.col("t"))).first()[0]


def test_numbers_keep_their_text(spark):
    got = json.loads(_quoted(spark, MENU))
    assert got == {"Pizza 4": {'a "1.50" : 2': "1050.50", "b": "-0.10", "c": "1e3", "d": "7.0"}, "x": ["1", "2.0", True, None, {"n": "3"}]}
    assert [_quoted(spark, t) for t in ("", "{}", "12", None)] == ["", "{}", '"12"', None]
    long = json.dumps({"k" * 100_000 + str(i): i for i in range(20)} | {str(i): "s" for i in range(20_000)})
    assert json.loads(_quoted(spark, long))["1"] == "s"


def test_array_rows_are_ordered_across_arrays(spark):
    df = spark.createDataFrame([(2, '[{"id": "a", "pct": 3}]'), (1, '[{"id": "a", "pct": 1.5}, {"id": "b"}]'), (3, None), (4, "[]")],
                               "no int, changes string")
    rows = array_rows(df, "changes", "id string, pct decimal(6,2)", "no").orderBy("pos").collect()
    assert [(r.id, None if r.pct is None else float(r.pct)) for r in rows] == [("a", 1.5), ("b", None), ("a", 3.0)]
    with pytest.raises(Exception):
        array_rows(spark.createDataFrame([(1, '[{"id": ')], "no int, changes string"), "changes", "id string", "no").collect()
