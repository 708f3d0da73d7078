"""Shares, flows and the documents they choose."""

import pytest
from pyspark.sql import functions as F

from opsledger.llm.common import word_count
from opsledger.llm.mixing import capped_shares, mix_sources, repetition_flow


def test_shares_hand_excess_on():
    assert capped_shares([100, 100, 10], [1, 1, 2], 210, 3) == [90, 90, 30]
    assert capped_shares([10, 10], [1, 1], 100, 3) == [30, 30]
    assert capped_shares([10, 0], [0, 1], 10, 3) == [0.0, 0.0]


def test_flow_reroutes_shared_documents():
    # the shared set must go to source 1, since source 0 has documents of its own
    assert repetition_flow([10, 10], [[0], [0, 1]], [10, 10], 3) == pytest.approx([10, 10])
    # repetition spreads: two copies of both rather than three of one
    assert repetition_flow([10, 10], [[0], [0]], [40], 3) == pytest.approx([20, 20])
    assert repetition_flow([10], [[0]], [99], 3) == pytest.approx([30])
    # source 1 only reaches its quota if source 0 gives up the shared words it took first
    assert sum(repetition_flow([10, 5, 5], [[0, 1], [0], [1]], [15, 15], 2)) == pytest.approx(30)


def test_sources_meet_their_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.repeat(F.lit("w "), (F.pmod(F.xxhash64("id"), F.lit(90)) + F.when(F.col("id") % 500 == 0, 900).otherwise(0)).cast("int")).alias("text"),
        F.lit("kept").alias("size"))
    mixed = mix_sources(docs, word_count(F.col("text")), F.array("source"), (1, 2, 3))
    rows = mixed.collect()
    assert len(rows) == 6000 and all(r["size"] == len(r["text"].split()) for r in rows)
    assert all(r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"] if r["size"] else r["taken"] == 0 for r in rows)
    sums = mixed.groupBy("source").agg(F.sum("size").alias("s"), F.sum("taken").alias("t"), F.first("target").alias("target"),
                                       F.first("source_size").alias("source_size")).collect()
    order = sorted(sums, key=lambda r: (r["source"] is None, r["source"] or ""))
    assert [r["target"] for r in order] == pytest.approx(capped_shares([r["s"] for r in order], [1, 2, 3, 1, 2, 3, 1], sum(r["s"] for r in order), 3))
    assert all(r["source_size"] == r["s"] and abs(r["t"] - r["target"]) < 5 for r in order)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, rows))


def test_documents_of_several_sources_and_odd_rows(spark):
    rows = [(1, "a b", ["x", "y"]), (1, "a b", ["x", "y"]), (2, None, ["x"]), (3, "c d e", ["y", None]), (4, "lost", []), (None, "f", ["x", "x"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tags array<string>")
    got = mix_sources(docs, word_count(F.col("text")), F.col("tags"), {"x": 1.0, "y": 1.0}).collect()
    assert len(got) == 6
    assert all(r["taken"] == 0 for r in got if r["doc_id"] in (2, 4))
    assert mix_sources(docs.limit(0), word_count(F.col("text")), F.col("tags"), {"x": 1.0}).count() == 0


def test_word_count(spark):
    texts = [None, "", " ", "a", " a", "a ", "\t\n\v\f\r ", "a b c\x1fd\r\ne", "  x  y  "]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(word_count(F.col("t"))).collect()
    assert [r[0] for r in got] == [0, 0, 0, 1, 1, 1, 0, 3, 2]
