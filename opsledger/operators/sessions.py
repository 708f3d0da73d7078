"""Sessionisation that splits a hot key across tasks.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every event of one key
to one task; a crawler holding a large share of the log would then be sorted
by a single task. Here events are windowed per (key, day) chunk. The only
per-key window runs over one row per chunk, carrying the previous chunk's
last time and latest session start across chunk borders, and a single join
brings that back to the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(col.cast("timestamp"))


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, out: str = "session_start",
               distinct_on: str | None = None) -> DataFrame:
    """Add ``out``: the start time of each event's session.

    A session starts at an event whose gap to the key's previous event
    exceeds ``gap_seconds``; events with equal times share a session. With
    ``distinct_on``, rows repeating that column (exact copies with the same
    key and time) are dropped inside the same window instead of by a
    separate shuffle.
    """
    gap = gap_seconds * 1_000_000
    ev = df.withColumn("_chunk", F.to_date(F.col(ts)))
    order = [F.col(ts)] + ([F.col(distinct_on)] if distinct_on else [])
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(ts).over(in_chunk)
    ev = ev.withColumn("_prev", prev)
    if distinct_on:
        ev = ev.withColumn("_copy", F.coalesce(
            F.lag(distinct_on).over(in_chunk) == F.col(distinct_on), F.lit(False)))
    inner = F.when(F.col("_prev").isNotNull() & ((_micros(ts) - _micros("_prev")) > gap), F.col(ts))
    ev = ev.withColumn("_inner", F.max(inner).over(running))

    chunks = ev.groupBy(key, "_chunk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                           F.max("_inner").alias("_inner_max"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(by_chunk)
    opens = prev_last.isNull() | ((_micros("_first") - _micros(prev_last)) > gap)
    chunks = chunks.withColumn("_open", F.when(opens, F.col("_first")))
    latest = F.coalesce(F.col("_inner_max"), F.col("_open"))
    chunks = chunks.withColumn("_carry", F.max(latest).over(
        by_chunk.rowsBetween(Window.unboundedPreceding, -1)))

    ev = ev.join(chunks.select(key, "_chunk", "_open", "_carry"), [key, "_chunk"])
    if distinct_on:
        ev = ev.where(~F.col("_copy")).drop("_copy")
    return ev.withColumn(out, F.coalesce(F.col("_inner"), F.col("_open"), F.col("_carry"))) \
        .drop("_chunk", "_prev", "_inner", "_open", "_carry")
