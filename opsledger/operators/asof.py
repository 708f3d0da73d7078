"""Joins each row to the latest earlier row of the same key.

A window over a whole key would sort a hot key in a single task. As in
``sessionize``, rows are windowed per key and hour; the last match of every
earlier hour is carried forward over one row per key and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(df: DataFrame, events: DataFrame, key: str, at: str, event_at: str,
                  order: Sequence[str], out: str = "latest") -> DataFrame:
    """Add ``out``: a struct of the columns of ``events`` from the row with the same
    ``key`` and the latest ``event_at`` not after ``at``.

    Among events of one time the greatest by the columns ``order`` counts. Rows
    without such an event, or with a null key or time, get null. Every row of ``df``
    is returned once.
    """
    first = [event_at, *order]
    fields = [*first, *[c for c in events.columns if c not in first]]
    seen = events.where(F.col(key).isNotNull() & F.col(event_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_at).alias("_at"), F.struct(*fields).alias("_event"))
    asked = df.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*df.columns).alias("_row"))
    both = asked.unionByName(seen, allowMissingColumns=True).withColumn("_hour", F.date_trunc("hour", "_at"))

    # the default frame of an ordered window takes in all rows of the current time
    within = both.withColumn("_own", F.max("_event").over(Window.partitionBy("_key", "_hour").orderBy("_at"))) \
        .where(F.col("_row").isNotNull())
    hours = both.groupBy("_key", "_hour").agg(F.max("_event").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("_carried", F.max("_last").over(earlier)).where(F.col("_carried").isNotNull())
    return within.join(carried.drop("_last"), ["_key", "_hour"], "left") \
        .select("_row.*", F.coalesce("_own", "_carried").alias(out))
