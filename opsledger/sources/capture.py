"""Table writes that report every inserted and updated row as an event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.operators.relational import update_by_key
from opsledger.sources.store import Change


def write_rows(change: Change, name: str, key: str, inserts: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert rows into table ``name`` and then apply ``updates``; returns one event per row written.

    ``inserts`` has the table's columns. ``updates`` has ``key``, ``seq`` (1, 2, ... in the order in
    which they apply to a key) and the columns they set; a key may be updated several times, the
    inserted ones included. Updates of unknown keys must have been left out. An event has ``key``,
    ``op`` (insert or update), ``seq`` (0 for an insert) and the values of the updated columns after it.

    Events are stored with the change as ``<name>_events``, so whatever follows from them, such as a
    history, sees the same rows as the table.
    """
    columns = [c for c in updates.columns if c not in (key, "seq")]
    inserted = inserts.select(key, F.lit("insert").alias("op"), F.lit(0).alias("seq"), *columns)
    updated = updates.select(key, F.lit("update").alias("op"), F.col("seq").cast("int").alias("seq"), *columns)
    events = change.append(f"{name}_events", inserted.unionByName(updated))
    last = events.where("op = 'update'").groupBy(key) \
        .agg(F.max_by(F.struct(*columns), "seq").alias("_row")).select(key, "_row.*")
    change.replace(name, update_by_key(change.read(name).unionByName(inserts), last, [key], columns))
    return events
