"""Tables that grow by published parts.

A store keeps related tables below one folder. A change writes its rows as new Parquet parts beside
the old ones and then publishes all of them, for all tables, with one small log entry. Old rows are
never copied, readers see the whole change or nothing of it, and a job that fails half-way leaves
only files that no table refers to.

    store = TableStore(spark, "/shared/delivery")
    with store.change() as change:
        change.append("payments", payments)
        change.append("order_statuses", statuses)
        paid = change.read("order_statuses")      # stored rows and those just added
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_EMPTY = {"version": 0, "tables": {}, "sequences": {}}


class TableStore:
    """Named tables below ``path``, as they were published last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _state(self) -> dict:
        version = F.get_json_object("value", "$.version").cast("long")
        try:
            entries = self.spark.read.text(f"{self.path}/log/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return json.loads(json.dumps(_EMPTY))
        return json.loads(entries.agg(F.max_by("value", version)).first()[0])

    def _publish(self, state: dict) -> None:
        """Add the next log entry; fails if another writer has added it meanwhile."""
        state["version"] += 1
        entry = self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
        path = f"{self.path}/log/{state['version']:012d}"
        try:
            entry.write.text(path)
        except AnalysisException:
            if not self.spark.read.text(path).isEmpty():
                raise
            entry.write.mode("append").text(path)       # a writer died before its entry was there

    def _read(self, state: dict, name: str) -> DataFrame:
        table = state["tables"][name]
        return self.spark.read.schema(StructType.fromJson(table["schema"])).parquet(*table["parts"])

    def names(self) -> list[str]:
        """Names of the stored tables."""
        return sorted(self._state()["tables"])

    def read(self, name: str) -> DataFrame:
        """Table ``name`` as published last. Later changes don't affect the result."""
        return self._read(self._state(), name)

    def adopt(self, tables: Mapping[str, str]) -> None:
        """Begin tables with Parquet files or folders where they stand, by name and path; names already stored keep their rows."""
        state = self._state()
        new = {name: path for name, path in tables.items() if name not in state["tables"]}
        for name, path in new.items():
            state["tables"][name] = {"schema": self.spark.read.parquet(path).schema.jsonValue(), "parts": [path]}
        if new:
            self._publish(state)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Collect additions to any number of tables and publish them together on leaving the block.

        An exception inside the block publishes nothing.
        """
        change = Change(self)
        yield change
        self._publish(change.state)


class Change:
    """Parts written but not yet published. Reads see them together with the stored rows."""

    def __init__(self, store: TableStore):
        self._store, self.state = store, store._state()

    def names(self) -> list[str]:
        """Names of the stored tables and of those this change has begun."""
        return sorted(self.state["tables"])

    def read(self, name: str) -> DataFrame:
        """Table ``name`` with everything this change has added so far."""
        return self._store._read(self.state, name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to table ``name`` (a new one if there is none) and return them as stored."""
        old = self.state["tables"].get(name)
        if old:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromJson(old["schema"])])
        return self._write(name, rows, old["parts"] if old else [])

    def replace(self, name: str, rows: DataFrame, save: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
        """Let table ``name`` consist of ``rows`` alone and return them as stored.

        ``save`` writes them to a given path as Parquet in a layout of its own.
        """
        return self._write(name, rows, [], save)

    def next_ids(self, sequence: str, count: int, start: Callable[[], int] = lambda: 1) -> int:
        """First of the next ``count`` ids of ``sequence``.

        ``start`` is asked once, when the sequence begins; after that only the stored mark is read,
        never a table. The mark is published with the rows, so a batch that failed gets the same ids again.
        """
        marks = self.state["sequences"]
        first = marks[sequence] if sequence in marks else start()
        marks[sequence] = first + count
        return first

    def _write(self, name: str, rows: DataFrame, parts: list[str], save: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
        path = f"{self._store.path}/parts/{uuid.uuid4().hex}/{name}"
        save(rows, path) if save else rows.write.parquet(path)
        written = self._store.spark.read.parquet(path)
        schema = self.state["tables"][name]["schema"] if parts else written.schema.jsonValue()
        self.state["tables"][name] = {"schema": schema, "parts": [*parts, path]}
        return written
