"""Readers and writers: declared schemas, typed loads and table sinks."""

from opsledger.sources.tables import SCHEMAS, read_table, table_path
from opsledger.sources.sinks import update_partitions, write_clustered, write_partitioned
from opsledger.sources.csv import load_csv
from opsledger.sources.store import Change, TableStore
from opsledger.sources.catalog import create_tables, register_views, reset, save_bucketed

__all__ = ["SCHEMAS", "read_table", "table_path", "update_partitions", "write_clustered",
           "write_partitioned", "load_csv", "create_tables", "save_bucketed", "register_views",
           "reset", "Change", "TableStore"]
