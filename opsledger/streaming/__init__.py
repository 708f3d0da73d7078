"""Structured Streaming versions of the incremental jobs.

Each stream reads a raw table as files arrive, keeps its state in the
checkpointed state store, and writes every micro-batch with an idempotent
``foreachBatch``: batch ``b`` always lands in the folder ``batch_id=b``,
so a batch replayed after a failure overwrites its own output and a restart
from the checkpoint neither loses nor repeats rows. The current table is the
newest version of each key across batch folders.
"""

from opsledger.streaming.core import (compact_versions, latest_versions, run_to_completion,
                                      stream_table, versioned_sink)
from opsledger.streaming.jobs import (log_daily_events, log_daily_events_stream,
                                      log_work_stream, status_current, status_current_stream,
                                      venue_sales_merged, venue_sales_stream, work_decisions)

__all__ = ["compact_versions", "latest_versions", "run_to_completion", "stream_table", "versioned_sink",
           "log_daily_events", "log_daily_events_stream", "log_work_stream", "status_current",
           "status_current_stream", "venue_sales_merged", "venue_sales_stream",
           "work_decisions"]
