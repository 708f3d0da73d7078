"""Streams resume from their checkpoint: input split over two runs gives the
same table as one batch over everything, with nothing lost or repeated."""

import os

import duckdb
import pyarrow.parquet as pq

from opsledger.plans import reference_sql
from opsledger.streaming import core, jobs
from opsledger.sources import read_table
from tests.support import data_dir, rows_of, sql_rows

def _stage(source_dir, scratch, name, parts=4):
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    folder = f"{scratch}/in"
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    # repeat the first rows at the end, as late duplicate deliveries
    chunks.append(table.slice(0, min(25, table.num_rows)))
    return folder, chunks


def _write(folder, name, chunks, start):
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/{name}.parquet/part-{start + i:03d}.parquet")


def _run_twice(spark, scratch, name, start_fn, read_fn):
    source = data_dir("0.01")
    folder, chunks = _stage(source, scratch, name)
    out = f"{scratch}/out"
    _write(folder, name, chunks[:2], 0)
    start_fn(core.stream_table(spark, folder, name, max_files_per_trigger=1), out)
    _write(folder, name, chunks[2:], 2)
    start_fn(core.stream_table(spark, folder, name, max_files_per_trigger=1), out)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    for extra in ("projects",):
        con.execute(f"CREATE VIEW {extra} AS SELECT * FROM read_parquet('{source}/{extra}.parquet')")
    return read_fn(out), con


def test_status_stream_resumes(spark, scratch):
    got, con = _run_twice(spark, scratch, "order_statuses",
                          lambda s, o: jobs.status_current_stream(spark, s, o),
                          lambda o: jobs.status_current(spark, o))
    assert rows_of(got) == sql_rows(con, reference_sql("opsledger.streaming", "delivery_status_stream_current"))


def test_log_stream_resumes(spark, scratch):
    got, con = _run_twice(spark, scratch, "user_logs",
                          lambda s, o: jobs.log_daily_events_stream(spark, s, o),
                          lambda o: jobs.log_daily_events(spark, o))
    assert rows_of(got) == sql_rows(con, reference_sql("opsledger.streaming", "delivery_log_stream_daily_events"))


def test_venue_stream_resumes(spark, scratch):
    got, con = _run_twice(spark, scratch, "venue_reports",
                          lambda s, o: jobs.venue_sales_stream(spark, s, o),
                          lambda o: jobs.venue_sales_merged(spark, o))
    assert rows_of(got) == sql_rows(con, reference_sql("opsledger.streaming", "venue_report_stream_sales"))


def test_compaction_keeps_the_current_table(spark, scratch):
    source = data_dir("0.01")
    folder, chunks = _stage(source, scratch, "order_statuses")
    out = f"{scratch}/out"
    _write(folder, "order_statuses", chunks[:2], 0)
    jobs.status_current_stream(spark, core.stream_table(spark, folder, "order_statuses", 1), out)
    before = rows_of(jobs.status_current(spark, out))
    upto = core.compact_versions(spark, f"{out}/versions", ["order_id"])
    assert upto >= 1
    assert rows_of(jobs.status_current(spark, out)) == before
    _write(folder, "order_statuses", chunks[2:], 2)
    jobs.status_current_stream(spark, core.stream_table(spark, folder, "order_statuses", 1), out)
    assert core.compact_versions(spark, f"{out}/versions", ["order_id"]) > upto
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_statuses AS SELECT * FROM read_parquet('{folder}/order_statuses.parquet/*.parquet')")
    want = sql_rows(con, reference_sql("opsledger.streaming", "delivery_status_stream_current"))
    assert rows_of(jobs.status_current(spark, out)) == want
