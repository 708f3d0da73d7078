"""The command line lists and runs jobs."""

import subprocess
import sys

from opsledger.jobs import registry
from tests.support import data_dir


def test_registry_covers_every_run_module():
    names = set(registry())
    assert {"car_brand_year_price", "venue_closest_pair", "payroll_salary",
            "delivery_current_status", "delivery_status_stream_current"} <= names
    assert len(names) >= 75


def test_cli_writes_a_job_result(spark, scratch):
    out = f"{scratch}/prices"
    done = subprocess.run([sys.executable, "-m", "opsledger", "car_brand_year_price", data_dir("0.001"),
                           "--out", out, "--master", "local[2]", "--checkpoint-dir", scratch],
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).columns == ["brand_name", "year", "price_avg"]
