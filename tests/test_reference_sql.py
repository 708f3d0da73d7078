"""Every library report with a reference statement equals DuckDB's answer,
on a regular scale factor and on the table copy with nulls and repeats."""

import pytest

from opsledger.plans import SQL_PACKAGES, reference_sql, reference_sql_names
from opsledger.plans.cars import run as cars
from opsledger.plans.delivery import run as delivery
from opsledger.plans.payroll import run as payroll
from opsledger.plans.venues import run as venues
from opsledger.streaming import run as streams
from tests.support import assert_same, data_dir, duck

RUNNERS = [cars, venues, payroll, delivery, streams]
CASES = [(pkg, name) for pkg in SQL_PACKAGES for name in reference_sql_names(pkg)]


def _runner(name):
    for module in RUNNERS:
        if hasattr(module, name):
            return getattr(module, name)
    raise AssertionError(f"no job named {name}")


@pytest.fixture(scope="module", params=["0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("pkg,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, tables, pkg, name):
    folder, con = tables
    assert_same(_runner(name)(spark, folder), con, reference_sql(pkg, name))
