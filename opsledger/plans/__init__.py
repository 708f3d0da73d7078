"""Domain jobs: car sales, venues, payroll and food delivery.

Each domain is a subpackage of DataFrame functions. Reports that can be
stated in plain SQL carry that statement as a ``.sql`` file beside their
code; the test suite runs it in DuckDB over the same tables and compares.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ["opsledger.plans.cars", "opsledger.plans.venues", "opsledger.plans.payroll",
                "opsledger.plans.delivery", "opsledger.streaming"]


def reference_sql(package: str, name: str) -> str:
    """The DuckDB statement restating report ``name`` kept in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def reference_sql_names(package: str) -> list[str]:
    """Names of all reports in ``package`` that carry a reference statement."""
    folder = resources.files(package)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def all_reference_sql() -> dict[str, str]:
    """Every reference statement of the library, by report name."""
    return {name: reference_sql(pkg, name) for pkg in SQL_PACKAGES
            for name in reference_sql_names(pkg)}
