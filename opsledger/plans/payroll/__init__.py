"""Payroll: hourly rates, projects and time logs.

The stored procedures of a transactional payroll system are re-expressed as
bulk jobs over a table of requests. Each job returns its new table snapshots
and a per-request outcome (rejections carry a reason instead of raising), and
writing them is a separate step, so a batch either lands whole or not at all.
"""

from opsledger.plans.payroll import jobs

__all__ = ["jobs"]
