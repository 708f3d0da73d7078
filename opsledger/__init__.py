"""opsledger: operational business analytics as composable Spark DataFrame jobs.

The package rebuilds four business workloads -- car-dealer sales, city venue
reports, payroll, and food delivery -- as DataFrame functions that run on any
Spark cluster:

* ``sources``   typed readers, CSV loading and table writers
* ``functions`` column expressions (exact rounding, ages, geodesics, JSON)
* ``operators`` reusable relational building blocks (ids, quality rules,
  ranking, spatial joins, sessionisation)
* ``plans``     the domain jobs, one module per domain
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
