"""Registry of runnable jobs: every ``(spark, folder)`` function of the
``run`` modules, by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RUN_MODULES = ["opsledger.plans.cars.run", "opsledger.plans.venues.run",
               "opsledger.plans.payroll.run", "opsledger.plans.delivery.run",
               "opsledger.streaming.run"]
PREFIXES = ("car_", "venue_", "payroll_", "delivery_")


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name to function, for every job that runs on the raw tables alone."""
    out = {}
    for name in RUN_MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.startswith(PREFIXES) and fn.__module__ == module.__name__:
                out[fname] = fn
    return out
