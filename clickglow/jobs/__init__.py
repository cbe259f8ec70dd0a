"""Runnable jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write data accept ``output``, the directory for their tables and checkpoints, which
defaults to a new directory under ``spark.checkpoint.dir``. Streaming jobs here replay the archived
tables as streams and then stop; ``clickglow.streaming`` provides the same queries for live sources.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use as
the reference for job results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

MODULES = (
    "recommend",
    "messages",
    "catalog",
    "affinity",
    "serving",
    "changelog",
    "storefront",
    "monitoring",
    "streams",
    "models",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
