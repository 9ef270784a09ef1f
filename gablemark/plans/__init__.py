"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new run directory and log its path. Each module has a companion
``*_sql.py`` with equivalent DuckDB SQL, which the tests use to verify the query results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "deliveries",
    "quality",
    "cleaning",
    "features",
    "profiles",
    "markets",
    "scoring",
    "valuations",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
