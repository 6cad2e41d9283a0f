"""Predefined queries: functions that take ``(spark, data_dir)`` and read from a directory of input tables.

Queries that publish catalog tables write to the lake configured by the session options ``spark.holdfast.root`` and
``spark.holdfast.database``, which the CLI sets. If no root is set, and for all other zones, a query
creates a scratch lake under ``spark.checkpoint.dir``. No query writes to ``data_dir``.

Queries that can be expressed in SQL have an equivalent DuckDB statement named after them. It documents
the expected result, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
