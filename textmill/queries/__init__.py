"""Predefined queries over an export of the service, each a function of ``(spark, data_dir)``.

The export is read-only: queries that write restore it into a scratch store first. Because exported
files contain placeholder content, jobs use the stub models unless a query says otherwise.

Where a result can be expressed in DuckDB SQL, the equivalent SQL follows the query as a ``*_SQL``
constant, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def get_available_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        queries |= get_module_queries(importlib.import_module(module.name))
    return queries
