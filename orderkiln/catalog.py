"""Registry of named queries that run against a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from orderkiln.models import queries as models
from orderkiln.operators import queries as operators
from orderkiln.plans import queries as plans
from orderkiln.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(operators, plans, reports, models)
