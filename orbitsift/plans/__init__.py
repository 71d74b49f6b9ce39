"""Predefined queries over a data directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or run
streams use a new directory under ``spark.checkpoint.dir`` and return the written data. Each query
module has a matching ``*_sql`` module with equivalent DuckDB SQL, used to validate the results
independently.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("catalog", "downloads", "feed", "messages", "streams", "models")


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the queries for one of the ``AREAS``, keyed by name."""
    module = importlib.import_module(f"{__name__}.{area}")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
