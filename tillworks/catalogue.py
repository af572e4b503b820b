"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import queries as analytics
from tillworks.lake import queries as lake
from tillworks.quality import queries as quality
from tillworks.reports import queries as reports
from tillworks.streaming import queries as streaming
from tillworks.warehouse import queries as warehouse

QUERY_MODULES = (lake, warehouse, reports, quality, streaming, analytics)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``QUERY_MODULES``. Each takes a session and a dataset path."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
