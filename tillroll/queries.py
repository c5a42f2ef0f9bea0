"""Registry of all queries that run against a table archive, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.baskets import queries as baskets
from tillroll.models import queries as models
from tillroll.plans import queries as plans
from tillroll.quality import queries as quality
from tillroll.reports import queries as reports
from tillroll.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, reports, baskets, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
