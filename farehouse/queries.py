"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import queries as analytics
from farehouse.models import queries as models
from farehouse.plans import queries as plans
from farehouse.quality import queries as quality
from farehouse.reports import queries as reports

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, quality, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
