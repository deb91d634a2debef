"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voltspan.plans import (
    fleet,
    forecasts,
    readings,
    sessions,
    storage,
    streams,
    telemetry,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: query
    for module in (
        telemetry,
        sessions,
        readings,
        storage,
        streams,
        fleet,
        forecasts,
        words,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
