"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodmill.plans import (
    batches,
    clusters,
    feeds,
    logs,
    quality,
    store,
    text,
    training,
    tuning,
    workflows,
)

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
MODULES = (
    workflows,
    feeds,
    batches,
    store,
    text,
    training,
    tuning,
    quality,
    clusters,
    logs,
)
QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
