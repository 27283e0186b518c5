"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    ingest,
    investigation,
    models,
    operations,
    quality,
    rules,
    store,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        store,
        models,
        quality,
        rules,
        operations,
        investigation,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_parameters(name: str) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
