"""Named queries. Each takes a SparkSession and an export folder, and returns a DataFrame.

The queries apply the library's transformations to the exports and need no existing store; load queries use a scratch
store. The ``sql`` folder holds plain SQL reference implementations for most of them, which the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.plans import catalog, changes, design, loads, reports, storage, usage


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (loads, reports, catalog, usage, changes, design, storage)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
