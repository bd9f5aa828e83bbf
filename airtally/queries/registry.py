"""Registry that maps query names to query functions."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from airtally.queries import features, loads, models, reports, steps, streams, weekly

type Query = Callable[..., DataFrame]

QUERY_MODULES = (loads, weekly, features, reports, models, streams, steps)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in one of the `QUERY_MODULES`, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in discover_queries(module).items()
}
