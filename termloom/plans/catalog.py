"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from termloom.plans import (
    corpus,
    corpus_search,
    estimates,
    index_folders,
    learning,
    saved_results,
    store_loads,
    store_search,
    store_upkeep,
    streams,
)

_MODULES = (
    corpus,
    corpus_search,
    index_folders,
    saved_results,
    store_loads,
    store_search,
    store_upkeep,
    streams,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent to the query with its default arguments, or None if there is none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
