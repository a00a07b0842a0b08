"""Helpers for row-level array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it repeatedly or in nested loops."""
    return F.transform(F.array(value), func)[0]


def run_ends(ordered: Column) -> Column:
    """Return the exclusive end index of each run of equal values, e.g. `[2, 3]` for `[a, a, b]`."""
    ends = F.transform(ordered, lambda _, index: index + 1)
    return F.filter(ends, lambda end: ~ordered[end - 1].eqNullSafe(F.get(ordered, end)))


def map_runs(ordered: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(start, end)` to each run of equal values; `start` is inclusive and `end` is exclusive."""

    def apply_to_runs(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, index: func(F.coalesce(F.get(ends, index - 1), F.lit(0)), end),
        )

    return bind_once(run_ends(ordered), apply_to_runs)


def collect_in_order(value: Column | str, *order_by: Column | str) -> Column:
    """Collect a group's values into an array sorted ascending by `order_by`. Use only for groups of bounded size."""
    return F.sort_array(
        F.collect_list(F.struct(*order_by, as_column(value).alias("_value")))
    )["_value"]
