"""Array helpers for ordered aggregation and lookups in small literal arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    sort_array,
    struct,
)


def collect_in_order(value: Column | str, position: Column | str) -> Column:
    """Collect values into an array sorted by position. Use only for bounded groups, such as a top five."""
    value, position = (
        col(column) if isinstance(column, str) else column
        for column in (value, position)
    )
    return sort_array(
        collect_list(struct(position.alias("position"), value.alias("value")))
    )["value"]


def array_or_empty(values: Column | str) -> Column:
    return coalesce(values, array())


def literal_array_get(values: Iterable[int], index: Column | str) -> Column:
    """Return the element of a literal integer array at a zero-based index."""
    return get(
        expr(f"cast(array({', '.join(map(str, values))}) as array<bigint>)"), index
    )
