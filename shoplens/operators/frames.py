"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from shoplens.functions.text import trim_to_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that they are evaluated exactly once per row.

    Predicate pushdown inlines a column's expression into every filter that uses it, which would repeat
    any parsing. Filters on a generator's output are not pushed down, so ``inline`` emits the columns.
    """
    columns_struct = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns],
        inline(array(columns_struct))
    )


def normalize_string_columns(df: DataFrame) -> DataFrame:
    """Trim every string column and convert empty strings to null."""
    return df.withColumns(
        {name: trim_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )
