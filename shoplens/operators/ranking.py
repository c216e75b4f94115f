"""Ranking and row numbering that avoid shuffling a large group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shoplens.functions.arrays import literal_array_get
from shoplens.workspace import materialize

# monotonically_increasing_id() stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank`` column.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def assign_global_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number and a ``_range`` partition id; return the DataFrame and its row count.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": spark_partition_id(),
                name: monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    return partitioned.withColumn(
        name, col(name) + literal_array_get(offsets, "_range")
    ), sum(sizes.values())


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number in the given order, restarting for each non-null ``within`` key."""
    numbered, _ = assign_global_row_numbers(df, [*within, *order_by], name)
    if not within:
        return numbered.drop("_range")
    # Including the partition id in the join key keeps a skewed group spread across partitions.
    join_keys = [*within, "_range"]
    starts = numbered.groupBy(*join_keys).agg(F.min(name).alias("_first"))
    offsets = starts.select(
        *join_keys,
        (F.min("_first").over(Window.partitionBy(*within)) - 1).alias("_before")
    )
    return numbered.join(offsets, join_keys).select(
        *df.columns, (col(name) - col("_before")).alias(name)
    )
