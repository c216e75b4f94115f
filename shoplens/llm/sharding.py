"""Sharding along a Hilbert curve, so that a filter on any of several columns can skip most files."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    from_json,
    getbit,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
)

from shoplens.functions.arrays import literal_array_get
from shoplens.llm.frames import AliasedFrame
from shoplens.operators.ranking import with_row_number
from shoplens.workspace import materialize, run_concurrently


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and a contiguous 0-based ``slot`` per shard. Shard sizes differ by at most one.

    Each dimension, of any sortable type, is bucketed into ``2 ** bits`` cells of roughly equal row count. Rows
    are sorted by their cell's Hilbert index and split into contiguous ranges. Ties are broken by ``key``, so a
    hot cell is spread across tasks and shards instead of causing skew.

    Nulls sort first, in dimensions and in the key. Duplicate rows each get a slot, empty input gives empty
    output, and existing columns with the same names as the added ones are overwritten.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "needs a shard, a dimension, 1 to 16 bits for each dimension and at most 63 in all"
        )
    aliased = AliasedFrame(rows)
    tasks = [
        partial(_quantise_dimension, aliased.rows, aliased[name], 1 << bits)
        for name in dimensions
    ]
    axis_columns = {
        f"axis_{i}": cell
        for i, cell in enumerate(run_concurrently(rows.sparkSession, *tasks))
    }
    indexed_df = with_hilbert_index(
        aliased.rows.withColumns(axis_columns), list(axis_columns), bits
    )
    numbered_df = with_row_number(indexed_df, ["curve_index", aliased[key]])
    total_rows = max(numbered_df.count(), 1)
    sharded_df = numbered_df.withColumn(
        "shard", expr(f"(position - 1) * {num_shards} div {total_rows}")
    )
    slot = expr(
        f"position - 1 - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    return aliased.restore(
        sharded_df,
        curve_index=col("curve_index"),
        shard=col("shard").cast("int"),
        slot=slot,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new directory per shard, in curve order to keep Parquet min/max statistics tight."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below ``2 ** bits`` with their Hilbert ``curve_index``.

    Implements the transform from J. Skilling, "Programming the Hilbert curve" (2004). Each step is a separate
    projection, since a single combined expression would grow exponentially.
    """
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for name in axes:
            axis = col(name)
            is_upper_half = axis.bitwiseAND(1 << level) != 0
            swap_mask = first_axis.bitwiseXOR(axis).bitwiseAND(low_mask)
            updated_axes = {
                name: axis.bitwiseXOR(when(is_upper_half, 0).otherwise(swap_mask))
            }
            updated_axes[axes[0]] = first_axis.bitwiseXOR(
                when(is_upper_half, low_mask).otherwise(swap_mask)
            )
            cells = cells.withColumns(updated_axes)
    shifted_bits = [
        shiftleft(getbit(name, lit(level)).cast("long"), level * len(axes) + offset)
        for level in range(bits)
        for offset, name in enumerate(reversed(axes))
    ]
    cells = cells.withColumn(
        "curve_index", reduce(lambda acc, bit: acc.bitwiseOR(bit), shifted_bits)
    )
    # The interleaved bits are the index in Gray code, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        cells = cells.withColumn(
            "curve_index",
            col("curve_index").bitwiseXOR(shiftright("curve_index", shift)),
        )
    return cells.drop(*axes)


def _quantise_dimension(rows: DataFrame, dimension: Column, cells: int) -> Column:
    """Assign each value to one of ``cells`` quantile buckets, using the exact fraction of rows that sort before it."""
    counts_df = rows.groupBy(dimension.alias("value")).count()
    partitioned_df = materialize(
        counts_df.orderBy("value").withColumn("range", spark_partition_id())
    )
    partition_sizes = dict(partitioned_df.groupBy("range").sum("count").collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    local_rank = F.sum("count").over(
        Window.partitionBy("range").orderBy("value")
    ) - col("count")
    cell = floor(
        (literal_array_get(offsets, "range") + local_rank) * cells / max(offsets[-1], 1)
    )
    cell_min_df = (
        partitioned_df.withColumn("cell", cell)
        .groupBy("cell")
        .agg(F.min("value").alias("value"))
    )
    bounds_df = cell_min_df.agg(
        sort_array(collect_list(struct("cell", "value"))).alias("bounds")
    )
    bounds = from_json(
        lit(bounds_df.select(to_json("bounds")).first()[0]),
        bounds_df.schema["bounds"].dataType,
    )
    lower_bounds = F.filter(bounds, lambda bound: bound["value"] <= dimension)
    return coalesce(try_element_at(lower_bounds, lit(-1))["cell"], lit(0))
