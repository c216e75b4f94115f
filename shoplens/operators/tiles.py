"""Query-item comparison using matrix multiplication over tiles of bounded size.

Only vectors are shuffled, never query-item pairs. A tile combines one query block with one item block
and returns only the top ``k`` per query. Large or skewed cells are split across multiple tiles.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
    xxhash64,
)

from shoplens.functions import matrices
from shoplens.functions.arrays import literal_array_get, array_or_empty
from shoplens.functions.hashing import hash_bucket
from shoplens.operators.ranking import assign_global_row_numbers
from shoplens.workspace import materialize

# A full tile holds about 16 MB of vectors and takes 1-2 seconds to compute, far longer than its shuffle.
BLOCK_ROWS = 32_768
MIN_QUERY_BLOCK_ROWS = 1024
MAX_TASKS = 100_000


def search_cells(
    probes: DataFrame,
    members: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    sizes: Sequence[tuple] | None = None,
) -> DataFrame:
    """Return ``(query_id, product_code, distance)`` candidates that include each query's top ``k`` in its cells.

    ``probes`` has ``query_id, embedding, cells``; ``members`` has ``id, embedding, cell``. Both should be stored
    or materialized, as they are counted first unless ``sizes`` gives ``(cell, query_count, item_count)`` tuples.
    If ``probes`` has a ``reach`` column, candidates beyond that distance are dropped.
    """
    query_cols = [
        name for name in ("query_id", "embedding", "reach") if name in probes.columns
    ]
    routed = probes.select(*query_cols, explode("cells").alias("cell"))
    query_blocks, item_blocks = _compute_block_counts(
        routed, sizes or _collect_cell_sizes(routed, members), block_rows
    )
    offsets = list(accumulate(map(mul, query_blocks, item_blocks), initial=0))
    grid_rows, grid_cols, offset = (
        literal_array_get(values, "cell")
        for values in (query_blocks, item_blocks, offsets)
    )
    tiled_queries = routed.withColumn("column", _explode_range(grid_cols)).select(
        *query_cols,
        (offset + hash_bucket("query_id", grid_rows) * grid_cols + col("column")).alias(
            "tile"
        ),
    )
    tiled_items = members.withColumn("row", _explode_range(grid_rows)).select(
        "id",
        "embedding",
        (offset + col("row") * grid_cols + hash_bucket("id", grid_cols)).alias("tile"),
    )
    return _run_tiles(tiled_queries, tiled_items, offsets[-1], matrices.search_tile, k)


def search_excluding(
    seeds: DataFrame, items: DataFrame, excluded: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return candidates for ``(query_id, embedding)`` seeds, omitting ``excluded`` ``(query_id, id)`` pairs.

    A query id may have many seeds, which are kept contiguous. Exclusions are attached to the items and shuffled
    only to the tiles they affect. An item excluded for every query in a block is not sent to that block.
    """
    numbered, seed_count = assign_global_row_numbers(
        seeds, ["query_id", xxhash64("embedding")]
    )
    seeds_per_block = _queries_per_block(seeds, seed_count, block_rows)
    numbered = numbered.withColumn(
        "row", floor((col("position") - 1) / seeds_per_block)
    )
    grid_rows = math.ceil(seed_count / seeds_per_block)
    grid_cols = math.ceil(items.count() / block_rows)
    block_queries = numbered.select("query_id", "row").distinct()
    block_queries = materialize(
        block_queries.withColumn("owners", F.count("*").over(Window.partitionBy("row")))
    )
    masks = excluded.join(block_queries, "query_id").groupBy("row", "id", "owners")
    masks = masks.agg(collect_set("query_id").alias("hidden_from"))
    tiled_queries = numbered.withColumn(
        "column", _explode_range(lit(grid_cols))
    ).select(
        "query_id", "embedding", (col("row") * grid_cols + col("column")).alias("tile")
    )
    replicas = (
        items.select("id")
        .withColumn("row", _explode_range(lit(grid_rows)))
        .join(masks, ["row", "id"], "left")
    )
    tiled_items = (
        replicas.filter("owners IS NULL OR size(hidden_from) < owners")
        .join(items, "id")
        .select(
            "id",
            "embedding",
            array_or_empty("hidden_from").alias("hidden_from"),
            (col("row") * grid_cols + hash_bucket("id", grid_cols)).alias("tile"),
        )
    )
    return _run_tiles(
        tiled_queries,
        tiled_items,
        grid_rows * grid_cols,
        matrices.search_tile_excluding,
        k,
    )


def _queries_per_block(queries: DataFrame, query_count: int, block_rows: int) -> int:
    """Return the query block size, reduced from ``block_rows`` if full blocks would leave cores idle."""
    queries_per_core = math.ceil(
        query_count / queries.sparkSession.sparkContext.defaultParallelism
    )
    return min(block_rows, max(MIN_QUERY_BLOCK_ROWS, queries_per_core))


def _collect_cell_sizes(routed_queries: DataFrame, members: DataFrame) -> list[tuple]:
    tagged = routed_queries.select("cell", lit(True).alias("asks")).union(
        members.select("cell", lit(False))
    )
    return (
        tagged.groupBy("cell").agg(count_if("asks"), count_if(~col("asks"))).collect()
    )


def _compute_block_counts(
    routed_queries: DataFrame, sizes: Sequence[tuple], block_rows: int
) -> tuple[list[int], list[int]]:
    """Return the number of query blocks and item blocks for each cell."""
    queries_per_block = _queries_per_block(
        routed_queries, sum(queries for _, queries, _ in sizes), block_rows
    )
    cell_count = max((cell for cell, _, _ in sizes), default=0) + 1
    query_blocks = [0] * cell_count
    item_blocks = [0] * cell_count
    for cell, queries, items in sizes:
        query_blocks[cell], item_blocks[cell] = math.ceil(
            queries / queries_per_block
        ), math.ceil(items / block_rows)
    return query_blocks, item_blocks


def _explode_range(count: Column) -> Column:
    return explode(when(count > 0, sequence(lit(0), count.cast("bigint") - 1)))


def _run_tiles(
    queries: DataFrame, items: DataFrame, tile_count: int, kernel, k: int
) -> DataFrame:
    # Tiles are CPU-bound, so assign them to tasks round-robin rather than by data size.
    task_count = max(1, min(tile_count, MAX_TASKS))

    def group_by_tile(df: DataFrame):
        shuffled = df.withColumn(
            "task", (col("tile") % task_count).cast("int")
        ).repartitionById(task_count, "task")
        # Both sides may share lineage; re-alias the columns to avoid ambiguous references.
        return shuffled.toDF(*shuffled.columns).groupBy("task", "tile")

    id_type = queries.schema["query_id"].dataType.simpleString()
    return (
        group_by_tile(queries)
        .cogroup(group_by_tile(items))
        .applyInArrow(
            lambda left, right: kernel(left, right, k),
            f"query_id {id_type}, product_code string, distance double",
        )
    )
