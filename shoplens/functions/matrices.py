"""NumPy kernels for dense matrix products, which are inefficient as column expressions.

Each kernel runs inside a task, on a block of bounded size partitioned by Spark.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTANCE_SCALE = 1e9
GRID_WIDTH = 512
SCREENING_BATCH_ROWS = 128
RANKING_BATCH_ROWS = 16
GROUP_ROWS = 16
MAX_CANDIDATE_GROUPS = 16_384
FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
ANGLE_TOLERANCE = 1e-4
CANDIDATE_COLUMNS = ["query_id", "product_code", "distance"]


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack valid vectors of equal dimension into a float64 matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_nearest_neighbours(
    queries: np.ndarray, items: np.ndarray, k: int, reach: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and cosine distances of each query's ``k`` nearest items, breaking ties by lower index.

    If ``reach`` gives a search radius per query, results are exact only within it and padded with arbitrary items.
    """
    k = min(k, len(items))
    sort_keys = np.empty((len(queries), k), dtype=np.int64)
    for batch_slice, candidates in _screen(queries, items, k, reach):
        # Pack the rounded distance and the row index into one integer key to sort by both at once.
        packed = (queries[batch_slice] * -DISTANCE_SCALE) @ items[candidates].T
        np.rint(packed, out=packed)
        packed *= len(items)
        packed += candidates + DISTANCE_SCALE * len(items)
        packed.partition(k - 1, axis=1)
        sort_keys[batch_slice] = packed[:, :k]
    scaled_distances, indices = np.divmod(np.sort(sort_keys, axis=1), len(items))
    return indices, scaled_distances / DISTANCE_SCALE


def _screen(
    queries: np.ndarray, items: np.ndarray, k: int, reach: np.ndarray | None
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and the indices of at least ``k`` candidates for its queries' top ``k``.

    A fast float32 product, computed one item block at a time to stay in the CPU cache, finds the maximum
    similarity in each small group of items. Only groups that meet the similarity threshold are scanned.
    """
    num_blocks = len(items) // GRID_WIDTH
    dimension = items.shape[1]
    if num_blocks < 2 or k > min(GRID_WIDTH, num_blocks * GRID_WIDTH // GROUP_ROWS):
        yield from (
            (batch_slice, np.arange(len(items)))
            for batch_slice in _iter_slices(len(queries), SCREENING_BATCH_ROWS)
        )
        return
    groups = (
        items[: num_blocks * GRID_WIDTH]
        .astype(np.float32)
        .reshape(-1, GROUP_ROWS, dimension)
    )
    grid = (
        groups.reshape(num_blocks, -1, GROUP_ROWS, dimension)
        .swapaxes(1, 2)
        .reshape(num_blocks, GRID_WIDTH, dimension)
    )
    tail_items = items[num_blocks * GRID_WIDTH :].astype(np.float32)
    pool_size = max(1, len(groups) // GRID_WIDTH)
    for batch_slice in _iter_slices(len(queries), SCREENING_BATCH_ROWS):
        batch = queries[batch_slice].astype(np.float32)
        group_max = _max_similarity_by_group(grid, batch)
        pooled_max = (
            group_max[: len(group_max) // pool_size * pool_size]
            .reshape(pool_size, -1, len(batch))
            .max(axis=0)
        )
        # At least k items meet this threshold; the margin below covers float32 rounding errors.
        threshold = np.partition(pooled_max.T.copy(), -k, axis=1)[:, -k]
        if reach is not None:
            threshold = np.maximum(threshold, np.float32(1 - reach[batch_slice]))
        threshold = threshold - 2 * (dimension + 2) * FLOAT32_EPSILON
        group_idx, query_idx = np.divmod(
            np.flatnonzero(group_max >= threshold), len(batch)
        )
        # With many near ties, checking the items of every group for every query would prune very little.
        item_mask = np.ones((len(group_idx), GROUP_ROWS), bool)
        if len(group_idx) <= MAX_CANDIDATE_GROUPS:
            item_mask = (groups[group_idx] @ batch[query_idx, :, None])[
                :, :, 0
            ] >= threshold[query_idx, None]
        tail_mask = batch @ tail_items.T >= threshold[:, None]
        for sub_slice in _iter_slices(len(batch), RANKING_BATCH_ROWS):
            in_slice = (sub_slice.start <= query_idx) & (query_idx < sub_slice.stop)
            is_candidate = np.zeros(len(items), bool)
            is_candidate[
                (group_idx[in_slice, None] * GROUP_ROWS + np.arange(GROUP_ROWS))[
                    item_mask[in_slice]
                ]
            ] = True
            is_candidate[num_blocks * GRID_WIDTH :] = tail_mask[sub_slice].any(axis=0)
            is_candidate[:k] = True
            yield slice(
                batch_slice.start + sub_slice.start, batch_slice.start + sub_slice.stop
            ), np.flatnonzero(is_candidate)


def _max_similarity_by_group(grid: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Return the maximum similarity per group and query.

    Each block of ``grid`` interleaves its groups: all their first items, then their second items, and so on.
    """
    batch_t = np.ascontiguousarray(batch.T)
    similarity = np.empty((GRID_WIDTH, len(batch)), np.float32)
    group_max = np.empty((len(grid), GRID_WIDTH // GROUP_ROWS * len(batch)), np.float32)
    for block, block_max in zip(grid, group_max, strict=True):
        np.matmul(block, batch_t, out=similarity).reshape(GROUP_ROWS, -1).max(
            axis=0, out=block_max
        )
    return group_max.reshape(-1, len(batch))


def _iter_slices(count: int, step: int) -> Iterator[slice]:
    return (slice(start, min(start + step, count)) for start in range(0, count, step))


def search_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return ``(query_id, product_code, distance)`` for each query's ``k`` nearest items in one tile.

    If the queries have a ``reach`` column, items beyond that search radius are filtered out.
    """
    items = items.sort_by("id")
    if not len(queries) or not len(items):
        return _build_candidate_table(
            queries[:0], items, np.empty((0, 0), np.int64), np.empty(0)
        )
    reach = queries["reach"].to_numpy() if "reach" in queries.column_names else None
    indices, distances = find_nearest_neighbours(
        to_normalized_matrix(queries["embedding"]),
        to_normalized_matrix(items["embedding"]),
        k,
        reach,
    )
    candidates = _build_candidate_table(queries, items, indices, distances)
    return (
        candidates
        if reach is None
        else candidates.filter((distances <= reach[:, None]).ravel())
    )


def search_tile_excluding(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Like ``search_tile``, but exclude each item for the query ids in its ``hidden_from`` list."""
    results = [search_tile(queries[:0], items[:0], k)]
    if len(queries) and len(items):
        items = items.sort_by("id")
        query_matrix = to_normalized_matrix(queries["embedding"])
        item_matrix = to_normalized_matrix(items["embedding"])
        hidden_from = items["hidden_from"].combine_chunks()
        excluded_by_query = _group_rows_by_key(
            pc.list_flatten(hidden_from), pc.list_parent_indices(hidden_from)
        )
        for query_id, query_rows in _group_rows_by_key(
            queries["query_id"], np.arange(len(queries))
        ).items():
            eligible_rows = np.delete(
                np.arange(len(items)), excluded_by_query.get(query_id, [])
            )
            if len(eligible_rows):
                indices, distances = find_nearest_neighbours(
                    query_matrix[query_rows], item_matrix[eligible_rows], k
                )
                results.append(
                    _build_candidate_table(
                        queries.take(query_rows),
                        items,
                        eligible_rows[indices],
                        distances,
                    )
                )
    return pa.concat_tables(results).combine_chunks()


def _group_rows_by_key(
    keys: pa.Array, rows: pa.Array | np.ndarray
) -> dict[object, np.ndarray]:
    groups = (
        pa.table({"key": keys, "row": rows})
        .group_by("key", use_threads=False)
        .aggregate([("row", "list")])
    )
    return {
        key.as_py(): row_list.values.to_numpy()
        for key, row_list in zip(groups["key"], groups["row_list"])
    }


def _build_candidate_table(
    queries: pa.Table, items: pa.Table, found: np.ndarray, distances: np.ndarray
) -> pa.Table:
    query_ids = queries["query_id"].take(
        np.repeat(np.arange(len(queries)), found.shape[1])
    )
    return pa.table(
        [query_ids, items["id"].take(found.ravel()), distances.ravel()],
        CANDIDATE_COLUMNS,
    )


def nearest_cells(vectors: pa.Array, centroids: np.ndarray, count: int) -> pa.Array:
    """Return each vector's ``count`` nearest ``cells``, nearest first, and its ``distance`` to the nearest centroid."""
    cells, distances = find_nearest_neighbours(
        to_normalized_matrix(vectors), centroids, count
    )
    cell_lists = _to_list_array(np.full(len(cells), cells.shape[1]), cells.ravel())
    return pa.StructArray.from_arrays(
        [cell_lists, pa.array(distances[:, 0])], ["cells", "distance"]
    )


def cells_in_reach(
    vectors: pa.Array, reach: pa.Array, centroids: np.ndarray, radii: np.ndarray
) -> pa.Array:
    """Return, for each vector, the cells that may contain an item within the search radius ``reach``.

    Cells are pruned using two lower bounds on the angle to any member. One is the angle to the centroid minus the
    cell's radius, by the triangle inequality. The other is the angle to the hyperplane that bisects the cell's
    centroid and the vector's nearest centroid, since all members lie on its far side.
    """
    unit_vectors = to_normalized_matrix(vectors)
    max_angles = _distance_to_angle(np.asarray(reach)) + ANGLE_TOLERANCE
    counts = []
    cells = []
    for batch_slice in _iter_slices(len(unit_vectors), SCREENING_BATCH_ROWS):
        similarity = unit_vectors[batch_slice] @ centroids.T
        # Cell assignment uses rounded distances, so members may cross the hyperplane by a rounding error.
        margin = similarity.max(axis=1, keepdims=True) - similarity - 2 / DISTANCE_SCALE
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[similarity.argmax(axis=1)] @ centroids.T, 0)
            + 1e-12
        )
        lower_bounds = np.maximum(
            _distance_to_angle(1 - similarity) - _distance_to_angle(radii),
            np.arcsin(np.clip(margin / centroid_distances, 0, 1)),
        )
        within_radius = lower_bounds <= max_angles[batch_slice, None]
        counts.append(within_radius.sum(axis=1))
        cells.append(np.nonzero(within_radius)[1])
    return _to_list_array(np.concatenate(counts), np.concatenate(cells))


def partition_cells(
    centroids: np.ndarray, sizes: np.ndarray, max_partition_size: int
) -> np.ndarray:
    """Assign each cell a partition id by repeatedly bisecting the cells along their principal axis.

    Splitting stops once a partition has at most ``max_partition_size`` members or a single cell.
    """
    partition_ids = np.zeros(len(sizes), np.int64)
    stack = [np.arange(len(sizes))]
    next_id = 0
    while stack:
        cells = stack.pop()
        if len(cells) < 2 or sizes[cells].sum() <= max_partition_size:
            partition_ids[cells], next_id = next_id, next_id + 1
        else:
            centred = centroids[cells] - centroids[cells].mean(axis=0)
            principal_axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            stack += np.array_split(cells[np.argsort(centred @ principal_axis)], 2)
    return partition_ids


def search_effort(
    queries: pa.RecordBatch, centroids: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Return the hits and items scanned at each probe step, summed over queries that probe cells nearest first."""
    hits, scanned = np.zeros((2, len(sizes)), np.int64)
    for batch_slice in _iter_slices(len(queries), SCREENING_BATCH_ROWS):
        probe_order, _ = find_nearest_neighbours(
            to_normalized_matrix(queries["embedding"][batch_slice]),
            centroids,
            len(sizes),
        )
        cells = queries["cells"][batch_slice]
        query_idx = np.repeat(np.arange(len(probe_order)), cells.value_lengths())
        hits += np.bincount(
            np.argsort(probe_order, axis=1)[query_idx, cells.flatten().to_numpy()],
            minlength=len(sizes),
        )
        scanned += sizes[probe_order].sum(axis=0)
    return pa.record_batch(
        {"step": np.arange(len(sizes)), "found": hits, "scanned": scanned}
    )


def top_k_by_shared_orders(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Return each left class's top ``k`` right classes by number of shared orders, breaking ties by name.

    Both tables have the columns ``class`` and ``order_number``.
    """
    orders = pc.unique(left["order_number"])
    class_names = [pc.unique(table["class"]).sort() for table in (left, right)]
    row_indices = [
        pc.index_in(table["class"], names).to_numpy()
        for table, names in zip((left, right), class_names)
    ]
    col_indices = [
        pc.index_in(table["order_number"], orders).to_numpy() for table in (left, right)
    ]
    cooccurrence = np.zeros([len(names) for names in class_names], np.int64)
    for order_slice in _iter_slices(len(orders), GRID_WIDTH):
        left_matrix, right_matrix = incidence_matrices = [
            np.zeros((len(names), order_slice.stop - order_slice.start), np.float32)
            for names in class_names
        ]
        for matrix, row_idx, col_idx in zip(
            incidence_matrices, row_indices, col_indices
        ):
            in_slice = (order_slice.start <= col_idx) & (col_idx < order_slice.stop)
            matrix[row_idx[in_slice], col_idx[in_slice] - order_slice.start] = 1
        cooccurrence += (left_matrix @ right_matrix.T).astype(np.int64)
    top_k = np.argsort(-cooccurrence, axis=1, kind="stable")[:, :k]
    left_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
    right_idx = top_k.ravel()
    result = {
        "class": class_names[0].take(left_idx),
        "other_class": class_names[1].take(right_idx),
        "bulk_orders": cooccurrence[left_idx, right_idx],
    }
    return pa.table(result).filter(result["bulk_orders"] > 0)


def _distance_to_angle(distance: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(1 - distance, -1, 1))


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))
