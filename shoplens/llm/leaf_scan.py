"""Score one tile: a bounded batch of queries against the leaves they probe in a bounded block of vectors."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

NEIGHBOURS_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)
_MAX_SCORES_PER_BATCH = 1 << 21


def to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``embedding`` column to a float64 matrix. Requires at least one row."""
    vectors = pa.chunked_array(table["embedding"]).combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(table), -1)


def scan_leaves(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` neighbours from its ``leaves``, or the whole block if that column is absent."""
    if not len(queries) or not len(block):
        return _NEIGHBOURS_ARROW_SCHEMA.empty_table()
    block = _limit_duplicate_vectors(
        block.sort_by([("leaf", "ascending"), ("vec_id", "ascending")]), k + 1
    )
    vectors = to_embedding_matrix(block)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(block))
    results = [
        _find_top_k(queries.slice(i, batch_size), block, vectors, k)
        for i in range(0, len(queries), batch_size)
    ]
    return pa.concat_tables(results)


def _limit_duplicate_vectors(block: pa.Table, max_copies: int) -> pa.Table:
    """Keep at most ``max_copies`` of each vector. Duplicates always tie, so only the lowest ids can reach the top k."""
    vectors = to_embedding_matrix(block)
    group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((block["vec_id"].to_numpy(), group_ids))
    return block.take(np.sort(order[_index_within_run(group_ids[order]) < max_copies]))


def _find_top_k(
    queries: pa.Table, block: pa.Table, vectors: np.ndarray, k: int
) -> pa.Table:
    query_vecs = to_embedding_matrix(queries)
    query_ids = queries["query_id"].to_numpy()
    vec_ids = block["vec_id"].to_numpy()
    approx_scores = (
        _score_visited_leaves(queries, query_vecs, block, vectors)
        if "leaves" in queries.column_names
        else query_vecs @ vectors.T
    )
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    # Matrix product rounding varies by position, so use it only to select candidates, with a tolerance for that error.
    tolerance = (
        1e-10
        * np.linalg.norm(query_vecs, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    kth = max(len(vec_ids) - k, 0)
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    rows, columns = np.nonzero(
        (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(rows))
    for dimension in range(vectors.shape[1]):
        scores += query_vecs[rows, dimension] * vectors[columns, dimension]
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[_index_within_run(rows[order]) < k]
    result_cols = [
        query_ids[rows[top_k]],
        vec_ids[columns[top_k]],
        block["leaf"].take(columns[top_k]),
        scores[top_k],
    ]
    return pa.table(result_cols, schema=_NEIGHBOURS_ARROW_SCHEMA)


def _score_visited_leaves(
    queries: pa.Table, query_vecs: np.ndarray, block: pa.Table, vectors: np.ndarray
) -> np.ndarray:
    probes = queries["leaves"].combine_chunks()
    probed_leaves = probes.flatten().to_numpy()
    query_idx = np.repeat(np.arange(len(probes)), probes.value_lengths())
    leaves, starts = np.unique(block["leaf"].to_numpy(), return_index=True)
    scores = np.full((len(query_vecs), len(vectors)), -np.inf)
    for leaf, (start, stop) in zip(leaves, pairwise([*starts, len(vectors)])):
        rows = query_idx[probed_leaves == leaf]
        scores[rows, start:stop] = query_vecs[rows] @ vectors[start:stop].T
    return scores


def _index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
