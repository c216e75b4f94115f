import math

import numpy as np
import pytest

from shoplens.llm import queries
from shoplens.llm.kmeans_tree import KMeansTree
from shoplens.llm.neighbours import TreeIndex
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(2)


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        top_k_rows = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k_rows, 1)
        ]
    return neighbours


def compute_recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(10)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + 0.3 * rng.normal(
        size=(4000, 16)
    )
    return (points * rng.lognormal(0, 0.4, size=(4000, 1))).astype(np.float32)


def test_traversal_visits_every_leaf_once(clustered):
    tree = KMeansTree(clustered.astype(float), branching=4, leaf_size=20)
    assert sorted(tree.best_bins(clustered[0].astype(float))) == sorted(
        set(tree.leaves_of(clustered))
    )
    assert np.bincount(tree.leaves_of(clustered)).max() <= 20


def test_calibrated_search_maintains_recall_on_held_out_queries(spark, clustered):
    vectors = dict(enumerate(clustered.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    index = TreeIndex(vectors_df, leaf_size=16, sample_size=2000)
    calibration = index.calibrate(
        vectors_df.filter("vec_id % 10 = 1"), k=10, sample_size=200
    )
    assert calibration.recall >= 0.95 and calibration.visits < len(index.leaf_sizes) / 5
    actual = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 10 = 0"), 10, calibration.visits)
    )
    assert len(actual) == 4000 == index.leaf_sizes.sum()
    assert (
        compute_recall(actual, brute_force_knn(vectors, range(0, 4000, 10), 10)) >= 0.93
    )


def test_exhaustive_search_is_exact_with_ties_and_skewed_leaf_split_into_tiles(
    spark, clustered
):
    vectors = {
        vec_id: clustered[0 if vec_id % 3 == 0 else vec_id].tolist()
        for vec_id in range(300)
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    index = TreeIndex(vectors_df, leaf_size=8, block_rows=64)
    assert_same_rows(
        collect_sorted_rows(index.search(vectors_df, 5, visits=300)),
        brute_force_knn(vectors, vectors, 5),
    )
    assert index.search(vectors_df, 30, visits=1).count() == 300 * 30


def test_search_skips_invalid_vectors_and_may_return_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "leaf",
        "score",
        "query_id",
    )
    index = TreeIndex(vectors_df)
    neighbours_df = index.search(
        vectors_df.filter("vec_id NOT IN (2, 3)"),
        20,
        index.calibrate(vectors_df, 20).visits,
    )
    assert collect_sorted_rows(neighbours_df) == [(1, 1, 3, 0.0), (1, 2, 2, -2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    index = TreeIndex(vectors_df)
    assert (
        index.search(vectors_df, 20, index.calibrate(vectors_df, 20).visits).count()
        == 0
    )


def test_tree_neighbours_query_reaches_90_percent_recall(spark, data_root):
    folder = str(data_root / "sf0.1")
    vectors = dict(
        collect_sorted_rows(
            queries.read_table(spark, folder, "embeddings"), "vec_id", "embedding"
        )
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_sorted_rows(
        queries.tree_neighbours(spark, folder), "query_id", "rank", "vec_id", "score"
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.9
    dot_products = [
        np.dot(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(dot_products, rel=1e-12)
