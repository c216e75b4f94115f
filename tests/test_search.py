"""Test vector search and seed recommendations against brute force, on stores with ties and a heavily repeated vector."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit, size

from shoplens.functions import matrices
from shoplens.models.cell_index import CellIndex
from shoplens.operators import recommend
from shoplens.operators.search import ApproximateSearch, ExactSearch, to_queries
from shoplens.plans import vectors, vectors_sql
from shoplens.sources.tables import Shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    table,
    make_vector_rows,
)

RANKED_COLUMNS = ("query_id", "rank", "product_code", "distance")


def make_vector_store(spark, vectors_by_id: dict):
    return table(spark, "item_emb", *make_vector_rows(vectors_by_id))


@pytest.fixture(scope="module")
def items() -> dict[str, np.ndarray]:
    """Return tightly clustered item embeddings, where a third share one direction and one is the zero vector."""
    rng = np.random.default_rng(4)
    embeddings = (
        rng.normal(size=(12, 6))[rng.integers(12, size=300)]
        + 0.15 * rng.normal(size=(300, 6))
    ).astype("f4")
    embeddings[::3] = embeddings[0] * 2.0 ** rng.integers(-3, 4, size=(100, 1))
    embeddings[1] = 0
    return {
        f"{rng.choice(['a', 'B', 'é', '🚂', 'ｚ'])}{n}": vector
        for n, vector in enumerate(embeddings)
    }


def distance(left: np.ndarray, right: np.ndarray) -> float:
    left = left.astype(float)
    right = right.astype(float)
    return abs(
        round(float(1 - left @ right / np.linalg.norm(left) / np.linalg.norm(right)), 9)
    )


def rank_top_k(query_id, candidates, k=5) -> list[tuple]:
    return [
        (query_id, rank, code, dist)
        for rank, (dist, code) in enumerate(sorted(candidates)[:k], start=1)
    ]


def get_candidate_distances(items, seed):
    is_valid_seed = seed in items and items[seed].any()
    return [
        (distance(items[seed], vector), code)
        for code, vector in items.items()
        if is_valid_seed and code != seed and vector.any()
    ]


def get_nearest_seeds(items, seeds) -> dict[str, tuple[float, str]]:
    pairs = sorted(
        (
            (dist, seed, code)
            for seed in seeds
            for dist, code in get_candidate_distances(items, seed)
        ),
        reverse=True,
    )
    return {code: (dist, seed) for dist, seed, code in pairs}


@pytest.mark.parametrize(
    "block_rows", [10_000, 64, 16], ids=["one tile", "many tiles", "pruned cells"]
)
def test_exact_search_matches_brute_force(spark, items, block_rows):
    search = ExactSearch(make_vector_store(spark, items), block_rows)
    assert (search.index is not None) == (block_rows == 16)
    expected = [
        row
        for code in items
        for row in rank_top_k(code, get_candidate_distances(items, code), k=7)
    ]
    assert_same_rows(
        collect_sorted_rows(search.similar(k=7), *RANKED_COLUMNS), expected
    )


def test_index_prunes_cells_outside_search_radius(spark, items):
    index = CellIndex.build(make_vector_store(spark, items), 16)
    cell_counts_df = index.members.select(
        size(index.cells_in_reach("embedding", lit(0.01))).alias("cells")
    )
    assert 1 <= cell_counts_df.agg(avg("cells")).first()[0] < index.cell_count / 2


def test_exact_search_prunes_most_pairs_in_clustered_store(spark):
    rng = np.random.default_rng(6)
    embeddings = rng.normal(size=(40, 32))[
        rng.integers(40, size=4000)
    ] + 0.3 * rng.normal(size=(4000, 32))
    store = make_vector_store(
        spark, {f"P{n}": vector for n, vector in enumerate(embeddings)}
    )
    pruned_search = ExactSearch(store, block_rows=256)
    assert pruned_search.share_compared(to_queries(store)) < 0.25
    assert collect_sorted_rows(pruned_search.similar()) == collect_sorted_rows(
        ExactSearch(store).similar()
    )


def test_single_precision_screening_preserves_near_ties():
    rng = np.random.default_rng(5)
    embeddings = rng.normal(size=(5000, 32))
    embeddings[::2] = embeddings[0] + 1e-7 * rng.normal(size=(2500, 32))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    queries = embeddings[:200] + 0.1 * rng.normal(size=(200, 32))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    indices, _ = matrices.find_nearest_neighbours(queries, embeddings, 10)
    assert (
        indices
        == np.argsort(np.round(1 - queries @ embeddings.T, 9), axis=1, kind="stable")[
            :, :10
        ]
    ).all()


def test_screening_limits_candidates_to_rank(monkeypatch):
    def screen_spy(*args):
        for query_indices, candidates in original_screen(*args):
            candidate_counts.append(len(candidates))
            yield query_indices, candidates

    embeddings = np.random.default_rng(7).normal(size=(20_000, 32))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    candidate_counts = []
    original_screen = matrices._screen
    monkeypatch.setattr(matrices, "_screen", screen_spy)
    indices, distances = matrices.find_nearest_neighbours(
        embeddings[-150:], embeddings, 20
    )
    assert max(candidate_counts) < 2 * 20 * matrices.RANKING_BATCH_ROWS
    assert (
        indices
        == np.argsort(
            np.round(1 - embeddings[-150:] @ embeddings.T, 9), axis=1, kind="stable"
        )[:, :20]
    ).all()
    assert (
        matrices.find_nearest_neighbours(
            embeddings[-150:], embeddings, 20, reach=distances[:, 4]
        )[0][:, :5]
        == indices[:, :5]
    ).all()


def test_later_blocks_return_only_top_k_candidates(spark):
    embeddings = np.random.default_rng(8).normal(size=(1500, 32))
    store = make_vector_store(
        spark, {f"P{n}": vector for n, vector in enumerate(embeddings)}
    )
    candidates = ExactSearch(store, block_rows=128).candidates(to_queries(store), 1)
    assert collect_sorted_rows(candidates) == sorted(
        (f"P{n}", f"P{n}", 0.0) for n in range(len(embeddings))
    )


def test_similarity_scores_with_fewer_than_k_neighbours(spark):
    store = make_vector_store(
        spark,
        {
            "x": [1, 0],
            "same": [3, 0],
            "across": [0, 1],
            "against": [-1, 0],
            "zero": [0, -0.0],
        },
    )
    result_df = ExactSearch(store).similar(
        spark.createDataFrame([("x",), ("zero",), ("unknown",)]), k=50
    )
    expected = [(1, "same", 1.0), (2, "across", 0.5), (3, "against", 1 / 3)]
    assert collect_sorted_rows(result_df, "rank", "product_code", "score") == expected


@pytest.mark.parametrize("by_id", [{}, {"zero": [0, 0]}, {"alone": [1, 2]}])
def test_stores_without_neighbours_return_no_rows(spark, by_id):
    store = make_vector_store(spark, by_id)
    assert ExactSearch(store).similar().count() == 0
    assert ApproximateSearch.over(store).similar().count() == 0


@pytest.mark.parametrize("k", [0, 51])
def test_rejects_out_of_range_k(spark, k):
    store = make_vector_store(spark, {"x": [1, 0]})
    with pytest.raises(ValueError, match="from 1 to 50"):
        ExactSearch(store).nearest(to_queries(store), k)


def test_recommendations_from_multiple_seeds(spark, items):
    codes = list(items)
    carts = {1: codes[:1], 2: [codes[1], "unknown"], 3: codes[2:9] * 2, 4: codes}
    seeds = spark.createDataFrame(
        [(owner, seed) for owner in carts for seed in carts[owner]], ["owner", "seed"]
    )
    expected = []
    for owner, cart in carts.items():
        nearest_seeds = get_nearest_seeds(items, cart)
        expected += [
            (*row, nearest_seeds[row[2]][1])
            for row in rank_top_k(
                owner, [(nearest_seeds[c][0], c) for c in nearest_seeds]
            )
        ]
    result_df = recommend.recommend_from_seeds(
        seeds, ["owner"], ExactSearch(make_vector_store(spark, items))
    )
    assert_same_rows(
        collect_sorted_rows(
            result_df, "owner", "rank", "product_code", "distance", "because_of"
        ),
        expected,
    )


@pytest.mark.parametrize("block_rows", [10_000, 64])
def test_recommends_unpurchased_items_regardless_of_purchase_count(
    spark, items, block_rows
):
    codes = list(items)
    neighbourhood = [
        codes[2],
        *(code for _, code in sorted(get_candidate_distances(items, codes[2]))[:40]),
    ]
    codes_by_customer = {
        1: codes[4:6],
        2: codes[:-3],
        3: codes,
        4: codes[::3],
        5: neighbourhood,
        6: ["unknown", codes[1]],
    }
    codes_by_customer[7] = sorted(codes[::3])[:60]
    rows = [
        (customer, code)
        for customer in codes_by_customer
        for code in codes_by_customer[customer]
    ]
    expected = []
    for customer, purchased_codes in codes_by_customer.items():
        nearest_seeds = get_nearest_seeds(items, purchased_codes)
        expected += rank_top_k(
            customer,
            [
                (nearest_seeds[code][0], code)
                for code in nearest_seeds
                if code not in purchased_codes
            ],
        )
    purchases = spark.createDataFrame(rows * 2, ["customer_number", "product_code"])
    result_df = recommend.recommend_unpurchased(
        purchases, ExactSearch(make_vector_store(spark, items), block_rows)
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "customer_number", *RANKED_COLUMNS[1:]), expected
    )


def test_ivf_search_is_exact_when_probing_all_cells(spark, data_dir):
    assert_matches_sql(
        vectors.ivf_search(spark, data_dir, cells=10, probes=10),
        vectors_sql.ITEMS_FOR_USERS,
        data_dir,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (vectors.ivf_search, vectors_sql.USER_NEIGHBOURS),
        (vectors.approx_similar_items, vectors_sql.ITEM_NEIGHBOURS),
    ],
    ids=["users", "items"],
)
def test_approximate_search_recall_is_at_least_90_percent(spark, data_dir, query, sql):
    _, exact = run_sql(
        f"SELECT query_id, product_code, distance FROM ({sql})", data_dir
    )
    approximate = {
        (query_id, code, dist)
        for query_id, _, code, dist, _ in collect_sorted_rows(query(spark, data_dir))
    }
    assert {row[0] for row in approximate} == {row[0] for row in exact}
    assert len(approximate & set(exact)) >= 0.9 * len(exact)


def test_recall_report_matches_measured_recall(spark, data_dir):
    shop = Shop(spark, data_dir)
    search = ApproximateSearch.over(shop["item_emb"])
    queries = to_queries(shop["user_emb"])
    recall_curve = collect_sorted_rows(search.recall_report(queries))
    _, exact = run_sql(
        f"SELECT query_id, product_code FROM ({vectors_sql.USER_NEIGHBOURS})", data_dir
    )
    approximate = collect_sorted_rows(
        search.nearest(queries, probes=2), "query_id", "product_code"
    )
    assert recall_curve[1][:2] == (2, len(set(approximate) & set(exact)) / len(exact))
    assert recall_curve[1][2] < 0.5
    assert recall_curve[-1] == (10, 1.0, 1.0)


def test_centroids_converge_and_vectors_are_assigned_to_nearest_cell(spark, data_dir):
    def l2_normalise(embeddings):
        return embeddings / np.linalg.norm(embeddings, axis=-1, keepdims=True)

    assignments = vectors.ivf_partition(spark, data_dir).collect()
    for kind in ("item", "user"):
        vectors_by_id = {
            str(key): vector
            for key, vector in Shop(spark, data_dir)[f"{kind}_emb"].collect()
            if any(vector)
        }
        members = [row for row in assignments if row.kind == kind]
        assert sorted(row.id for row in members) == sorted(vectors_by_id)
        points, cells = l2_normalise(
            np.array([vectors_by_id[row.id] for row in members])
        ), np.array([row.cell for row in members])
        centroids = np.array([row.centroid for row in members])
        distances = np.array([row.distance for row in members])
        assert np.allclose(distances, 1 - (points * centroids).sum(axis=1), atol=1e-9)
        assert np.allclose(distances, (1 - points @ centroids.T).min(axis=1), atol=1e-9)
        updated_centroids = l2_normalise(
            np.array([points[cells == cell].sum(axis=0) for cell in cells])
        )
        assert (
            distances.mean() - (1 - (points * updated_centroids).sum(axis=1)).mean()
            <= 0.005
        )
        assert (
            distances.mean()
            <= 0.75 * (1 - points @ l2_normalise(points.sum(axis=0))).mean()
        )
