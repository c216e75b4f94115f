import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from shoplens.llm import frames, jaccard_join, queries
from shoplens.llm.components import connected_components
from shoplens.llm.count_tree import CountTree
from shoplens.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def get_shingles(text: str | None) -> set:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def get_component_labels(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def brute_force_jaccard_join(texts: dict) -> tuple[list, list]:
    """Return the expected rows of ``components`` and ``link_counts`` by comparing all document pairs."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in sorted(texts.items())}
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    labels = get_component_labels(shingles, edges)
    degrees = defaultdict(int)
    for doc_id in (node for edge in edges for node in edge):
        degrees[doc_id] += 1
    return [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles], [
        (doc_id, degrees[doc_id]) for doc_id in shingles
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build exact duplicates, a large near-duplicate cluster, sliding windows, a shared passage and borderline pairs."""
    rng = random.Random(7)
    base_words = make_random_text(100, 1).split()
    chain_words = make_random_text(400, 2).split()

    def make_variant(num_edits: int) -> str:
        edit_positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"edit{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    corpus = [
        *EDGE_CASE_TEXTS,
        "",
        "a b c",
        "A\tB  c",
        "a b c d",
        "É",
        "é",
        make_random_text(40_000),
        make_random_text(39_000),
        *[make_random_text(50, 3)] * 20,
    ]
    corpus += [make_variant(rng.randrange(4)) for _ in range(90)]
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    corpus += [
        f"{make_random_text(100, 4)} {make_random_text(15, seed)}"
        for seed in range(100, 130)
    ]
    corpus += [
        f"{make_random_text(100, 7)} {make_random_text(seed % 25, seed)}"
        for seed in range(200, 270)
    ]
    corpus += [
        make_random_text(14, 5),
        make_random_text(12, 5),
        make_random_text(104, 6),
        make_random_text(83, 6),
        *[make_random_text(200, seed) for seed in range(10, 30)],
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize(
    "shuffled",
    [False, True],
    ids=["broadcast, whole canopies", "shuffled, small tiles"],
)
def test_components_match_brute_force(spark, texts, monkeypatch, shuffled):
    if shuffled:
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    join = (
        JaccardJoin(tile_shingles=2000, screen_share=1) if shuffled else JaccardJoin()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(
                join.components(make_documents_df(spark, texts.values(), texts))
            )
            == brute_force_jaccard_join(texts)[0]
        )


def test_link_counts_match_brute_force(spark, texts):
    counts = JaccardJoin(tile_shingles=5000).link_counts(
        make_documents_df(spark, texts.values(), texts)
    )
    assert collect_sorted_rows(counts) == brute_force_jaccard_join(texts)[1]


def test_large_star_cluster_is_joined_with_linear_work(spark, monkeypatch):
    def spy_spanning_links(tile, threshold_percent):
        rows_processed.add(len(tile))
        return spanning_links(tile, threshold_percent)

    # Each variant is similar to the original, but to no other variant.
    variants = [
        f"{make_random_text(100)} {make_random_text(15, seed)}"
        for seed in range(1, 2000)
    ]
    rows_processed = spark.sparkContext.accumulator(0)
    spanning_links = jaccard_join._spanning_links
    monkeypatch.setattr(jaccard_join, "_spanning_links", spy_spanning_links)
    components_df = JaccardJoin(tile_shingles=25_000).components(
        make_documents_df(spark, [*variants, make_random_text(100)])
    )
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 2000)
    ]
    assert rows_processed.value < 2 * 2000


def test_count_tree_prunes_unrelated_sets_without_false_negatives():
    rng = np.random.default_rng(8)
    base_sets = [
        rng.integers(-(2**63), 2**63 - 1, rng.integers(80, 120)) for _ in range(150)
    ]
    token_arrays = [
        base_set[rng.random(len(base_set)) < 0.9]
        for base_set in base_sets
        for _ in range(4)
    ]
    tree = CountTree(token_arrays, 80)
    token_sets = [set(tokens) for tokens in token_arrays]
    include_all_mask = np.ones(len(token_arrays), bool)
    for query_idx, query_set in enumerate(token_sets):
        expected = [
            i
            for i, other_set in enumerate(token_sets)
            if 5 * len(query_set & other_set) >= 4 * len(query_set | other_set)
        ]
        assert sorted(tree.similar(query_idx, include_all_mask)) == expected
        assert len(tree.candidates(query_idx, include_all_mask)) <= 4


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2900, 3000)]
    edges += [
        (rng.randrange(4000, 4200), rng.randrange(4000, 4200)) for _ in range(150)
    ]
    labels = get_component_labels({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_deduplicate_handles_duplicate_ids_nulls_and_column_conflicts(spark):
    rows = [
        (None, make_random_text(60)),
        (1, make_random_text(60)),
        (1, make_random_text(60)),
        (1, make_random_text(70, 1)),
        (2, make_random_text(68, 1)),
    ]
    rows += [(3, None), (4, None)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "id",
        "size",
        "doc",
        "component_id",
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 2")
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).count() == 0


def test_near_duplicate_query_matches_brute_force(spark, data_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_components(spark, data_dir))
        == brute_force_jaccard_join(texts)[0]
    )
