import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array

from shoplens.llm import queries
from shoplens.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    sizes = [
        sum(shard == shard_id for shard, _, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert all(previous[2] <= current[2] for previous, current in pairwise(assignments))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"axis_{i}" for i in range(dimensions)]
    grid_df = spark.createDataFrame(
        list(product(range(2**bits), repeat=dimensions)), axes
    )
    curve = collect_sorted_rows(
        with_hilbert_index(grid_df.withColumn("cell", array(*axes)), axes, bits),
        "curve_index",
        "cell",
    )
    assert [index for index, _ in curve] == list(range(2 ** (bits * dimensions)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(curve)
    )


def test_filter_on_either_dimension_can_skip_most_shards(spark, folder):
    grid_exprs = [
        "pow(id % 64, 3) AS skewed",
        "format_string('s%02d', id div 64) AS name",
    ]
    df = spark.range(4096).selectExpr("id AS doc_id", *grid_exprs)
    write_shards(assign_shards(df, ["skewed", "name"], 16), f"{folder}/shards")
    stored_df = spark.read.parquet(f"{folder}/shards")
    assert_balanced_and_contiguous(stored_df, 16)
    for condition in ("skewed = 1000", "name = 's37'"):
        assert stored_df.filter(condition).select("shard").distinct().count() == 4


def test_handles_nulls_duplicates_skew_and_conflicting_columns(spark):
    edge_case_rows = [
        (None, None, None),
        (1, "", float("nan")),
        (1, "", float("nan")),
        (2, None, float("inf")),
    ]
    rows = edge_case_rows + [(n, "hot", 1.0) for n in range(3, 40)]
    df = spark.createDataFrame(rows, "doc_id long, source string, score double")
    sharded_df = assign_shards(
        with_conflicting_columns(df, "Shard", "position", "_range", "row"),
        ["source", "score"],
        8,
    )
    assert_balanced_and_contiguous(sharded_df, 8)
    assert Counter(collect_sorted_rows(sharded_df, "doc_id", "source")) == Counter(
        row[:2] for row in rows
    )
    assert set(
        collect_sorted_rows(sharded_df, "position", "_range", "row", "`odd.name`")
    ) == {("theirs",) * 4}


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_shards(spark.range(count).toDF("doc_id"), ["doc_id"], 8)
    assert sharded_df.count() == count
    assert_balanced_and_contiguous(sharded_df, 8)


def test_query_assigns_every_document_to_a_shard(spark, small_data_dir):
    sharded_df = queries.hilbert_shards(spark, small_data_dir)
    texts = collect_sorted_rows(
        queries.read_table(spark, small_data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_balanced_and_contiguous(sharded_df, 8)
