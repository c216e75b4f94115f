import pytest
from pyspark.sql.functions import col, count, count_distinct, when

from shoplens.functions.hashing import is_held_out
from shoplens.jobs.phrase_search import PhraseIndex
from shoplens.sources.tables import Shop
from tests.support import collect_sorted_rows

HELD_OUT_WORD = "heldoutmarker"


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop(spark, data_dir)


@pytest.fixture(scope="module")
def index(shop, tmp_path_factory):
    masked_phrase = when(is_held_out(col("search_id")), HELD_OUT_WORD).otherwise(
        col("phrase")
    )
    searches_df = shop["product_searches"].withColumn("phrase", masked_phrase)
    return PhraseIndex.build(
        shop["products"], searches_df, str(tmp_path_factory.mktemp("phrases"))
    )


def test_holdout_searches_do_not_leak_into_index(spark, index):
    assert (
        spark.read.parquet(f"{index.folder}/terms")
        .filter(col("term") == HELD_OUT_WORD)
        .isEmpty()
    )


def test_returns_five_products_per_search_and_meets_holdout_accuracy_threshold(
    shop, index
):
    results_df = index.evaluate(shop["products"], shop["product_searches"])
    counts_df = results_df.groupBy("search_id").agg(
        count("*"), count_distinct("product_code")
    )
    search_ids = collect_sorted_rows(
        shop["product_searches"].filter("phrase RLIKE '[A-Za-z]'"), "search_id"
    )
    assert collect_sorted_rows(counts_df) == [
        (search_id, 5, 5) for (search_id,) in search_ids
    ]
    metrics = dict(collect_sorted_rows(index.quality(), "measure", "share"))
    assert metrics["same_line"] >= 0.8 and metrics["named_product"] >= 0.8


def test_reloaded_index_serves_new_queries(spark, shop, index):
    name = shop["products"].first().product_name
    phrases = [name, f"  {name.replace(' ', '  ')} ", "qqqjjj", "123", "", None]
    searches_df = spark.createDataFrame(
        list(enumerate(phrases)), "search_id long, phrase string"
    ).coalesce(1)
    results = collect_sorted_rows(
        PhraseIndex(spark, index.folder).answer(searches_df, k=3)
    )
    exact_hits, padded_hits, unknown_hits = (
        [row[1:] for row in results if row[0] == search_id] for search_id in range(3)
    )
    assert len(results) == 9 and len(unknown_hits) == 3
    assert exact_hits == padded_hits and exact_hits[0][2] == name
    assert 1 >= exact_hits[0][3] >= exact_hits[1][3] >= exact_hits[2][3] >= 1 / 3
