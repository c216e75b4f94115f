"""Check physical plans, and that results are unchanged when hot keys are salted and broadcast joins are disabled."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from shoplens.operators import joins
from shoplens.operators.catalog import enrich_with_catalog
from shoplens.operators.joins import HotKeys
from shoplens.plans import (
    events,
    recommendations,
    recommendations_sql,
    sales,
    tables,
    vectors,
)
from shoplens.sources.tables import Shop
from shoplens.streaming.dedup import DedupJob
from tests.support import assert_matches_sql, collect_sorted_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_search_shuffles_vectors_and_applies_partial_top_k_before_merging(
    spark, data_root, capsys
):
    # Use sf0.1 because smaller datasets fit in a single tile and need no merge step.
    plan = get_query_plan(
        vectors.items_for_user(spark, str(data_root / "sf0.1")), capsys
    )
    assert not re.search("NestedLoop|Cartesian|Broadcast", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, capsys):
    assert "product_description" not in get_query_plan(
        tables.training_dataset(spark, data_dir), capsys, "formatted"
    )
    dashboard_plan = get_query_plan(
        sales.sales_dashboard(spark, data_dir), capsys, "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(order_date", dashboard_plan)


def test_catalog_shuffle_join_splits_skewed_partition(spark, data_dir, capsys):
    product_code = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        skewed_df = spark.range(0, 30_000, 1, 8).select(
            xxhash64("id"), product_code.alias("product_code")
        )
        enriched_df = enrich_with_catalog(skewed_df, Shop(spark, data_dir)["products"])
        assert len(enriched_df.collect()) == 30_000
        assert "skew=true" in get_query_plan(enriched_df, capsys)


def test_stateful_stream_micro_batches_use_adaptive_execution(
    spark, small_data_dir, folder, capsys
):
    job = DedupJob(spark, folder)
    job.write_events = (
        lambda batch_df, batch_id: batch_df.groupBy("event_type").count().explain()
    )
    job.run(Shop(spark, small_data_dir).topic().replay())
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("most_entries", "is_broadcast"), [(joins.MAX_BROADCAST_ENTRIES, True), (0, False)]
)
def test_recommendation_lists_are_broadcast_only_within_size_limit(
    spark, small_data_dir, capsys, monkeypatch, most_entries, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ENTRIES", most_entries)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            "Broadcast"
            in get_query_plan(
                recommendations.enrich_events(spark, small_data_dir), capsys
            )
        ) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 5 > 0, col("id"))
    skewed_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(4000).select(
        (col("id") % 2000).alias("key"), col("id").alias("value")
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        salted_df = HotKeys(skewed_df, "key").join(skewed_df, lookup_df, ["id"], how)
        partition_sizes = [
            size
            for (size,) in collect_sorted_rows(
                salted_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (recommendations.enrich_events, recommendations_sql.ENRICHED_EVENTS),
        (
            recommendations.multi_seed_recommend,
            recommendations_sql.HISTORY_RECOMMENDATIONS,
        ),
        (
            recommendations.purchase_history_recommend,
            recommendations_sql.UNPURCHASED_RECOMMENDATIONS,
        ),
        (recommendations.recommendation_exposure, recommendations_sql.EXPOSURE),
        (recommendations.recommendation_hit_rate, recommendations_sql.HIT_RATE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_with_salted_shuffle_joins(
    spark, small_data_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ENTRIES", 0)
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            query(spark, small_data_dir).drop("processed_at"), sql, small_data_dir
        )
