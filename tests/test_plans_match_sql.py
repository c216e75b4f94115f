"""Compare each deterministic query against its DuckDB reference SQL."""

import pytest

from shoplens.plans import (
    activity,
    activity_sql,
    events,
    events_sql,
    learning,
    learning_sql,
    recommendations,
    recommendations_sql,
    reviews,
    reviews_sql,
    sales,
    sales_sql,
    tables,
    tables_sql,
    vectors,
    vectors_sql,
)
from tests.support import assert_matches_sql

QUERIES = {
    tables.product_catalog: tables_sql.PRODUCT_CATALOG,
    tables.eligible_customers: tables_sql.ELIGIBLE_CUSTOMERS,
    tables.ordered_listing: tables_sql.ORDERED_LISTING,
    tables.training_dataset: tables_sql.TRAINING_SET,
    tables.training_set_etl: tables_sql.TRAINING_SET,
    tables.training_set_evolve: tables_sql.TRAINING_BATCHES,
    tables.table_row_counts: tables_sql.ROW_COUNTS,
    tables.key_constraint_audit: tables_sql.KEY_AUDIT,
    events.event_json_decode: events_sql.DECODED_MESSAGES,
    events.event_partition_key: events_sql.PARTITION_KEYS,
    events.browse_seed_pick: events_sql.SELECTED_PRODUCTS,
    events.user_feature_extract: events_sql.USER_FEATURES,
    events.event_rejects: events_sql.REJECTS,
    events.event_customer_profile: events_sql.CUSTOMER_PROFILES,
    events.item_existence_check: events_sql.PRODUCT_MENTIONS,
    events.catalog_lookup: events_sql.EVENTS_WITH_CATALOG,
    events.browse_history_enrich: events_sql.ENRICHED_HISTORIES,
    events.event_dedup: events_sql.DEDUPLICATED_EVENTS,
    activity.window_type_counts: activity_sql.TYPE_COUNTS,
    activity.window_product_views: activity_sql.PRODUCT_VIEWS,
    activity.window_top_products: activity_sql.TOP_PRODUCTS,
    activity.window_metrics: activity_sql.MINUTE_AND_HOUR_METRICS,
    activity.window_gap_fill: activity_sql.GAP_FILLED_MINUTES,
    activity.window_report: activity_sql.WINDOW_REPORT,
    activity.conversion_rate: activity_sql.CONVERSION_RATES,
    activity.approx_top_products: activity_sql.HEAVY_HITTER_PRODUCTS,
    activity.purchase_funnel: activity_sql.FUNNEL,
    activity.customer_sessions: activity_sql.SESSIONS,
    activity.topic_outage_gaps: activity_sql.OUTAGES,
    activity.event_schema_drift: activity_sql.SCHEMA_DRIFT,
    vectors.similar_items: vectors_sql.SIMILAR_ITEMS,
    vectors.items_for_user: vectors_sql.ITEMS_FOR_USERS,
    recommendations.recommendation_enrich: recommendations_sql.ENRICHED_USER_LISTS,
    vectors.query_vector_search: vectors_sql.ITEMS_FOR_TEXT_VECTORS,
    vectors.embedding_last_wins: vectors_sql.LATEST_VALID_LINES,
    vectors.embedding_upsert: vectors_sql.MERGED_STORES,
    vectors.model_version_stability: vectors_sql.VERSION_STABILITY,
    recommendations.cold_start_assign: recommendations_sql.COLD_STARTS,
    recommendations.user_embedding_resolve: recommendations_sql.RESOLVED_USERS,
    recommendations.customer_recommendations: recommendations_sql.CUSTOMER_RECOMMENDATIONS,
    recommendations.enrich_events: recommendations_sql.ENRICHED_EVENTS,
    recommendations.recommendation_report: recommendations_sql.RECOMMENDATION_REPORT,
    recommendations.multi_seed_recommend: recommendations_sql.HISTORY_RECOMMENDATIONS,
    recommendations.purchase_history_recommend: recommendations_sql.UNPURCHASED_RECOMMENDATIONS,
    recommendations.recommendation_exposure: recommendations_sql.EXPOSURE,
    recommendations.recommendation_hit_rate: recommendations_sql.HIT_RATE,
    recommendations.input_drift_report: recommendations_sql.INPUT_DRIFT,
    recommendations.recommender_comparison: recommendations_sql.RECOMMENDER_COMPARISON,
    sales.sales_dashboard: sales_sql.DASHBOARD,
    sales.sales_drilldown: sales_sql.DRILLDOWN,
    sales.demand_spikes: sales_sql.DEMAND_SPIKES,
    sales.weekly_popular_products: sales_sql.WEEKLY_BEST_SELLERS,
    sales.product_affinity: sales_sql.PRODUCT_AFFINITY,
    sales.customer_retention: sales_sql.COHORT_RETENTION,
    sales.campaign_attribution: sales_sql.CAMPAIGN_RESULTS,
    reviews.review_summary: reviews_sql.PRODUCT_SUMMARIES,
    reviews.review_topics: reviews_sql.TOPIC_SUMMARIES,
    reviews.review_lookup: reviews_sql.LOOKUP_ENTRIES,
    learning.feature_encode: learning_sql.ENCODED_FEATURES,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    result_df = query(spark, data_dir).drop("processed_at")
    assert_matches_sql(result_df, QUERIES[query], data_dir)
