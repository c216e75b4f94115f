"""Recommendations for customers and events, and recommender performance reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode

from shoplens.jobs.recommendations import publish_recommendations, read_recommendations
from shoplens.operators import enrichment, marketing, model_health, recommend
from shoplens.operators.catalog import collect_enriched_results
from shoplens.operators.enrichment import Enricher
from shoplens.operators.events import (
    MESSAGE_KEY,
    PURCHASE,
    USER_FEATURES,
    decode_browse_events,
    decode_product_actions,
)
from shoplens.operators.sales import get_sold_lines, rank_weekly_best_sellers
from shoplens.operators.search import DEFAULT_TOP_K, ExactSearch
from shoplens.operators.users import UserDirectory
from shoplens.plans.tables import training_dataset
from shoplens.plans.vectors import items_for_user
from shoplens.sources.tables import Shop
from shoplens.workspace import materialize, create_scratch_folder

EVENT_FIELDS = [
    *MESSAGE_KEY,
    "arrived_at",
    "event_id",
    "event_type",
    "event_time",
    *USER_FEATURES,
    "payload",
]


def _load_accepted_events(tables: Shop) -> DataFrame:
    return enrichment.accepted(
        enrichment.triage(decode_browse_events(tables.messages()), tables["item_emb"])
    )


def _build_enricher(tables: Shop, k: int = DEFAULT_TOP_K) -> Enricher:
    return Enricher(tables["user_emb"], ExactSearch(tables["item_emb"]), k)


def cold_start_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fallback user to each customer without a stored embedding."""
    tables = Shop(spark, data_dir)
    cold_start_customers = (
        UserDirectory(tables["user_emb"])
        .resolve(tables["customers"].select(*USER_FEATURES))
        .filter("is_cold_start")
    )
    return cold_start_customers.select(
        "customer_number", "profile_key", "user_position", "user_embedding_id"
    )


def user_embedding_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the user embedding for each browse event with valid features, using a fallback user for cold starts."""
    tables = Shop(spark, data_dir)
    user_directory = UserDirectory(tables["user_emb"])
    requests = (
        decode_browse_events(tables.messages())
        .filter("features_valid")
        .select(*MESSAGE_KEY, *USER_FEATURES)
    )
    resolved = user_directory.resolve(requests).select(
        *MESSAGE_KEY, "user_embedding_id", "is_cold_start"
    )
    return user_directory.with_embedding(resolved).select(
        *resolved.columns, "embedding"
    )


def customer_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Publish and return the serving table: the top ``k`` products per customer, with catalog attributes."""
    tables = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "recommendations")
    publish_recommendations(
        tables, tables["user_emb"], tables["item_emb"], output_dir, k
    )
    return read_recommendations(spark, output_dir)


def recommendation_enrich(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return one row per stored user, with the nearest products as a catalog-enriched list for serving."""
    return collect_enriched_results(
        items_for_user(spark, data_dir, k),
        Shop(spark, data_dir)["products"],
        ["user_id"],
    )


def enrich_events(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each accepted message with its decoded fields, raw ``payload`` and the five enrichment fields."""
    tables = Shop(spark, data_dir)
    events = materialize(
        _load_accepted_events(tables).select(*EVENT_FIELDS, "history", "selected_code")
    )
    passthrough_df = events.select(*EVENT_FIELDS).withColumn(
        "payload", col("payload").cast("string")
    )
    return _build_enricher(tables, k).enrich(events, tables["products"], passthrough_df)


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten enriched events into one report row per browsed, recommended, selected or similar product."""
    tables = Shop(spark, data_dir)
    return enrichment.flatten_report(
        _build_enricher(tables).enrich(
            _load_accepted_events(tables), tables["products"]
        )
    )


def multi_seed_recommend(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each browse event, recommend the ``k`` products nearest to any product in its history."""
    tables = Shop(spark, data_dir)
    seeds = decode_browse_events(tables.messages()).select(
        *MESSAGE_KEY, explode(array_distinct("history")).alias("seed")
    )
    return recommend.recommend_from_seeds(
        seeds, MESSAGE_KEY, ExactSearch(tables["item_emb"]), k, few_seeds=True
    )


def purchase_history_recommend(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each customer, recommend the ``k`` unpurchased products nearest to any of their past purchases."""
    tables = Shop(spark, data_dir)
    purchases = get_sold_lines(tables["order_headers"], tables["order_details"])
    return recommend.recommend_unpurchased(
        purchases, ExactSearch(tables["item_emb"]), k
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and distinct customers reached for each stored item."""
    tables = Shop(spark, data_dir)
    return model_health.compute_item_exposure(
        _load_accepted_events(tables), _build_enricher(tables)
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a recommended product is purchased within 24 hours, for known and cold-start customers."""
    tables = Shop(spark, data_dir)
    purchases = decode_product_actions(tables.messages(), PURCHASE)
    return model_health.compute_hit_rate(
        _load_accepted_events(tables), purchases, _build_enricher(tables)
    )


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift between browse events and the training set for the country and product line features."""
    tables = Shop(spark, data_dir)
    return model_health.compute_input_drift(
        decode_browse_events(tables.messages()),
        training_dataset(spark, data_dir),
        tables["products"],
    )


def recommender_comparison(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare how well personalized recommendations and the previous week's best sellers predict weekly orders."""
    tables = Shop(spark, data_dir)
    order_lines = get_sold_lines(tables["order_headers"], tables["order_details"])
    best_sellers = rank_weekly_best_sellers(
        order_lines, tables["products"], k
    ).selectExpr("serve_from AS week_start", "product_code")
    personalized = customer_recommendations(spark, data_dir, k).select(
        "customer_number", "product_code"
    )
    recommender_outputs = {
        "popular": materialize(best_sellers),
        "personal": personalized,
    }
    return marketing.compare_recommenders(
        order_lines, tables["customers"], recommender_outputs, k
    )
