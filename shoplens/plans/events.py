"""Message-level and event-level queries over the stored activity topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shoplens.jobs.events import decode_topic
from shoplens.operators import catalog, enrichment, events
from shoplens.operators.behaviour import count_product_mentions
from shoplens.operators.events import MESSAGE_KEY, USER_FEATURES
from shoplens.sources.tables import Shop
from shoplens.workspace import materialize, create_scratch_folder


def event_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into typed fields or an error reason, quarantining malformed messages."""
    return decode_topic(
        Shop(spark, data_dir).messages(),
        f"{create_scratch_folder(spark, 'decoded')}/messages",
    )


def event_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's UTC timestamp and data lake object key."""
    decoded = events.decode_events(Shop(spark, data_dir).messages())
    return decoded.select(
        *MESSAGE_KEY,
        "event_ts",
        "used_arrival",
        events.object_key().alias("object_key"),
    )


def browse_seed_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seed product for similar-item recommendations from each event's browse history."""
    events_with_seed = events.with_selected_product(
        events.decode_browse_events(Shop(spark, data_dir).messages())
    )
    return events_with_seed.select(
        *MESSAGE_KEY,
        size("history").alias("history_size"),
        "pick_index",
        "selected_code",
    )


def user_feature_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the recommender's user features from each browse event, with a validity flag."""
    browse_events = events.decode_browse_events(Shop(spark, data_dir).messages())
    return browse_events.select(
        *MESSAGE_KEY, *USER_FEATURES, col("features_valid").alias("is_valid")
    )


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that cannot be enriched, with their rejection reasons."""
    tables = Shop(spark, data_dir)
    return enrichment.rejected(
        enrichment.triage(
            events.decode_for_enrichment(tables.messages()), tables["item_emb"]
        )
    )


def event_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its customer's profile from the database."""
    tables = Shop(spark, data_dir)
    events_with_profile = catalog.with_profile(
        events.decode_events(tables.messages()), tables["customers"]
    )
    return events_with_profile.select(
        *MESSAGE_KEY, "customer", "is_found", "city", "country", "credit_limit"
    )


def item_existence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each product code in events and flag whether it has an embedding."""
    tables = Shop(spark, data_dir)
    return count_product_mentions(
        events.decode_events(tables.messages()), tables["item_emb"]
    )


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up catalog attributes for each event that has a product code."""
    tables = Shop(spark, data_dir)
    product_events = events.decode_events(tables.messages()).filter(
        col("product_code") != ""
    )
    return catalog.enrich_with_catalog(product_events, tables["products"]).select(
        *MESSAGE_KEY, *catalog.PRODUCT_FIELDS
    )


def browse_history_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each browse event's history with catalog attributes."""
    tables = Shop(spark, data_dir)
    histories = materialize(
        events.decode_browse_events(tables.messages()).select(*MESSAGE_KEY, "history")
    )
    return catalog.enrich_browse_history(histories, tables["products"])


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by event ID, keeping the earliest arrival and counting occurrences."""
    return events.deduplicate_events(
        events.decode_events(Shop(spark, data_dir).messages())
    ).drop("arrived_at")
