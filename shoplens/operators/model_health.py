"""Recommender monitoring: item exposure, hit rate, and drift that signals a need for retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    size,
    to_date,
    trim,
    when,
)

from shoplens.functions.arrays import array_or_empty
from shoplens.functions.text import coalesce_unknown
from shoplens.functions.timestamps import MINUTES_PER_DAY, add_minutes
from shoplens.functions.vectors import cosine_distance
from shoplens.operators.catalog import with_category
from shoplens.operators.enrichment import Enricher
from shoplens.operators.events import MESSAGE_KEY
from shoplens.operators.joins import HotKeys
from shoplens.operators.recommend import collect_product_codes
from shoplens.operators.search import DEFAULT_TOP_K, ExactSearch
from shoplens.workspace import materialize, run_concurrently


def compute_item_exposure(events: DataFrame, enricher: Enricher) -> DataFrame:
    """Count each stored item's impressions and distinct customers reached across accepted events."""
    resolved = enricher.resolve(events, "customer")

    def count_impressions(
        query_col: str, ranked: DataFrame, count_col: str
    ) -> DataFrame:
        query_counts = materialize(
            resolved.groupBy(query_col, "customer")
            .count()
            .toDF("query_id", "customer", count_col)
        )
        query_results = materialize(ranked.select("query_id", "product_code"))
        return (
            HotKeys(query_counts, "query_id")
            .join(query_counts, query_results, ["customer"])
            .drop("query_id")
        )

    recommended, similar = run_concurrently(
        events.sparkSession,
        lambda: count_impressions(
            "user_embedding_id", enricher.recommended(resolved), "recommended_count"
        ),
        lambda: count_impressions(
            "selected_code", enricher.similar(resolved), "similar_count"
        ),
    )
    impressions = recommended.unionByName(similar, allowMissingColumns=True)
    totals = impressions.groupBy("product_code").agg(
        F.sum("recommended_count").alias("recommended_count"),
        F.sum("similar_count").alias("similar_count"),
        countDistinct("customer").alias("customers_reached"),
    )
    stored_items = enricher.search.store.select(col("id").alias("product_code"))
    return stored_items.join(totals, "product_code", "left").fillna(0)


def compute_hit_rate(
    events: DataFrame, purchases: DataFrame, enricher: Enricher
) -> DataFrame:
    """Compute the recommendation hit rate by date and cold-start status.

    An event is a hit if its customer buys a recommended product within 24 hours. Only two such purchases
    matter: the last on the event's date and the first on the next day. Pre-aggregating to those keeps
    this a many-to-one equi-join, even for high-volume customers.
    """
    resolved = enricher.resolve(
        events, *MESSAGE_KEY, "customer", "event_ts", "is_cold_start"
    )
    resolved = resolved.filter(col("customer").isNotNull()).withColumn(
        "event_date", to_date("event_ts")
    )
    impression_key = ["customer", "user_embedding_id", "event_date"]
    recommendations = enricher.recommended(resolved).select(
        col("query_id").alias("user_embedding_id"), "product_code"
    )
    impressions = (
        resolved.select(*impression_key)
        .distinct()
        .join(materialize(recommendations), "user_embedding_id")
    )

    days_later = col("days_later")
    daily_purchases = purchases.groupBy(
        "customer", "product_code", to_date("event_ts").alias("day")
    )
    daily_purchases = daily_purchases.agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    daily_purchases = daily_purchases.withColumn("days_later", explode(lit([0, 1])))
    purchase_bounds = materialize(
        daily_purchases.withColumn("event_date", date_sub("day", days_later))
        .join(impressions, ["customer", "product_code", "event_date"])
        .groupBy(*impression_key)
        .agg(
            F.max(when(days_later == 0, col("last"))).alias("last_that_day"),
            F.min(when(days_later == 1, col("first"))).alias("first_next_day"),
        )
    )
    is_hit = (col("last_that_day") > col("event_ts")) | (
        col("first_next_day") <= add_minutes("event_ts", MINUTES_PER_DAY)
    )
    joined = HotKeys(resolved, *impression_key).join(
        resolved, purchase_bounds, MESSAGE_KEY, "left"
    )
    counts = joined.groupBy("event_date", "is_cold_start").agg(
        count("*").alias("event_count"), count_if(is_hit).alias("hits")
    )
    return counts.withColumn("hit_rate", col("hits") / col("event_count"))


def compute_input_drift(
    events: DataFrame, training: DataFrame, products: DataFrame
) -> DataFrame:
    """Measure country and product line drift between browse events and the training set, per arrival date.

    ``drift`` is the total variation distance. It equals the sum of positive differences between daily and
    baseline shares, so only values observed that day need a row. It is null if the training set is empty.
    """
    observed = materialize(_count_observed_features(events, products))
    daily_totals = observed.groupBy("arrival_date", "feature").agg(
        F.sum("count").alias("observations")
    )

    training_features = training.select(
        trim("country").alias("country"), "product_line"
    ).unpivot([], None, "feature", "value")
    training_features = materialize(
        training_features.groupBy("feature", "value").count()
    )
    training_size = lit(
        training_features.filter(col("feature") == "country")
        .agg(F.sum("count"))
        .first()[0]
    )
    baseline = training_features.select(
        "feature", "value", (col("count") / training_size).alias("learned_share")
    )

    excess_share = greatest(
        col("count") / col("observations") - coalesce("learned_share", lit(0.0)),
        lit(0.0),
    )
    return (
        observed.join(daily_totals, ["arrival_date", "feature"])
        .join(baseline, ["feature", "value"], "left")
        .groupBy("arrival_date", "feature", "observations")
        .agg(
            when(training_size.isNotNull(), least(F.sum(excess_share), lit(1.0))).alias(
                "drift"
            )
        )
    )


def _count_observed_features(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(arrival_date, feature, value, count)``, counting a country per event and a product line per history entry."""
    country = coalesce_unknown(trim("country")).alias("value")
    browse_events = materialize(
        events.select(to_date("arrived_at").alias("arrival_date"), country, "history")
    )
    countries = browse_events.groupBy(
        "arrival_date", lit("country").alias("feature"), "value"
    ).count()
    entries = browse_events.select(
        "arrival_date", explode("history").alias("product_code")
    )
    product_lines = with_category(
        entries.groupBy("arrival_date", "product_code").count(), products
    ).groupBy(
        "arrival_date",
        lit("product_line").alias("feature"),
        col("category").alias("value"),
    )
    return countries.unionByName(product_lines.agg(F.sum("count").alias("count")))


def compare_embedding_versions(
    old_store: DataFrame, new_store: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare two vector stores per item: presence, cosine distance (``moved``) and top-``k`` neighbour overlap."""

    def with_neighbours(store: DataFrame, version: str) -> DataFrame:
        neighbours = collect_product_codes(
            ExactSearch(store).similar(k=k), "product_code", f"{version}_neighbours"
        )
        return (
            store.select("id", "embedding")
            .toDF("product_code", version)
            .join(neighbours, "product_code", "left")
        )

    joined = with_neighbours(old_store, "old").join(
        with_neighbours(new_store, "new"), "product_code", "full"
    )
    presence = (
        when(col("new").isNull(), "old_only")
        .when(col("old").isNull(), "new_only")
        .otherwise("both")
    )
    overlap_count = size(
        array_intersect(
            array_or_empty("old_neighbours"), array_or_empty("new_neighbours")
        )
    )
    return joined.withColumn("moved", cosine_distance(col("old"), col("new"))).select(
        "product_code",
        presence.alias("presence"),
        "moved",
        when(col("moved").isNotNull(), overlap_count).alias("shared_neighbours"),
    )
