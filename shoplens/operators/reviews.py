"""Deduplication, normalization and aggregation of product reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from shoplens.functions.arrays import collect_in_order, array_or_empty
from shoplens.functions.text import ascii_lower, trim_to_null
from shoplens.operators.ranking import top_k_per_group
from shoplens.operators.training import HIGHEST_RATING, LOWEST_RATING
from shoplens.workspace import materialize

SENTIMENTS = ["positive", "mixed", "negative"]
URGENCIES = ["low", "medium", "high"]
LABELS = ["sentiment", "main_topic", "summary", "urgency"]
# Sort order for review versions. The tie-breakers make deduplication independent of row order.
VERSION_ORDER = [
    "event_time",
    "product_code",
    "customer_id",
    "rating",
    "review_text",
    *LABELS,
]
LOOKUP_COLUMNS = {
    "review": "review_id",
    "sentiment": "sentiment",
    "product": "product_code",
}


def has_id() -> Column:
    return col("review_id").isNotNull() & (col("review_id") != "")


def is_labelled() -> Column:
    return col("sentiment").isNotNull() & col("sentiment").isin(SENTIMENTS)


def get_latest_versions(reviews: DataFrame) -> DataFrame:
    """Return the latest record for each review id, without normalizing its values."""
    latest = (
        reviews.filter(has_id())
        .groupBy("review_id")
        .agg(F.max(struct(*VERSION_ORDER)).alias("latest"))
    )
    return latest.select("review_id", "latest.*").select(*reviews.columns)


def normalize_labels(reviews: DataFrame) -> DataFrame:
    """Trim and lowercase sentiment, topic and urgency, converting empty values to null."""
    return reviews.withColumns(
        {
            name: ascii_lower(trim_to_null(name))
            for name in ("sentiment", "main_topic", "urgency")
        }
    )


def get_current_reviews(reviews: DataFrame) -> DataFrame:
    return normalize_labels(get_latest_versions(reviews))


def with_status(current_reviews: DataFrame) -> DataFrame:
    """Add ``status``: invalid without a product code or an in-range rating, otherwise labelled or waiting."""
    is_valid = (col("product_code") != "") & col("rating").between(
        LOWEST_RATING, HIGHEST_RATING
    )
    label_status = when(is_labelled(), "labelled").otherwise("waiting")
    return current_reviews.withColumn(
        "status", when(is_valid, label_status).otherwise("invalid")
    )


def summarize_products(current_reviews: DataFrame, max_topics: int = 3) -> DataFrame:
    """Return review counts by sentiment and the most frequent topics for each product."""
    product_reviews = current_reviews.filter(col("product_code") != "")
    counts = materialize(
        product_reviews.groupBy("product_code", "main_topic", "sentiment").count()
    )

    def count_reviews_if(condition: Column, alias: str) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0)).alias(alias)

    totals = counts.groupBy("product_code").agg(
        F.sum("count").alias("review_count"),
        *[
            count_reviews_if(col("sentiment") == sentiment, sentiment)
            for sentiment in SENTIMENTS
        ],
        count_reviews_if(~is_labelled(), "unlabelled"),
    )
    topic_counts = (
        counts.groupBy("product_code", "main_topic")
        .agg(F.sum("count").alias("count"))
        .dropna()
    )
    ranked_topics = top_k_per_group(
        topic_counts, ["product_code"], [desc("count"), "main_topic"], max_topics
    )
    top_topics = ranked_topics.groupBy("product_code").agg(
        collect_in_order("main_topic", "rank").alias("top_topics")
    )
    return totals.join(top_topics, "product_code", "left").withColumn(
        "top_topics", array_or_empty("top_topics")
    )


def summarize_topics(current_reviews: DataFrame) -> DataFrame:
    """Count total, negative and urgent reviews and distinct products for each topic."""
    by_topic = current_reviews.filter(col("main_topic").isNotNull()).groupBy(
        col("main_topic").alias("topic")
    )
    return by_topic.agg(
        count("*").alias("review_count"),
        count_if(col("sentiment") == "negative").alias("negative_count"),
        count_if(col("urgency") == "high").alias("urgent_count"),
        countDistinct(nullif("product_code", lit(""))).alias("product_count"),
    )


def build_lookup_entries(current_reviews: DataFrame) -> DataFrame:
    """Explode each labelled review into one row per lookup key: review id, sentiment and product."""
    lookup_keys = [
        struct(lit(lookup_by).alias("lookup_by"), col(column).alias("lookup_value"))
        for lookup_by, column in LOOKUP_COLUMNS.items()
    ]
    entries = current_reviews.filter(is_labelled()).select(
        inline(array(*lookup_keys)),
        "review_id",
        "product_code",
        "sentiment",
        "main_topic",
        "urgency",
        "summary",
    )
    return entries.filter(col("lookup_value") != "")
