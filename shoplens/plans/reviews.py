"""Summaries and lookups over the latest version of each review."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.reviews import ReviewIndex
from shoplens.operators.reviews import (
    get_current_reviews,
    summarize_products,
    summarize_topics,
)
from shoplens.sources.tables import Shop
from shoplens.workspace import create_scratch_folder


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's review counts by sentiment and its three most frequent topics."""
    return summarize_products(get_current_reviews(Shop(spark, data_dir)["reviews"]))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, negative and urgent reviews per topic across all products."""
    return summarize_topics(get_current_reviews(Shop(spark, data_dir)["reviews"]))


def review_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labelled reviews by product, sentiment and review ID, and return the index entries."""
    index = ReviewIndex(spark, create_scratch_folder(spark, "review-index"))
    index.publish(get_current_reviews(Shop(spark, data_dir)["reviews"]))
    return index.entries()
