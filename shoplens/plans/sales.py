"""Sales reports built from the order tables and purchase events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplens.jobs.orders import publish_purchases
from shoplens.operators import marketing, sales
from shoplens.operators.affinity import get_top_co_purchases
from shoplens.operators.events import (
    PURCHASE,
    decode_events,
    decode_messages,
    decode_product_actions,
)
from shoplens.sources.tables import Shop
from shoplens.sources.topic import FolderTopic
from shoplens.workspace import create_scratch_folder


def _load_sold_lines(shop: Shop) -> DataFrame:
    return sales.get_sold_lines(shop["order_headers"], shop["order_details"])


def _load_regional_purchases(shop: Shop) -> DataFrame:
    return sales.aggregate_by_region(
        sales.aggregate_hourly_purchases(
            decode_product_actions(shop.messages(), PURCHASE)
        ),
        shop["customers"],
    )


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales and 30-day totals by category and region."""
    shop = Shop(spark, data_dir)
    return sales.dashboard(
        shop["order_headers"],
        shop["order_details"],
        shop["customers"],
        shop["products"],
    )


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly purchases by product and region."""
    shop = Shop(spark, data_dir)
    return sales.build_product_drilldown(
        _load_regional_purchases(shop), shop["products"]
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose purchases in a region increased for at least two consecutive hours."""
    return sales.find_growth_streaks(_load_regional_purchases(Shop(spark, data_dir)))


def weekly_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's five best sellers, used as cold-start recommendations."""
    shop = Shop(spark, data_dir)
    return sales.rank_weekly_best_sellers(_load_sold_lines(shop), shop["products"])


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return get_top_co_purchases(_load_sold_lines(Shop(spark, data_dir)))


def event_keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sold order lines as purchase events, then read them back from the topic and decode them."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    publish_purchases(Shop(spark, data_dir), topic)
    return decode_messages(topic.read()).select(
        "event_id",
        "msg_key",
        col("partition_id").cast("int"),
        col("payload").cast("string"),
        col("customer").alias("customer_id"),
        "event_type",
        "product_code",
        "event_time",
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by region and first-purchase-month cohort."""
    shop = Shop(spark, data_dir)
    return marketing.compute_cohort_retention(_load_sold_lines(shop), shop["customers"])


def campaign_attribution(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Return campaign reach by region, with the purchases and revenue attributed within ``hours`` of a touch."""
    shop = Shop(spark, data_dir)
    return marketing.attribute_campaigns(
        decode_events(shop.messages()), shop["customers"], shop["products"], hours
    )
