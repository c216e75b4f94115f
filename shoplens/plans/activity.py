"""Metrics over the stored activity topic: windowed aggregates, customer behaviour and topic health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoplens.functions.timestamps import MINUTES_PER_HOUR
from shoplens.operators import behaviour, metrics, topic_health
from shoplens.operators.events import (
    ACTIONS,
    VIEW,
    decode_events,
    decode_product_actions,
)
from shoplens.operators.frames import union_all
from shoplens.sources.tables import Shop
from shoplens.workspace import materialize


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_events(Shop(spark, data_dir).messages())


def _load_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_product_actions(Shop(spark, data_dir).messages(), VIEW)


def window_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type in one-minute event-time windows."""
    return metrics.count_events_by_type(_load_events(spark, data_dir))


def window_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by product in one-minute event-time windows."""
    return metrics.count_product_views(_load_views(spark, data_dir))


def window_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products in each one-minute event-time window."""
    return metrics.rank_top_products(
        metrics.count_events_by_window(_load_views(spark, data_dir))
    )


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time metrics per minute and per hour, rolling up the hourly counts from the minute counts."""
    minute_counts = materialize(
        metrics.count_events_by_window(_load_events(spark, data_dir))
    )
    hourly_counts = materialize(
        metrics.merge_event_counts(minute_counts, MINUTES_PER_HOUR)
    )
    return union_all(
        metrics.summarize_windows(counts, minutes).select(
            lit(minutes).alias("window_minutes"), "*"
        )
        for minutes, counts in ((1, minute_counts), (MINUTES_PER_HOUR, hourly_counts))
    )


def window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-time counts for every minute from the first to the last arrival, including empty windows."""
    messages = Shop(spark, data_dir)["user_activity"]
    arrival_range = messages.agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    )
    return metrics.fill_empty_windows(
        metrics.compute_window_totals(window_type_counts(spark, data_dir)),
        arrival_range,
    )


def window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label, event total, ranked event types and top products per one-minute arrival-time window."""
    return metrics.build_window_report(
        materialize(
            metrics.count_events_by_window(
                _load_events(spark, data_dir), clock="arrived_at"
            )
        )
    )


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view-to-cart and view-to-purchase rates per one-minute event-time window."""
    return metrics.compute_conversion_rates(
        metrics.compute_window_totals(window_type_counts(spark, data_dir))
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active customers per minute, hour and day."""
    return behaviour.estimate_active_customers(_load_events(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products with at least one percent of a day's views."""
    return behaviour.find_heavy_hitter_products(_load_views(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers at each funnel stage (view, add to cart, purchase) per product."""
    return behaviour.compute_conversion_funnel(
        decode_product_actions(Shop(spark, data_dir).messages(), *ACTIONS)
    )


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events, starting a new session after more than 30 minutes of inactivity."""
    return behaviour.sessionize_events(_load_events(spark, data_dir))


def event_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival delay percentiles and count events that arrived outside their event-time minute."""
    return topic_health.compute_delay_percentiles(_load_events(spark, data_dir))


def topic_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of at least ten minutes between messages and count the backlog from each outage."""
    return topic_health.detect_outages(Shop(spark, data_dir).messages())


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed event fields and types with the expected schema."""
    return topic_health.detect_schema_drift(Shop(spark, data_dir).messages())
