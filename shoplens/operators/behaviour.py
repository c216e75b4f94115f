"""Clickstream analytics: sessions, conversion funnels, active customers and product views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from shoplens.functions.timestamps import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    add_minutes,
    window_start,
)
from shoplens.operators.catalog import with_exists_flag
from shoplens.operators.events import CART_ADD, PURCHASE, VIEW, is_action
from shoplens.workspace import materialize

GRAIN_MINUTES = {"minute": 1, "hour": MINUTES_PER_HOUR, "day": MINUTES_PER_DAY}
# 2^14 registers give a standard error of 0.8%; small sets are counted almost exactly.
HLL_LG_CONFIG_K = 14


def sessionize_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each customer's events into sessions, split by inactivity longer than ``gap_minutes``.

    A time bucket as long as the gap cannot contain two sessions, so events are pre-aggregated per bucket
    and only the buckets are sorted. This limits skew: even the busiest customer has a few dozen rows a day.
    """
    count_columns = {
        "view_count": VIEW,
        "cart_count": CART_ADD,
        "purchase_count": PURCHASE,
    }
    projected = events.select("customer", "event_ts", "event_type", "product_code")
    buckets = projected.groupBy(
        "customer", window_start("event_ts", gap_minutes).alias("slot")
    ).agg(
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
        count("*").alias("event_count"),
        *[
            count_if(is_action(action)).alias(name)
            for name, action in count_columns.items()
        ],
    )
    customer_window = Window.partitionBy("customer").orderBy("slot")
    is_new_session = col("first") > add_minutes(
        lag("last").over(customer_window), gap_minutes
    )
    flagged = buckets.filter(col("customer").isNotNull()).withColumn(
        "after_silence", is_new_session
    )
    sessions = flagged.withColumn(
        "visit", count_if("after_silence").over(customer_window)
    ).groupBy("customer", "visit")
    return sessions.agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        *[F.sum(name).alias(name) for name in ("event_count", *count_columns)],
    ).drop("visit")


def compute_conversion_funnel(actions: DataFrame) -> DataFrame:
    """Count, per product, the customers who viewed it, then added it to the cart, then purchased it."""
    key_cols = ["product_code", "customer"]
    events = materialize(actions.select(*key_cols, "event_type", "event_ts")).filter(
        col("customer").isNotNull()
    )

    def get_action_ts(action: str):
        return when(col("event_type") == action, col("event_ts"))

    viewers = materialize(
        events.groupBy(*key_cols)
        .agg(
            F.min(get_action_ts(VIEW)).alias("first_view"),
            F.max(get_action_ts(PURCHASE)).alias("last_purchase"),
        )
        .filter(col("first_view").isNotNull())
    )
    conversion_counts = (
        events.filter(col("event_type") == CART_ADD)
        .join(viewers, key_cols)
        .filter(col("event_ts") >= col("first_view"))
        .groupBy(*key_cols)
        .agg(bool_or(col("last_purchase") >= col("event_ts")).alias("bought"))
        .groupBy("product_code")
        .agg(count("*").alias("carters"), count_if("bought").alias("buyers"))
    )
    viewer_counts = viewers.groupBy("product_code").agg(count("*").alias("viewers"))
    funnel = viewer_counts.join(conversion_counts, "product_code", "left").fillna(0)
    return funnel.withColumn("abandoned", col("carters") - col("buyers"))


def estimate_active_customers(events: DataFrame) -> DataFrame:
    """Estimate distinct customers per minute, hour and day. Coarser grains merge the per-minute HLL sketches."""
    minute_sketches = events.groupBy(window_start("event_ts", 1).alias("minute")).agg(
        count("customer").alias("event_count"),
        hll_sketch_agg("customer", HLL_LG_CONFIG_K).alias("sketch"),
    )
    grains = [
        struct(
            lit(grain).alias("grain"),
            window_start("minute", minutes).alias("window_start"),
        )
        for grain, minutes in GRAIN_MINUTES.items()
    ]
    windows = minute_sketches.filter(col("event_count") > 0).select(
        inline(array(*grains)), "event_count", "sketch"
    )
    return windows.groupBy("grain", "window_start").agg(
        F.sum("event_count").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"),
    )


def find_heavy_hitter_products(views: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return products with at least ``min_percent`` percent of a day's views.

    ``estimated_views`` is exact: partial aggregation before the shuffle makes counting cheap relative to decoding.
    """
    daily_groups = views.groupBy(to_date("event_ts").alias("view_date"), "product_code")
    counts = materialize(daily_groups.agg(count("*").alias("estimated_views")))
    totals = materialize(
        counts.groupBy("view_date").agg(F.sum("estimated_views").alias("day_views"))
    )
    return counts.join(totals, "view_date").filter(
        col("estimated_views") * 100 >= col("day_views") * min_percent
    )


def count_product_mentions(events: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Count each product code's occurrences in events and their history, and flag whether it has an embedding."""
    codes = events.select(
        explode(array_append("history", col("product_code"))).alias("product_code")
    )
    mentions = (
        codes.filter(col("product_code") != "")
        .groupBy("product_code")
        .agg(count("*").alias("mentions"))
    )
    return with_exists_flag(
        mentions, "product_code", item_vectors, "id", "has_embedding"
    )
