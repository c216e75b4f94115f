"""Marketing analytics: cohort retention, campaign attribution and recommender comparison."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
)

from shoplens.functions.json_values import get_string_field
from shoplens.functions.text import null_if_empty
from shoplens.functions.timestamps import MINUTES_PER_HOUR, add_minutes
from shoplens.operators.catalog import with_region
from shoplens.operators.events import (
    ARRIVAL_ORDER,
    PURCHASE,
    deduplicate_events,
    is_action,
)
from shoplens.operators.frames import union_all
from shoplens.operators.sales import MONEY_TYPE
from shoplens.workspace import materialize, materialize_with_aggregates

NO_CAMPAIGN = ""

_WEEKLY_BUYER_KEY = ["week_start", "customer_number"]


def compute_cohort_retention(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention by region and first-purchase month, through the last month with sales.

    Inactive months are zero-filled. Order lines are aggregated by customer and month before any sort.
    """
    monthly = order_lines.groupBy(
        "customer_number", trunc("order_date", "month").alias("month")
    )
    monthly = monthly.agg(
        F.sum(col("quantity_ordered") * col("price_each")).alias("revenue")
    )
    with_cohort = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_number"))
    )
    cohort_key = ["region", "cohort_month"]
    activity = with_region(with_cohort, customers, "customer_number").groupBy(
        *cohort_key, "month"
    )
    activity = activity.agg(
        count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    activity, (last_month,) = materialize_with_aggregates(activity, F.max("month"))
    months = sequence(
        "cohort_month", lit(last_month).cast("date"), expr("INTERVAL 1 MONTH")
    )
    month_spine = activity.filter(col("month") == col("cohort_month")).select(
        *cohort_key,
        col("active_customers").alias("cohort_size"),
        posexplode(months).alias("months_later", "month"),
    )
    filled = month_spine.join(activity, [*cohort_key, "month"], "left").fillna(
        {"active_customers": 0, "revenue": 0}
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    revenue = col("revenue").cast(MONEY_TYPE).alias("revenue")
    return filled.select(
        *cohort_key,
        "months_later",
        "cohort_size",
        "active_customers",
        retention,
        revenue,
    )


def attribute_campaigns(
    events: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    lookback_hours: int = 24,
) -> DataFrame:
    """Compute touches, reach, attributed purchases and list-price revenue per campaign and region.

    A touch is a customer event with a ``campaign.code``. Each purchase is attributed to the customer's latest touch
    within ``lookback_hours`` (both bounds inclusive, ties broken by latest arrival), or to ``NO_CAMPAIGN`` if there
    is none. Redelivered events are deduplicated.
    """
    campaign_code = when(
        col("customer").isNotNull(),
        null_if_empty(get_string_field("body", "campaign.code")),
    )
    deduplicated = deduplicate_events(
        events.withColumn("campaign", campaign_code),
        "customer",
        "event_ts",
        "product_code",
        "campaign",
    )
    interactions = deduplicated.select(
        "customer",
        "event_ts",
        when(is_action(PURCHASE), col("product_code")).alias("product_code"),
        when(
            col("campaign").isNotNull(), struct("event_ts", *ARRIVAL_ORDER, "campaign")
        ).alias("touch"),
    )
    interactions = materialize(
        interactions.filter("touch IS NOT NULL OR product_code IS NOT NULL")
    )
    touches = interactions.filter("touch IS NOT NULL").select(
        "touch.campaign", "customer", lit(1).alias("touches")
    )
    purchase_counts = (
        _attribute_last_touch(interactions, lookback_hours)
        .groupBy("campaign", "customer", "product_code")
        .count()
    )
    with_prices = purchase_counts.join(
        products.select("product_code", "msrp"), "product_code", "left"
    )
    purchases = with_prices.selectExpr(
        "campaign", "customer", "count AS purchases", "count * msrp AS revenue"
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("touches", "purchases", "revenue")
    ]
    per_customer = (
        touches.unionByName(purchases, allowMissingColumns=True)
        .groupBy("campaign", "customer")
        .agg(*totals)
    )
    return (
        with_region(per_customer, customers)
        .groupBy("campaign", "region")
        .agg(
            F.sum("touches").alias("touches"),
            count_if(col("touches") > 0).alias("reached"),
            F.sum("purchases").alias("purchases"),
            count(when(col("purchases") > 0, col("customer"))).alias("buyers"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )


def compare_recommenders(
    order_lines: DataFrame,
    customers: DataFrame,
    recommendations: Mapping[str, DataFrame],
    k: int,
) -> DataFrame:
    """Compute each recommender's weekly precision and recall at ``k`` against known customers' purchases.

    ``recommendations`` maps each recommender name to a table of ``product_code`` keyed by ``week_start``,
    ``customer_number`` or both. Buyers without recommendations are included with zero hits.
    """
    purchases = order_lines.select(
        trunc("order_date", "week").alias("week_start"),
        "customer_number",
        "product_code",
    )
    purchases = materialize(
        purchases.join(customers, "customer_number", "left_semi").distinct()
    )
    buyers = purchases.groupBy(*_WEEKLY_BUYER_KEY).agg(count("*").alias("codes"))
    scores = [
        _count_weekly_hits(purchases, buyers, df).withColumn("recommender", lit(name))
        for name, df in recommendations.items()
    ]
    precision = (col("hits") / (k * col("buyers"))).alias(f"precision_at_{k}")
    recall = col("recall").alias(f"recall_at_{k}")
    count_cols = ["buyers", "buyers_hit", "hits", "products_shown"]
    return union_all(scores).select(
        "week_start", "recommender", *count_cols, precision, recall
    )


def _attribute_last_touch(interactions: DataFrame, lookback_hours: int) -> DataFrame:
    """Return the purchases with their last-touch ``campaign``.

    To avoid sorting all of a high-volume customer's events in one partition, events are sorted within
    one-minute buckets and only each bucket's last touch is carried forward.
    """
    bucket_key = ["customer", "minute"]
    bucketed = interactions.withColumn("minute", date_trunc("minute", "event_ts"))
    preceding_window = (
        Window.partitionBy("customer")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_touches = bucketed.groupBy(*bucket_key).agg(F.max("touch").alias("last"))
    prior_touches = bucket_touches.select(
        *bucket_key, F.max("last").over(preceding_window).alias("carried")
    )
    with_bucket_touch = bucketed.withColumn(
        "nearby",
        F.max("touch").over(Window.partitionBy(*bucket_key).orderBy("event_ts")),
    )
    purchases = with_bucket_touch.filter(col("product_code").isNotNull()).join(
        prior_touches, bucket_key, "left"
    )
    last_touch = coalesce("nearby", "carried")
    within_lookback = last_touch["event_ts"] >= add_minutes(
        "event_ts", -lookback_hours * MINUTES_PER_HOUR
    )
    return purchases.withColumn(
        "campaign", when(within_lookback, last_touch["campaign"]).otherwise(NO_CAMPAIGN)
    )


def _count_weekly_hits(
    purchases: DataFrame, buyers: DataFrame, recommendations: DataFrame
) -> DataFrame:
    join_keys = [name for name in _WEEKLY_BUYER_KEY if name in recommendations.columns]
    served = (
        buyers.select(*dict.fromkeys(["week_start", *join_keys]))
        .distinct()
        .join(recommendations, join_keys)
    )
    coverage = served.groupBy("week_start").agg(
        count_distinct("product_code").alias("products_shown")
    )
    hits = (
        purchases.join(recommendations, [*join_keys, "product_code"], "left_semi")
        .groupBy(*_WEEKLY_BUYER_KEY)
        .count()
    )
    weekly = (
        buyers.join(hits, _WEEKLY_BUYER_KEY, "left")
        .fillna({"count": 0})
        .groupBy("week_start")
        .agg(
            count("*").alias("buyers"),
            count_if(col("count") > 0).alias("buyers_hit"),
            F.sum("count").alias("hits"),
            avg(col("count") / col("codes")).alias("recall"),
        )
    )
    return weekly.join(coverage, "week_start", "left").fillna({"products_shown": 0})
