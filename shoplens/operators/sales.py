"""Sales metrics computed from the order tables and from purchase events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    countDistinct,
    date_add,
    date_format,
    date_sub,
    desc,
    lag,
    lit,
    row_number,
    trunc,
    when,
)

from shoplens.functions.timestamps import MINUTES_PER_HOUR, add_minutes, window_start
from shoplens.operators.catalog import (
    enrich_with_catalog,
    fill_unknown_product_names,
    with_category,
    with_region,
)
from shoplens.operators.events import PURCHASE
from shoplens.operators.ranking import top_k_per_group

MONEY_TYPE = "decimal(28,2)"


def get_sold_lines(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join order lines to non-cancelled orders, adding the order date and customer."""
    orders = headers.filter(col("status") != "Cancelled").select(
        "order_number", "order_date", "customer_number"
    )
    return details.join(orders, "order_number")


def build_sales_table(
    sold_lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich sold order lines with region and category, and select the dashboard columns."""
    return with_category(
        with_region(sold_lines, customers, "customer_number"), products
    ).select(
        "order_number",
        "product_code",
        "order_date",
        "customer_number",
        "region",
        "category",
        col("quantity_ordered").alias("units"),
        (col("quantity_ordered") * col("price_each")).cast(MONEY_TYPE).alias("revenue"),
    )


def to_purchase_events(sold_lines: DataFrame) -> DataFrame:
    """Convert sold order lines to the activity event schema."""
    return sold_lines.select(
        concat_ws("-", "order_number", "product_code").alias("event_id"),
        col("customer_number").alias("customer_id"),
        lit(PURCHASE).alias("event_type"),
        "product_code",
        date_format("order_date", "yyyy-MM-dd'T00:00:00Z'").alias("event_time"),
    )


def dashboard(
    headers: DataFrame,
    details: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    days: int = 30,
) -> DataFrame:
    """Return daily and total sales by category and region for the ``days`` days ending on the latest order date."""
    if days < 2:
        raise ValueError(f"the period must be longer than a day, not {days}")
    start_date = lit(
        headers.agg(date_sub(F.max("order_date"), days - 1)).first()[0]
    ).cast("date")
    sales = build_sales_table(
        get_sold_lines(headers.filter(col("order_date") >= start_date), details),
        customers,
        products,
    )
    dimensions = ["category", "region"]
    daily = sales.groupBy("order_date", *dimensions).agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        countDistinct("order_number").alias("order_count"),
    )
    # Each order has a single date, so daily distinct order counts are additive over the period.
    grouped = daily.groupingSets(
        [["order_date", *dimensions], dimensions], "order_date", *dimensions
    )
    return grouped.agg(
        *[F.sum(name).alias(name) for name in ("units", "revenue", "order_count")]
    ).select(
        when(col("order_date").isNull(), days).otherwise(1).alias("period_days"),
        coalesce("order_date", start_date).alias("period_start"),
        "category",
        "region",
        "units",
        col("revenue").cast(MONEY_TYPE).alias("revenue"),
        "order_count",
    )


def rank_weekly_best_sellers(
    sold_lines: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by units per Monday-to-Sunday week, to be served from the next Monday."""
    weekly = sold_lines.groupBy(
        trunc("order_date", "week").alias("week_start"), "product_code"
    )
    weekly = weekly.agg(F.sum("quantity_ordered").alias("units"))
    ranked = top_k_per_group(weekly, ["week_start"], [desc("units"), "product_code"], k)
    return enrich_with_catalog(ranked, products).select(
        "week_start",
        "rank",
        "product_code",
        "product_name",
        "units",
        date_add("week_start", 7).alias("serve_from"),
    )


def aggregate_hourly_purchases(
    purchases: DataFrame, ts_col: str = "event_ts"
) -> DataFrame:
    """Pre-aggregate ``units`` by hour, customer and product to reduce skew in downstream joins."""
    grouped = purchases.groupBy(
        window_start(ts_col, MINUTES_PER_HOUR).alias("hour_start"),
        "customer",
        "product_code",
    )
    return grouped.agg(count("*").alias("units"))


def aggregate_by_region(hourly_purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum hourly units by region and product."""
    grouped = with_region(hourly_purchases, customers).groupBy(
        "region", "hour_start", "product_code"
    )
    return grouped.agg(F.sum("units").alias("units"))


def aggregate_by_category(regional_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum regional units and list-price revenue by category. Unknown products contribute zero revenue."""
    revenue = col("units") * coalesce("msrp", lit(0))
    grouped = with_category(regional_sales, products, "msrp").groupBy(
        "hour_start", "region", "category"
    )
    return grouped.agg(
        F.sum("units").alias("units"), F.sum(revenue).cast(MONEY_TYPE).alias("revenue")
    )


def build_product_drilldown(
    regional_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich regional sales with the product name and list-price revenue."""
    priced = regional_sales.join(
        products.select("product_code", "product_name", "msrp"), "product_code", "left"
    )
    revenue = (col("units") * col("msrp")).cast(MONEY_TYPE).alias("revenue")
    return fill_unknown_product_names(priced).select(
        "region", "hour_start", "product_code", "product_name", "units", revenue
    )


def find_growth_streaks(regional_sales: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find maximal streaks of hour-over-hour growth in units for each region and product.

    Each window partition has one row per hour, so it stays small even for the best-selling product.
    """
    window = Window.partitionBy("region", "product_code").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(window) == add_minutes(
        "hour_start", -MINUTES_PER_HOUR
    )
    lagged = regional_sales.withColumn(
        "units_before", when(is_consecutive, lag("units").over(window))
    )
    rising = lagged.filter(col("units") > col("units_before"))
    # Gaps and islands: subtracting the row number in hours gives consecutive hours the same key.
    streaks = rising.withColumn(
        "run", add_minutes("hour_start", -MINUTES_PER_HOUR * row_number().over(window))
    )
    summary = streaks.groupBy("region", "product_code", "run").agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("peak_hour"),
        count("*").cast("int").alias("rising_hours"),
        F.min("units_before").alias("base_units"),
        F.max("units").alias("peak_units"),
    )
    return summary.filter(col("rising_hours") >= min_hours).drop("run")


def detect_sustained_growth(category_sales: DataFrame, hours: int = 3) -> DataFrame:
    """Return the rows that complete ``hours`` consecutive hourly increases in units, per region and category."""
    window = Window.partitionBy("region", "category").orderBy("hour_start")
    is_sustained = lag("hour_start", hours).over(window) == add_minutes(
        "hour_start", -hours * MINUTES_PER_HOUR
    )
    for offset in range(hours):
        is_sustained &= lag("units", offset).over(window) > lag(
            "units", offset + 1
        ).over(window)
    base_units = when(is_sustained, lag("units", hours).over(window)).alias(
        "base_units"
    )
    return category_sales.select(
        "region", "category", "hour_start", "units", base_units
    ).dropna(subset="base_units")
