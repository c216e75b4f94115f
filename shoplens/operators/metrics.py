"""Activity counts and top products per tumbling window.

Metrics are derived from *event counts*: one row per window, event type and viewed product. These
are partially aggregated before the shuffle, distribute a high-volume window across tasks, and can
be merged across micro-batches or rolled up into longer windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from shoplens.functions.arrays import collect_in_order
from shoplens.functions.timestamps import add_minutes, window_start, windows_between
from shoplens.operators.events import (
    ACTIONS,
    CART_ADD,
    PURCHASE,
    VIEW,
    arrival_sort_key,
)
from shoplens.operators.ranking import top_k_per_group

TOP_PRODUCTS = 5
WINDOWS_PER_CHUNK = 1440
EVENT_COUNT_KEY = ["window_start", "event_type", "viewed_code"]
METRICS_SCHEMA = """
    window_start timestamp, window_end timestamp, total_events bigint, product_view bigint,
    add_to_cart bigint, purchase bigint, top_product string, top_5_products string
"""


def viewed_code() -> Column:
    """Return the product code for view events and an empty string otherwise."""
    return (
        when(col("event_type") == VIEW, col("product_code"))
        .otherwise("")
        .alias("viewed_code")
    )


def count_events_by_window(
    events: DataFrame, clock: str = "event_ts", minutes: int = 1
) -> DataFrame:
    """Aggregate events into ``event_count`` and ``first_arrival``, windowed by ``event_ts`` or ``arrived_at``."""
    return events.groupBy(
        window_start(clock, minutes).alias("window_start"), "event_type", viewed_code()
    ).agg(
        count("*").alias("event_count"),
        F.min(arrival_sort_key()).alias("first_arrival"),
    )


def merge_event_counts(event_counts: DataFrame, minutes: int = 1) -> DataFrame:
    """Merge partial counts for the same window, or roll up shorter windows that evenly divide ``minutes``."""
    return add_up(
        event_counts.withColumn("window_start", window_start("window_start", minutes)),
        EVENT_COUNT_KEY,
    )


def add_up(event_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sum event counts and keep the earliest arrival for each group."""
    return event_counts.groupBy(*group_cols).agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_arrival").alias("first_arrival"),
    )


def count_events_by_type(
    events: DataFrame, clock: str = "event_ts", minutes: int = 1
) -> DataFrame:
    """Count events per window for every observed event type."""
    grouped = events.groupBy(
        window_start(clock, minutes).alias("window_start"), "event_type"
    )
    return grouped.agg(count("*").alias("event_count"))


def count_product_views(
    views: DataFrame, clock: str = "event_ts", minutes: int = 1
) -> DataFrame:
    """Count views per window and product, and record the earliest arrival time."""
    return views.groupBy(
        window_start(clock, minutes).alias("window_start"), "product_code"
    ).agg(count("*").alias("view_count"), F.min("arrived_at").alias("first_arrived_at"))


def compute_window_totals(counts: DataFrame) -> DataFrame:
    """Aggregate event counts or per-type counts into each window's overall total and one column per action."""
    action_totals = [
        F.sum(when(col("event_type") == action, col("event_count")).otherwise(0)).alias(
            action
        )
        for action in ACTIONS
    ]
    return counts.groupBy("window_start").agg(
        F.sum("event_count").alias("total_events"), *action_totals
    )


def rank_top_products(event_counts: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Rank the ``k`` most viewed products per window, breaking ties by earliest view arrival."""
    views = event_counts.filter(col("viewed_code") != "")
    ranked = top_k_per_group(
        views, ["window_start"], [desc("event_count"), "first_arrival"], k
    )
    return ranked.select(
        "window_start",
        "rank",
        col("viewed_code").alias("product_code"),
        col("event_count").alias("view_count"),
    )


def summarize_windows(
    event_counts: DataFrame, minutes: int = 1, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Build one metrics row per window. ``event_counts`` is read twice, so it should be materialized."""
    product_label = concat(
        "product_code", lit("("), col("view_count").cast("string"), lit(")")
    )
    top_products = (
        rank_top_products(event_counts, k)
        .groupBy("window_start")
        .agg(
            min_by("product_code", "rank").alias("top_product"),
            array_join(collect_in_order(product_label, "rank"), "; ").alias(
                "top_5_products"
            ),
        )
    )
    return _with_window_end(
        compute_window_totals(event_counts)
        .join(top_products, "window_start", "left")
        .fillna(""),
        minutes,
    )


def fill_empty_windows(
    windows: DataFrame, time_range: DataFrame, minutes: int = 1
) -> DataFrame:
    """Return one row per window in a time range, filling gaps with zeros and empty strings.

    ``time_range`` is a single row with ``first`` and ``last`` timestamps. Windows outside it are dropped.
    """
    window_spine = explode_windows(time_range, "first", "last", minutes).select(
        "window_start"
    )
    return _with_window_end(
        window_spine.join(windows, "window_start", "left").fillna(0).fillna(""), minutes
    )


def explode_windows(
    time_ranges: DataFrame, start_col: str, end_col: str, minutes: int
) -> DataFrame:
    """Explode each time range into one row per overlapping window (``window_start``).

    Ranges are first split into chunks and repartitioned, so no single task expands a long range.
    """
    chunk_minutes = minutes * WINDOWS_PER_CHUNK
    chunks = time_ranges.filter(col(start_col) <= col(end_col))
    chunks = chunks.withColumn(
        "_stretch", explode(windows_between(start_col, end_col, chunk_minutes))
    )
    start = greatest("_stretch", start_col)
    end = least(add_minutes("_stretch", chunk_minutes - minutes), end_col)
    windows = explode(windows_between(start, end, minutes))
    return (
        chunks.repartition("_stretch")
        .withColumn("window_start", windows)
        .drop("_stretch")
    )


def _with_window_end(windows: DataFrame, minutes: int) -> DataFrame:
    metric_cols = [
        name for name in windows.columns if name not in ("window_start", "window_end")
    ]
    return windows.select(
        "window_start",
        add_minutes("window_start", minutes).alias("window_end"),
        *metric_cols,
    )


def build_window_report(event_counts: DataFrame, minutes: int = 1) -> DataFrame:
    """Build one table with each window's label, total, event types ranked by frequency and top products."""
    window = Window.partitionBy("window_start")
    ranked_types = add_up(event_counts, ["window_start", "event_type"]).select(
        "window_start",
        lit("type").alias("section"),
        row_number()
        .over(window.orderBy(desc("event_count"), "first_arrival"))
        .alias("rank"),
        col("event_type").alias("entry"),
        "event_count",
    )
    top_products = rank_top_products(event_counts).withColumnsRenamed(
        {"product_code": "entry", "view_count": "event_count"}
    )
    bounds = (col("window_start"), add_minutes("window_start", minutes))
    return ranked_types.unionByName(
        top_products.withColumn("section", lit("product"))
    ).select(
        "window_start",
        concat_ws("-", *[date_format(bound, "HH:mm") for bound in bounds]).alias(
            "window_label"
        ),
        F.sum(when(col("section") == "type", col("event_count")))
        .over(window)
        .alias("total_events"),
        "section",
        "rank",
        "entry",
        "event_count",
    )


def compute_conversion_rates(totals: DataFrame) -> DataFrame:
    """Compute cart adds and purchases per view. Rates are null for windows without views."""
    return totals.select(
        "window_start",
        *ACTIONS,
        try_divide(CART_ADD, VIEW).alias("cart_rate"),
        try_divide(PURCHASE, VIEW).alias("purchase_rate"),
    )
