"""Product and customer lookup joins.

These are plain equi-joins. Spark broadcasts the lookup table when its measured size is small enough;
otherwise it uses a shuffle join, and adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, lit, posexplode, struct, trim, when

from shoplens.functions.arrays import collect_in_order
from shoplens.functions.text import coalesce_unknown
from shoplens.operators.events import MESSAGE_KEY, USER_FEATURES
from shoplens.operators.joins import HotKeys

UNKNOWN_PRODUCT = "Unknown product"
PRODUCT_FIELDS = [
    "product_code",
    "product_name",
    "product_line",
    "product_vendor",
    "msrp",
]
SCORED_FIELDS = [*PRODUCT_FIELDS, "score", "distance"]


def build_catalog(products: DataFrame) -> DataFrame:
    """Select the product display attributes, casting ``msrp`` to double."""
    return products.withColumn("msrp", col("msrp").cast("double")).select(
        *PRODUCT_FIELDS
    )


def enrich_with_catalog(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left join catalog attributes on ``product_code``. Unmatched rows get the name ``UNKNOWN_PRODUCT``."""
    return fill_unknown_product_names(
        df.join(build_catalog(products), "product_code", "left")
    )


def fill_unknown_product_names(df: DataFrame) -> DataFrame:
    return df.fillna({"product_name": UNKNOWN_PRODUCT})


def enrich_skewed_with_catalog(
    entries: DataFrame, products: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Like ``enrich_with_catalog``, but salt the join because a few products may appear in most messages."""
    return fill_unknown_product_names(
        hot_keys.join(entries, build_catalog(products), MESSAGE_KEY, "left")
    )


def enrich_browse_history(events: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each event's non-empty ``history`` with ``browse_history_enriched``, preserving order.

    ``events`` should be materialized. The other event columns are stored on the first exploded row to
    avoid joining back. Each group holds one message's history, so message size bounds group size.
    """
    event_struct = struct(*[name for name in events.columns if name != "history"])
    entries = events.select(
        *MESSAGE_KEY,
        event_struct.alias("event"),
        posexplode("history").alias("place", "product_code")
    )
    entries = entries.withColumn("event", when(col("place") == 0, col("event")))
    enriched = (
        enrich_skewed_with_catalog(entries, products, HotKeys(entries, "product_code"))
        .groupBy(*MESSAGE_KEY)
        .agg(
            first("event", ignorenulls=True).alias("event"),
            collect_in_order(struct(*PRODUCT_FIELDS), "place").alias(
                "browse_history_enriched"
            ),
        )
    )
    return enriched.select("event.*", "browse_history_enriched")


def collect_enriched_results(
    ranked: DataFrame, products: DataFrame, group_cols: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Aggregate ranked search results into one ``items`` array per query, with catalog attributes and scores."""
    items = collect_in_order(struct(*SCORED_FIELDS), "rank")
    return (
        enrich_with_catalog(ranked, products)
        .groupBy(*group_cols)
        .agg(items.alias("items"))
    )


def get_customer_profiles(customers: DataFrame) -> DataFrame:
    """Return the user features of customers with a non-null credit limit (including zero)."""
    return customers.filter(col("credit_limit").isNotNull()).select(*USER_FEATURES)


def with_profile(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Overwrite ``city``, ``country`` and ``credit_limit`` from ``customers`` and add an ``is_found`` flag."""
    profiles = get_customer_profiles(customers).select(
        col("customer_number").alias("customer"),
        lit(True).alias("is_found"),
        "city",
        "country",
        col("credit_limit").cast("double").alias("credit_limit"),
    )
    return (
        events.drop("city", "country", "credit_limit")
        .join(profiles, "customer", "left")
        .fillna({"is_found": False})
    )


def with_region(
    df: DataFrame, customers: DataFrame, join_key: str = "customer"
) -> DataFrame:
    """Add ``region``: the customer's trimmed country, or ``unknown``."""
    regions = customers.select(
        col("customer_number").alias(join_key), trim("country").alias("region")
    )
    return df.join(regions, join_key, "left").withColumn(
        "region", coalesce_unknown("region")
    )


def with_category(df: DataFrame, products: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``category`` (the product line, or ``unknown``) and any ``extra_cols`` from ``products``."""
    categories = products.select(
        "product_code", col("product_line").alias("category"), *extra_cols
    )
    return df.join(categories, "product_code", "left").withColumn(
        "category", coalesce_unknown("category")
    )


def with_exists_flag(
    df: DataFrame, join_key: str, lookup: DataFrame, lookup_key: str, flag_col: str
) -> DataFrame:
    """Add a flag for whether ``join_key`` has a match in ``lookup``. ``lookup_key`` must be unique."""
    existing_keys = lookup.select(
        col(lookup_key).alias(join_key), lit(True).alias(flag_col)
    )
    return df.join(existing_keys, join_key, "left").fillna({flag_col: False})
