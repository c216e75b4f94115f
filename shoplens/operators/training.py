"""Denormalized training dataset of ratings with customer and product features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplens.functions.text import whole_part

CUSTOMER_FEATURES = ("city", "state", "postal_code", "country", "credit_limit")
PRODUCT_FEATURES = (
    "product_line",
    "product_scale",
    "quantity_in_stock",
    "buy_price",
    "msrp",
)
LOWEST_RATING, HIGHEST_RATING = 1, 5


def training_set(
    ratings: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    customer_features: Sequence[str] = CUSTOMER_FEATURES,
    product_features: Sequence[str] = PRODUCT_FEATURES,
) -> DataFrame:
    """Join ratings to customer and product features, returning one row per rating that matches both.

    Decimals are cast to double. Rating strings are truncated to integers (``4.5`` becomes 4), or null if unparseable.
    """
    joined = ratings.join(
        _widen_numeric_types(products.select("product_code", *product_features)),
        "product_code",
    ).join(
        _widen_numeric_types(customers.select("customer_number", *customer_features)),
        "customer_number",
    )
    rating = whole_part("product_rating").alias("product_rating")
    return joined.select(
        "customer_number", *customer_features, "product_code", *product_features, rating
    )


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep the rows whose rating is within the valid range."""
    return df.filter(col("product_rating").between(LOWEST_RATING, HIGHEST_RATING))


def _widen_numeric_types(df: DataFrame) -> DataFrame:
    casts = {"decimal": "double", "short": "int"}
    dtypes = {field.name: field.dataType.typeName() for field in df.schema}
    return df.withColumns(
        {
            name: col(name).cast(casts[dtype])
            for name, dtype in dtypes.items()
            if dtype in casts
        }
    )
