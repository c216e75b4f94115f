"""Feature encoding in DuckDB SQL. Trained models have no exact expected output and are tested on accuracy instead."""

from shoplens.plans.tables_sql import TRAINING_SET

_CATEGORY_INDEXES = ", ".join(
    f"CASE WHEN {column} IS NOT NULL THEN dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END::INT AS {column}_slot"
    for column in ("city", "postal_code", "country", "product_line", "product_scale")
)
_Z_SCORES = ", ".join(
    f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), 0) AS {column}_z"
    for column in ("credit_limit", "quantity_in_stock", "buy_price", "msrp")
)

ENCODED_FEATURES = f"SELECT customer_number, product_code, {_CATEGORY_INDEXES}, {_Z_SCORES}, product_rating FROM ({TRAINING_SET})"
