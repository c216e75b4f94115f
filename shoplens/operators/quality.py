"""Data quality checks for primary and foreign key constraints, which file-based tables do not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shoplens.operators.frames import union_all


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary key and a mapping from each parent table to the foreign key column referencing it."""

    key: Sequence[str]
    parents: Mapping[str, str] = field(default_factory=dict)


SHOP_CONSTRAINTS = {
    "customers": TableConstraints(["customer_number"]),
    "products": TableConstraints(["product_code"]),
    "ratings": TableConstraints(
        ["customer_number", "product_code"],
        {"customers": "customer_number", "products": "product_code"},
    ),
    "order_headers": TableConstraints(
        ["order_number"], {"customers": "customer_number"}
    ),
    "order_details": TableConstraints(
        ["order_number", "product_code"],
        {"products": "product_code", "order_headers": "order_number"},
    ),
    "item_emb": TableConstraints(["id"], {"products": "id"}),
    "user_emb": TableConstraints(["id"], {"customers": "id"}),
    "reviews": TableConstraints(
        ["review_id"], {"customers": "customer_id", "products": "product_code"}
    ),
}
SHOP_ORPHAN_COLUMNS = {
    "customers": "orphan_customers",
    "products": "orphan_products",
    "order_headers": "orphan_orders",
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = union_all(
        df.agg(lit(name).alias("table_name"), count("*")) for name, df in tables.items()
    )
    return counts.toDF("table_name", "row_count")


def audit_keys(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, TableConstraints] = SHOP_CONSTRAINTS,
    orphan_columns: Mapping[str, str] = SHOP_ORPHAN_COLUMNS,
) -> DataFrame:
    """Count each table's rows, null and duplicate primary keys, and orphaned rows.

    Rows are aggregated by key before any join, so a hot key contributes only one row.
    """
    results = []
    for name, table_constraints in constraints.items():
        table_name_col = lit(name).alias("table_name")
        row_count = col("count")
        has_null_key = reduce(
            or_, [col(column).isNull() for column in table_constraints.key]
        )
        key_counts = tables[name].groupBy(*table_constraints.key).count()
        results.append(
            key_counts.agg(
                table_name_col,
                F.sum(row_count).alias("row_count"),
                F.sum(when(has_null_key, row_count)).alias("null_keys"),
                F.sum(when(~has_null_key, row_count - 1)).alias("repeated_keys"),
            )
        )
        for parent, column in table_constraints.parents.items():
            foreign_key_counts = (
                tables[name].filter(col(column).isNotNull()).groupBy(column).count()
            )
            orphans = foreign_key_counts.join(
                tables[parent].select(*constraints[parent].key).toDF(column),
                column,
                "left_anti",
            )
            results.append(
                orphans.agg(
                    table_name_col, F.sum(row_count).alias(orphan_columns[parent])
                )
            )
    metric_cols = ["row_count", "null_keys", "repeated_keys", *orphan_columns.values()]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    return (
        combined.fillna(0)
        .groupBy("table_name")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
