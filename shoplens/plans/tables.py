"""Queries over the shop's database tables: catalog, listings, load validation and the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoplens.jobs.training_set import (
    build_training_set,
    append_batch,
    read_batches,
    read_training_set,
)
from shoplens.operators import catalog, quality
from shoplens.operators.embeddings import ITEM, USER, filter_exports_by_kind
from shoplens.operators.ranking import with_row_number
from shoplens.operators.training import (
    CUSTOMER_FEATURES,
    PRODUCT_FEATURES,
    training_set,
)
from shoplens.sources.tables import Shop
from shoplens.workspace import create_scratch_folder


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product attributes used for enrichment."""
    return catalog.build_catalog(Shop(spark, data_dir)["products"])


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles of customers with a credit limit, numbered in ``customer_number`` order."""
    profiles = catalog.get_customer_profiles(Shop(spark, data_dir)["customers"])
    return with_row_number(profiles, ["customer_number"], name="list_position")


def ordered_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all product codes and stored user ids with consecutive row numbers for pagination."""
    shop = Shop(spark, data_dir)

    def build_listing(name: str, table: str, key: str) -> DataFrame:
        numbered_df = with_row_number(
            shop[table].select(key), [key], name="list_position"
        )
        return numbered_df.select(
            lit(name).alias("listing"),
            "list_position",
            col(key).cast("string").alias("id"),
        )

    return build_listing("products", "products", "product_code").unionByName(
        build_listing("users", "user_emb", "id")
    )


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings with customer and product features, without writing the result."""
    shop = Shop(spark, data_dir)
    return training_set(shop["ratings"], shop["products"], shop["customers"])


def training_set_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set partitioned by customer and read it back."""
    output_path = f"{create_scratch_folder(spark, 'training')}/training_set"
    build_training_set(spark, Shop(spark, data_dir), output_path)
    return read_training_set(spark, output_path)


def training_set_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two training batches and read them as one table. The second adds vendor and sales rep columns."""
    shop = Shop(spark, data_dir)
    output_path = create_scratch_folder(spark, "batches")
    vendor_col = "product_vendor"
    sales_rep_col = "sales_rep_employee_number"
    append_batch(shop, output_path, 1)
    append_batch(
        shop,
        output_path,
        2,
        (*CUSTOMER_FEATURES, sales_rep_col),
        (*PRODUCT_FEATURES, vendor_col),
    )
    common_cols = [
        "batch",
        "customer_number",
        "product_code",
        "country",
        "product_line",
        "product_rating",
    ]
    return read_batches(spark, output_path).select(
        *common_cols, vendor_col, sales_rep_col
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the input tables and the training set to validate a load."""
    shop = Shop(spark, data_dir)
    input_names = (
        "customers",
        "products",
        "ratings",
        "item_emb",
        "user_emb",
        "user_activity",
    )
    tables = {name: shop[name] for name in input_names}
    exports = {
        f"{kind}_export": filter_exports_by_kind(shop["embedding_exports"], kind)
        for kind in (ITEM, USER)
    }
    return quality.count_table_rows(
        {**tables, **exports, "training_set": training_dataset(spark, data_dir)}
    )


def key_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and orphaned foreign keys in the ingested tables."""
    shop = Shop(spark, data_dir)
    return quality.audit_keys({name: shop[name] for name in quality.SHOP_CONSTRAINTS})
