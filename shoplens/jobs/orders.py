"""Load orders into the sales table and publish them to the activity topic."""

import logging
from collections.abc import Collection
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col
from pyspark.sql.types import StructType

from shoplens import schemas
from shoplens.operators.events import encode_messages
from shoplens.operators.sales import (
    to_purchase_events,
    build_sales_table,
    get_sold_lines,
)
from shoplens.sources import filesystem
from shoplens.sources.files import partitioned_writer, read_parquet
from shoplens.sources.tables import Shop
from shoplens.sources.topic import FolderTopic, KafkaTopic
from shoplens.workspace import materialize

log = logging.getLogger(__name__)

SALES_SCHEMA = """
    order_number bigint, product_code string, order_date date, customer_number bigint, region string,
    category string, units int, revenue decimal(28,2)
"""
# Dump columns used to build the sales table; each must be present and non-null.
REQUIRED_COLUMNS = {
    "order_headers": ["order_number", "order_date", "status", "customer_number"],
    "order_details": ["order_number", "product_code", "quantity_ordered", "price_each"],
}


class InvalidDumpError(ValueError):
    """A daily dump is missing or failed validation. Nothing was loaded."""


def publish_purchases(shop: Shop, topic: KafkaTopic | FolderTopic) -> int:
    """Publish each sold order line as a purchase event keyed by customer, and return the message count."""
    purchases = to_purchase_events(
        get_sold_lines(shop["order_headers"], shop["order_details"])
    )
    count = topic.publish(encode_messages(purchases, key="customer_id"))
    log.info("published %d messages", count)
    return count


def ingest_dumps(
    shop: Shop, dumps_path: str, days: Collection[date], target_path: str
) -> dict[date, int]:
    """Load the dumps for the given days into the sales table, and return the row count per day.

    A dump is the Parquet partition ``<dumps_path>/order_headers/dump_date=<day>`` and its counterpart under
    ``order_details``. Reloading a day overwrites only that day's partition.
    """
    headers, details = (
        _read_validated_dumps(shop.spark, dumps_path, table, days)
        for table in REQUIRED_COLUMNS
    )
    order_lines = get_sold_lines(headers, details).filter(
        col("dump_date") == col("order_date")
    )
    sales = materialize(
        build_sales_table(order_lines, shop["customers"], shop["products"])
    )
    row_counts = dict.fromkeys(sorted(days), 0) | dict(
        sales.groupBy("order_date").count().collect()
    )
    writer = partitioned_writer(sales, ["order_date"])
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        target_path
    )
    for day, row_count in row_counts.items():
        if not row_count:
            # Dynamic partition overwrite skips empty days, which would leave orders cancelled since the last load.
            sales.drop("order_date").limit(0).write.mode("overwrite").parquet(
                f"{target_path}/order_date={day}"
            )
        log.info("loaded %d rows for %s", row_count, day)
    return row_counts


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, SALES_SCHEMA)


def _read_validated_dumps(
    spark: SparkSession, dumps_path: str, table: str, days: Collection[date]
) -> DataFrame:
    """Read one table's dumps for the given days, validating column types, required values and order dates."""
    root = f"{dumps_path}/{table}"
    required_columns = REQUIRED_COLUMNS[table]
    expected_schema = StructType.fromDDL(f"{schemas.TABLES[table]}, dump_date date")
    if not days:
        return spark.createDataFrame([], expected_schema)
    partitions = {f"dump_date={day}" for day in days}
    missing = partitions - set(filesystem.list_names(spark, root))
    if missing:
        raise InvalidDumpError(f"{root}/{min(missing)} has not been delivered")
    try:
        df = spark.read.options(mergeSchema=True, basePath=root).parquet(
            *[f"{root}/{name}" for name in partitions]
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise InvalidDumpError(
            f"the dumps of {table} disagree on the type of a column"
        ) from error
    actual_types = {field.name: field.dataType for field in df.schema}
    for name in required_columns:
        if actual_types.get(name) != expected_schema[name].dataType:
            raise InvalidDumpError(
                f"{table}.{name} should be {expected_schema[name].dataType.simpleString()}"
            )
    is_invalid = array_contains(
        array(*[col(name).isNull() for name in required_columns]), True
    )
    if "order_date" in required_columns:
        is_invalid |= col("order_date") != col("dump_date")
    first_invalid_day = df.filter(is_invalid).agg(F.min("dump_date")).first()[0]
    if first_invalid_day:
        raise InvalidDumpError(
            f"the {table} of {first_invalid_day} lack a required value or belong to another day"
        )
    return df.select(*required_columns, "dump_date")
