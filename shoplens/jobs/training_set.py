"""Build the training set and publish it for the data science team."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoplens import schemas
from shoplens.functions.hashing import hash_bucket
from shoplens.operators.training import (
    CUSTOMER_FEATURES,
    PRODUCT_FEATURES,
    training_set,
)
from shoplens.sources import filesystem
from shoplens.sources.commits import ATTEMPT_COLUMN, write_once, written_path
from shoplens.sources.database import Database, KeyRanges
from shoplens.sources.files import partitioned_writer, read_parquet
from shoplens.sources.tables import Shop

log = logging.getLogger(__name__)

SOURCE_TABLES = ("ratings", "products", "customers")
DEFAULT_CUSTOMER_GROUPS = 16
_MANAGED_PATH_PREFIXES = (
    "customer_group=",
    "customer_number=",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
)


@dataclass(frozen=True)
class TrainingSetReport:
    rows_read: dict[str, int]
    rows_written: int


def build_training_set(
    spark: SparkSession,
    source: Shop | Database,
    target: str,
    customer_groups: int | None = DEFAULT_CUSTOMER_GROUPS,
    key_ranges: int = 4,
) -> TrainingSetReport:
    """Build the training set from a database or table directory and overwrite the Parquet dataset at ``target``.

    Customers are hashed into ``customer_groups`` partitions. None writes one partition per customer,
    which only suits small shops. Database reads are split into ``key_ranges`` customer key ranges.
    Raises FileExistsError without modifying ``target`` if it contains anything but a previous training set.
    """
    if not all(
        name.startswith(_MANAGED_PATH_PREFIXES)
        for name in filesystem.list_names(spark, target)
    ):
        raise FileExistsError(f"{target} holds something other than a training set")
    tables = {
        name: _read_source(spark, source, name, key_ranges) for name in SOURCE_TABLES
    }
    rows_read = {name: table.count() for name, table in tables.items()}
    df = training_set(**tables)
    partition_col = "customer_number"
    if customer_groups is not None:
        df = df.withColumn(
            "customer_group", hash_bucket(partition_col, customer_groups)
        )
        partition_col = "customer_group"
    writer = partitioned_writer(df, [partition_col], sort_by=["customer_number"])
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(target)
    report = TrainingSetReport(rows_read, read_training_set(spark, target).count())
    log.info(
        "read %s and wrote %d rows to %s", report.rows_read, report.rows_written, target
    )
    return report


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.TRAINING_SET)


def append_batch(
    shop: Shop,
    target: str,
    batch: int,
    customer_features: Sequence[str] = CUSTOMER_FEATURES,
    product_features: Sequence[str] = PRODUCT_FEATURES,
) -> bool:
    """Idempotently append a batch partition with its own feature set. Return False if it already exists."""
    batch_dir = f"{target}/batch={batch}"
    is_new = written_path(shop.spark, batch_dir) is None
    df = training_set(
        *(shop[name] for name in SOURCE_TABLES), customer_features, product_features
    )
    write_once(shop.spark, batch_dir, df.write.parquet)
    return is_new


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """Read all committed batches with a ``batch`` column. Features missing from a batch are null."""
    batch_dirs = [
        f"{target}/{name}"
        for name in filesystem.list_names(spark, target)
        if name.startswith("batch=")
    ]
    committed_paths = [
        path for batch_dir in batch_dirs if (path := written_path(spark, batch_dir))
    ]
    batches = spark.read.options(mergeSchema=True, basePath=target).parquet(
        *committed_paths
    )
    return batches.withColumn("batch", col("batch").cast("int")).drop(ATTEMPT_COLUMN)


def _read_source(
    spark: SparkSession, source: Shop | Database, table: str, key_ranges: int
) -> DataFrame:
    """Read a source table with its declared schema, mapping database names like ``buyPrice`` to ``buy_price``."""
    if isinstance(source, Shop):
        return source[table]
    source_cols = {
        _normalize_column_name(name): name for name in source.scan(spark, table).columns
    }
    partition_key = source_cols.get(_normalize_column_name("customer_number"))
    df = source.extract(
        spark, table, KeyRanges(partition_key, key_ranges) if partition_key else None
    ).rows
    schema = StructType.fromDDL(schemas.TABLES[table])
    return df.select(
        *[
            col(source_cols[_normalize_column_name(field.name)])
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()
