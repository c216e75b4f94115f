"""Read and write helpers for Parquet, CSV with headers and JSON Lines, using round-trip-safe options."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import octet_length, sha2, when
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Escaping can triple a name's length, and file systems limit names to 255 bytes.
MAX_FOLDER_NAME_BYTES = 80

JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}
CSV_OPTIONS = {
    "header": "true",
    # Validate each file's header against the declared schema instead of relying on column order.
    "enforceSchema": "false",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet dataset with all columns, including partition columns, in schema order."""
    parsed_schema = StructType.fromDDL(schema)
    return (
        spark.read.schema(parsed_schema)
        .parquet(path)
        .select(*parsed_schema.fieldNames())
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV with headers. ``multi_line`` allows quoted line breaks but makes files non-splittable."""
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=multi_line).csv(path)
    )


def stream_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Stream CSV files with headers as they arrive in a folder."""
    return (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS, multiLine=multi_line)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS, timestampFormat=TIMESTAMP_FORMAT).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.options(**JSON_OPTIONS).json(path)


def safe_partition_value(value: Column) -> Column:
    """Return the value if it is safe to use in a partition folder name, otherwise its SHA-256 hash."""
    is_safe = (octet_length(value) <= MAX_FOLDER_NAME_BYTES) & ~value.contains("\0")
    return when(is_safe, value).otherwise(sha2(value, 256))


def partitioned_writer(
    df: DataFrame, partition_cols: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a partitioned writer, rebalanced to avoid small files and split skewed partitions across tasks."""
    rebalanced = df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_by
    )
    return rebalanced.write.partitionBy(*partition_cols)
