"""Decode stored raw messages into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from shoplens.operators.events import decode_messages
from shoplens.sources.files import read_parquet

DECODED_SCHEMA = """
    partition_id bigint, msg_offset bigint, problem string, event_id string, event_type string, event_time string,
    customer bigint, product_code string, city string, country string, credit_limit double, history array<string>
"""
QUARANTINE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, problem string, payload binary"
)


def decode_topic(messages: DataFrame, target_path: str) -> DataFrame:
    """Decode messages into a new dataset in a single pass and return all rows, including malformed ones.

    Valid events go to the ``area=events`` partition; malformed messages go to ``area=quarantine`` with their payload.
    """
    is_malformed = col("problem").isNotNull()
    decode_messages(messages).select(
        *StructType.fromDDL(DECODED_SCHEMA).fieldNames(),
        when(is_malformed, col("payload")).alias("payload"),
        when(is_malformed, "quarantine").otherwise("events").alias("area"),
    ).write.partitionBy("area").parquet(target_path)
    return read_parquet(messages.sparkSession, target_path, DECODED_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the malformed messages with their partition, offset, error and raw payload."""
    messages = read_parquet(spark, path, f"{QUARANTINE_SCHEMA}, area string")
    return messages.filter(col("area") == "quarantine").drop("area")
