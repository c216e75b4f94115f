"""Batch jobs for the vote and trip CSV files delivered by other offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shoplens import schemas
from shoplens.operators.trips import summarize_routes, filter_valid_trips
from shoplens.operators.votes import tally_votes
from shoplens.sources.files import (
    safe_partition_value,
    partitioned_writer,
    read_csv,
    read_parquet,
    write_csv,
)
from shoplens.workspace import materialize

ROUTE_SUMMARY_SCHEMA = """
    city_name string, route_id string, trip_count bigint, total_passengers bigint, avg_duration_minutes double,
    city_avg_duration_minutes double
"""


def count_vote_files(
    spark: SparkSession, source: str, target: str, multi_line: bool = False
) -> DataFrame:
    """Tally the votes in the city files, write the results to a new CSV dataset and return them."""
    results = materialize(
        tally_votes(read_csv(spark, source, schemas.VOTES, multi_line))
    )
    write_csv(
        results.sortWithinPartitions(
            "region", "city", desc("total_votes"), "candidate"
        ),
        target,
    )
    return results


def summarize_trip_files(
    spark: SparkSession, source: str, target: str, multi_line: bool = False
) -> DataFrame:
    """Aggregate valid trips into a new Parquet dataset partitioned by city, and read it back.

    Names that are unsafe as partition values are hashed in ``city``; ``city_name`` always stores the original.
    """
    routes = summarize_routes(
        filter_valid_trips(read_csv(spark, source, schemas.TRIPS, multi_line))
    )
    output = routes.withColumns(
        {"city_name": col("city"), "city": safe_partition_value(col("city"))}
    )
    partitioned_writer(output, ["city"]).parquet(target)
    return read_parquet(spark, target, ROUTE_SUMMARY_SCHEMA).withColumnRenamed(
        "city_name", "city"
    )
