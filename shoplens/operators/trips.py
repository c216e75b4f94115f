"""Cleaning and aggregation of a transport office's trip files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from shoplens.functions.text import is_full_match
from shoplens.functions.timestamps import MICROS_PER_MINUTE, parse_time
from shoplens.operators.frames import (
    normalize_string_columns,
    with_columns_evaluated_once,
)


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Return deduplicated trips with a city, a route, a non-negative duration and unsigned numeric measures."""
    well_formed = (
        normalize_string_columns(trips)
        .dropna(subset=["city", "route_id"])
        .filter(
            is_full_match(col("passengers"), r"\d{1,9}")
            & is_full_match(col("distance_km"), r"\d+(?:\.\d+)?")
        )
    )
    start, end = (
        unix_micros(parse_time(col(name))) for name in ("start_time", "end_time")
    )
    # Cast to decimal so that duration sums are exact, order-independent and safe from overflow.
    deduped = with_columns_evaluated_once(
        well_formed.distinct(), duration_micros=(end - start).cast("decimal(20,0)")
    )
    return deduped.filter(col("duration_micros") >= 0).withColumn(
        "passengers", col("passengers").try_cast("int")
    )


def summarize_routes(valid_trips: DataFrame) -> DataFrame:
    """Return trip count, total passengers and mean duration per route, along with the city-wide mean duration."""
    route_totals = valid_trips.groupBy("city", "route_id").agg(
        count("*").alias("trip_count"),
        F.sum("passengers").alias("total_passengers"),
        F.sum("duration_micros").alias("micros"),
    )
    window = Window.partitionBy("city")
    return route_totals.withColumns(
        {
            "avg_duration_minutes": _mean_minutes(col("micros"), col("trip_count")),
            "city_avg_duration_minutes": _mean_minutes(
                F.sum("micros").over(window), F.sum("trip_count").over(window)
            ),
        }
    ).drop("micros")


def _mean_minutes(total_micros: Column, trip_count: Column) -> Column:
    return total_micros.cast("double") / trip_count / MICROS_PER_MINUTE
