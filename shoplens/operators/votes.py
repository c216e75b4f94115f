"""Cleaning and aggregation of the vote files submitted by cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnull, when

from shoplens.functions.text import UNKNOWN
from shoplens.operators.frames import normalize_string_columns


def clean_votes(votes: DataFrame) -> DataFrame:
    """Normalize strings and drop rows without a candidate. Exact duplicates are kept here but tallied as one vote."""
    return normalize_string_columns(votes).filter(col("candidate").isNotNull())


def tally_votes(votes: DataFrame) -> DataFrame:
    """Compute each candidate's total, percentage and winner flag at each ``scope``: total, region and city."""
    keys = ["candidate", "region", "city"]
    by_city = (
        clean_votes(votes)
        .distinct()
        .fillna(UNKNOWN, ["region", "city"])
        .groupBy(*keys)
        .count()
    )
    totals = by_city.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("count").alias("total_votes")
    )
    area_window = Window.partitionBy("region", "city")
    vote_count = col("total_votes")
    area_total = F.sum(vote_count).over(area_window)
    # Round half up with integer arithmetic; floating-point division could land just below the midpoint.
    per_mille = call_function("div", 2000 * vote_count + area_total, 2 * area_total)
    results = totals.select(
        when(isnull("region"), "total")
        .when(isnull("city"), "region")
        .otherwise("city")
        .alias("scope"),
        "region",
        "city",
        "candidate",
        "total_votes",
        (per_mille.cast("decimal(5,0)") / 10).cast("decimal(4,1)").alias("percentage"),
        (vote_count == F.max(vote_count).over(area_window)).alias("is_winner"),
    )
    return results.fillna("", ["region", "city"])
