"""Health monitoring for the activity topic: ingestion delay, outages and schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    try_element_at,
    when,
)

from shoplens.functions.json_values import json_type, members
from shoplens.functions.timestamps import (
    MINUTES_PER_HOUR,
    parse_time,
    add_minutes,
    seconds_between,
    window_start,
)
from shoplens.operators.events import decode_events, parse_messages
from shoplens.operators.frames import with_columns_evaluated_once
from shoplens.operators.metrics import explode_windows
from shoplens.operators.ranking import with_row_number
from shoplens.workspace import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 1000

# Data contract with producers: the expected JSON type of each field.
EXPECTED_TYPES = {
    "event_id": "string",
    "event_type": "string",
    "event_time": "string",
    "product_code": "string",
    "city": "string",
    "country": "string",
    "customer_id": "number",
    "customer_number": "number",
    "credit_limit": "number",
    "browse_history": "array",
}


def compute_delay_percentiles(events: DataFrame) -> DataFrame:
    """Compute ingestion delay percentiles in seconds per arrival hour, for events with a valid ``event_time``."""
    parsed = with_columns_evaluated_once(
        events, stated=parse_time(col("event_time"))
    ).filter(col("stated").isNotNull())
    delay = seconds_between("stated", "arrived_at")
    hourly_stats = parsed.groupBy(
        window_start("arrived_at", MINUTES_PER_HOUR).alias("hour_start")
    ).agg(
        count("*").alias("event_count"),
        count_if(window_start("stated", 1) != window_start("arrived_at", 1)).alias(
            "other_minute"
        ),
        F.max(delay).alias("max_delay"),
        percentile_approx(delay, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    return hourly_stats.withColumns(quantiles).drop("quantiles")


def detect_outages(messages: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find arrival gaps of at least ``min_minutes`` and count the events that occurred in each but arrived later.

    Such a gap cannot fit inside a tumbling window of that length, so only each window's first and last
    arrivals are compared. The same windows turn the backlog range join into an equi-join.
    """
    windows = messages.groupBy(window_start("arrived_at", min_minutes)).agg(
        F.min("arrived_at").alias("gap_end"), F.max("arrived_at").alias("gap_start")
    )
    numbered = with_row_number(windows.select("gap_start", "gap_end"), ["gap_start"])
    next_windows = numbered.select((col("position") - 1).alias("position"), "gap_end")
    candidate_gaps = (
        numbered.drop("gap_end").join(next_windows, "position").drop("position")
    )
    gaps = materialize(
        candidate_gaps.filter(col("gap_end") >= add_minutes("gap_start", min_minutes))
    )

    events = with_columns_evaluated_once(
        decode_events(messages), happened_at=col("event_ts")
    ).select(
        "arrived_at",
        "happened_at",
        window_start("happened_at", min_minutes).alias("window_start"),
    )
    late_events = events.join(
        explode_windows(gaps, "gap_start", "gap_end", min_minutes), "window_start"
    ).filter(
        (col("happened_at") > col("gap_start"))
        & (col("happened_at") < col("gap_end"))
        & (col("arrived_at") >= col("gap_end"))
    )
    backlogs = late_events.groupBy("gap_start").agg(count("*").alias("backlog_events"))
    outages = gaps.withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    return outages.join(backlogs, "gap_start", "left").fillna({"backlog_events": 0})


def detect_schema_drift(
    messages: DataFrame, schema: Mapping[str, str] = EXPECTED_TYPES
) -> DataFrame:
    """Report each observed top-level field and JSON type, when it was seen, and whether it is ok, new or mistyped."""
    fields = parse_messages(messages).select(
        "arrived_at", explode(members("body")).alias("field_name", "value")
    )
    field_stats = fields.groupBy(
        "field_name", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("event_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    expected = try_element_at(
        map_from_arrays(lit(list(schema)), lit(list(schema.values()))), "field_name"
    )
    is_valid_type = (col("json_type") == expected) | (col("json_type") == "null")
    verdict = (
        when(expected.isNull(), "new_field")
        .when(is_valid_type, "ok")
        .otherwise("wrong_type")
    )
    return field_stats.withColumn("verdict", verdict)
