"""Decode messages from the activity topic. Everything except ``deduplicate_events`` supports streaming.

An *event* is a message whose payload is valid UTF-8 and a single strict JSON object. Flat activity
events and browse events with a history share the topic and decode to the same schema. Missing,
null and mistyped fields all decode to null without affecting the other fields.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    size,
    struct,
    to_json,
    try_mod,
    when,
)

from shoplens.functions import json_values
from shoplens.functions.arrays import array_or_empty
from shoplens.functions.hashing import sha256_uint32
from shoplens.functions.json_values import (
    as_integer,
    as_number,
    is_present,
    extract_array_strings,
    get_field,
    get_string_field,
)
from shoplens.functions.text import null_if_empty, coalesce_unknown
from shoplens.functions.timestamps import parse_time
from shoplens.operators.frames import with_columns_evaluated_once

VIEW = "product_view"
CART_ADD = "add_to_cart"
PURCHASE = "purchase"
ACTIONS = [VIEW, CART_ADD, PURCHASE]

MESSAGE_KEY = ["partition_id", "msg_offset"]
ARRIVAL_ORDER = ["arrived_at", *MESSAGE_KEY]
ARRIVAL_TYPE = "struct<arrived_at: timestamp, partition_id: bigint, msg_offset: bigint>"
USER_FEATURES = ["customer_number", "city", "country", "credit_limit"]

HOUR_PARTITION_FORMAT = "'year='yyyy/'month='MM/'day='dd/'hour='HH"
SELECTION_SEED = 42


def arrival_sort_key() -> Column:
    """Return a struct that sorts messages by arrival time, partition and offset."""
    return struct(*ARRIVAL_ORDER)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``body`` (the parsed JSON of a valid event) and ``problem`` (the validation error, if any)."""
    text = col("payload").cast("string")
    error_reason = (
        when(text.isNull() | (octet_length(text) == 0), "empty")
        .when(~is_valid_utf8(text), "bad_utf8")
        .when(~json_values.is_single_json_value("_document", text), "bad_json")
        .when(~text.startswith("{") & ~text.rlike(r"\A\s+\{"), "not_object")
    )
    validated = messages.withColumn(
        "_document", json_values.parse_json_document(text)
    ).withColumn("_problem", error_reason)
    body = when(col("_problem").isNull(), col("_document"))
    return with_columns_evaluated_once(
        validated, problem=col("_problem"), body=body
    ).drop("_document", "_problem")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into one row of typed fields, which are null when ``problem`` is set.

    Input columns are preserved. Defaults and derived columns:

    - ``event_type``: ``unknown`` if missing; ``product_code``: empty if missing
    - ``customer``: the browse event's ``customer_number`` or the activity event's ``customer_id``
    - ``history``: the non-empty product codes in ``browse_history``, in order
    - ``event_ts``: ``event_time`` as a timestamp, or ``arrived_at`` if unparseable (flagged by ``used_arrival``)
    - ``record_id``: ``event_id``, or the partition and offset if it is missing or empty
    - ``features_valid``: false if a user feature is present but has the wrong type
    """
    return _extract_event_fields(parse_messages(messages))


def decode_for_enrichment(messages: DataFrame) -> DataFrame:
    """Like ``decode_messages``, but for speed, skip field extraction for events that cannot have a history."""
    body = when(
        json_values.may_contain_words(col("payload"), "browse_history"), col("body")
    )
    return _extract_event_fields(parse_messages(messages).withColumn("body", body))


def _extract_event_fields(parsed: DataFrame) -> DataFrame:
    customer_number, city, country = (
        get_field("body", name) for name in ("customer_number", "city", "country")
    )
    credit_limit = coalesce(
        get_field("body", "credit_limit"), get_field("body", "creditlimit")
    )
    is_event = col("problem").isNull()
    decoded = parsed.withColumns(
        {
            "event_id": get_string_field("body", "event_id"),
            "event_type": when(
                is_event, coalesce_unknown(get_string_field("body", "event_type"))
            ),
            "event_time": get_string_field("body", "event_time"),
            "product_code": when(
                is_event, coalesce(get_string_field("body", "product_code"), lit(""))
            ),
            "customer_number": as_integer(customer_number),
            "city": get_string_field("body", "city"),
            "country": get_string_field("body", "country"),
            "credit_limit": as_number(credit_limit),
            "history": when(
                is_event,
                array_or_empty(
                    extract_array_strings("body", "browse_history", "product_code")
                ),
            ),
        }
    )
    parsed_event_time = parse_time(col("event_time"))
    type_mismatches = [
        col(name).isNull() & is_present(value)
        for name, value in zip(
            USER_FEATURES, (customer_number, city, country, credit_limit), strict=True
        )
    ]
    return decoded.withColumns(
        {
            "customer": coalesce(
                "customer_number", as_integer(get_field("body", "customer_id"))
            ),
            "event_ts": coalesce(parsed_event_time, "arrived_at"),
            "used_arrival": parsed_event_time.isNull(),
            "record_id": coalesce(
                null_if_empty("event_id"), concat_ws("-", *MESSAGE_KEY)
            ),
            "features_valid": ~reduce(or_, type_mismatches),
        }
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only valid events."""
    return decode_messages(messages).filter(col("problem").isNull())


def decode_browse_events(messages: DataFrame) -> DataFrame:
    """Decode events with a non-empty browse history, regardless of event type."""
    events = decode_events(prefilter_payloads(messages, "browse_history"))
    return with_columns_evaluated_once(events, history=col("history")).filter(
        size("history") > 0
    )


def decode_product_actions(messages: DataFrame, *event_types: str) -> DataFrame:
    """Decode events of the given types (``VIEW``, ``CART_ADD``, ``PURCHASE``) that have a product code."""
    events = decode_events(prefilter_payloads(messages, *event_types))
    filter_cols = {name: col(name) for name in ("event_type", "product_code")}
    return with_columns_evaluated_once(events, **filter_cols).filter(
        is_action(*event_types)
    )


def is_action(*event_types: str) -> Column:
    return col("event_type").isin(*event_types) & (col("product_code") != "")


def prefilter_payloads(messages: DataFrame, *keywords: str) -> DataFrame:
    """Null out payloads that cannot contain any of the keywords, to avoid parsing most of the topic.

    The rows are retained so that they still advance a stream's watermark.
    """
    payload = col("payload")
    return messages.withColumn(
        "payload", when(json_values.may_contain_words(payload, *keywords), payload)
    )


def object_key() -> Column:
    """Build an event's data lake object key: ``<hourly partition path>/<record id>.json``."""
    return concat(
        date_format("event_ts", HOUR_PARTITION_FORMAT),
        lit("/"),
        "record_id",
        lit(".json"),
    )


def with_selected_product(events: DataFrame, seed: int = SELECTION_SEED) -> DataFrame:
    """Add ``pick_index`` and ``selected_code``: one history entry, sampled uniformly by hashing the record id.

    Hashing is deterministic, so task retries and redelivered events select the same product.
    """
    record_hash = sha256_uint32(concat(lit(f"{seed}:"), "record_id"))
    indexed = events.withColumn(
        "pick_index", try_mod(record_hash, array_size("history")).cast("int")
    )
    return indexed.withColumn("selected_code", get("history", "pick_index"))


def event_dedup_key() -> Column:
    """Build the deduplication key from the event id. Events without an id are treated as unique."""
    event_id = null_if_empty("event_id")
    return coalesce(
        concat(lit("id:"), event_id), concat_ws(":", lit("at"), *MESSAGE_KEY)
    )


def deduplicate_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the earliest arrival per event id, with any ``extra_cols`` and the delivery count in ``copies``."""
    first_arrival = F.min(
        struct(*ARRIVAL_ORDER, "event_id", "event_type", *extra_cols)
    ).alias("first")
    return (
        events.groupBy(event_dedup_key())
        .agg(first_arrival, count("*").alias("copies"))
        .select("first.*", "copies")
    )


def encode_messages(df: DataFrame, key: str) -> DataFrame:
    """Serialize rows for publishing: the ``key`` column as ``msg_key`` and all columns as a JSON ``payload``."""
    payload = to_json(struct(*df.columns), {"ignoreNullFields": "false"}).cast("binary")
    return df.select(col(key).cast("string").alias("msg_key"), payload.alias("payload"))
