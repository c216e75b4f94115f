import json
from datetime import datetime

import pytest

from shoplens.operators import model_health
from shoplens.operators.events import (
    PURCHASE,
    decode_browse_events,
    decode_messages,
    decode_product_actions,
)
from shoplens.plans.recommendations import enrich_events
from tests.support import (
    make_timestamp,
    make_browsing_event,
    messages,
    collect_sorted_rows,
    table,
    make_vector_rows,
)

ARK_PRODUCT_ROW = ("A", "Ark", "Ships", None, 2.5)
UNKNOWN_PRODUCT_ROW = ("C", "Unknown product", None, None, None)


def test_enrichment_preserves_original_fields_and_payload(spark, tiny_shop, folder):
    event = make_browsing_event(
        "A",
        event_id="e",
        event_type="x",
        event_time="soon",
        customer_number=2,
        city="Oslo",
        extra=[1],
    )
    for name in ("products", "item_emb", "user_emb"):
        tiny_shop[name].write.parquet(f"{folder}/{name}.parquet")
    messages(spark, [event, "junk"]).write.parquet(f"{folder}/user_activity.parquet")
    started_at = datetime.now()
    ((*record, processed_at),) = collect_sorted_rows(enrich_events(spark, folder, k=1))
    similar_product = ("B", "Bus", "Cars", None, 4.0, 1 / 1.292893219, 0.292893219)
    original_fields = [
        0,
        0,
        make_timestamp(0),
        "e",
        "x",
        "soon",
        2,
        "Oslo",
        None,
        None,
        json.dumps(event),
    ]
    assert record == [
        *original_fields,
        [ARK_PRODUCT_ROW],
        2,
        [(*UNKNOWN_PRODUCT_ROW, 1.0, 0.0)],
        (ARK_PRODUCT_ROW, [similar_product]),
    ]
    assert started_at <= processed_at <= datetime.now()


def test_drift_counts_values_missing_on_either_side(spark, tiny_shop):
    events_df = decode_browse_events(
        messages(
            spark,
            [
                make_browsing_event("A", "A", "A", country="X "),
                make_browsing_event("?"),
            ],
        )
    )
    training_rows = [("X", "Ships"), ("Y", "Ships"), ("Y", "Cars"), ("Y", "Cars")]
    training_df = spark.createDataFrame(training_rows, ["country", "product_line"])
    drift_df = model_health.compute_input_drift(
        events_df, training_df, tiny_shop["products"]
    )
    assert collect_sorted_rows(drift_df.drop("arrival_date")) == [
        ("country", 2, 0.75),
        ("product_line", 4, 0.5),
    ]
    assert (
        collect_sorted_rows(
            model_health.compute_input_drift(
                events_df, training_df.limit(0), tiny_shop["products"]
            ),
            "drift",
        )
        == [(None,)] * 2
    )


def test_embedding_stability_is_computed_only_for_valid_vector_pairs(spark, tiny_shop):
    new_embeddings_df = table(
        spark,
        "item_emb",
        *make_vector_rows({"A": [0, 1], "B": [2, 2], "Z": [1, 0], "N": [-1, 0]}),
    )
    assert collect_sorted_rows(
        model_health.compare_embedding_versions(
            tiny_shop["item_emb"], new_embeddings_df, k=1
        )
    ) == [
        ("A", "both", 1.0, 1),
        ("B", "both", 0.0, 1),
        ("C", "old_only", None, None),
        ("N", "new_only", None, None),
        ("Z", "both", None, None),
    ]
