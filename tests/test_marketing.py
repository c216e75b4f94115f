from datetime import date
from decimal import Decimal

from shoplens.operators import marketing
from shoplens.operators.events import decode_events
from tests.support import (
    make_action_event,
    make_timestamp,
    messages,
    collect_sorted_rows,
    table,
)

ORDER_LINES_SCHEMA = "customer_number long, order_date date, product_code string, quantity_ordered int, price_each decimal(10,2)"
MINUTES_PER_DAY = 24 * 60


def test_cohort_retention_includes_inactive_months_and_returning_customers(spark):
    sales = [(1, date(2025, 11, 30)), (2, date(2025, 11, 1)), (1, date(2026, 1, 1))]
    order_lines_df = spark.createDataFrame(
        [(*sale, "A", 2, Decimal("1.5")) for sale in sales], ORDER_LINES_SCHEMA
    ).coalesce(1)
    customers_df = table(spark, "customers")
    retention_df = marketing.compute_cohort_retention(order_lines_df, customers_df)
    expected_months = [(0, 2, 2, 1.0, 6), (1, 2, 0, 0.0, 0), (2, 2, 1, 0.5, 3)]
    assert collect_sorted_rows(retention_df) == [
        ("unknown", date(2025, 11, 1), *month) for month in expected_months
    ]
    assert (
        marketing.compute_cohort_retention(
            order_lines_df.filter("customer_number < 0"), customers_df
        ).count()
        == 0
    )


def test_purchase_is_attributed_to_last_touch_within_one_day(spark):
    payloads = [
        make_action_event("purchase", "A", event_time=make_timestamp(seconds=-1)),
        make_action_event(
            "purchase", "A", event_time=make_timestamp(), event_id="twice"
        ),
        make_action_event(
            "purchase",
            "A",
            event_time=make_timestamp(),
            event_id="twice",
            campaign={"code": "redelivered"},
        ),
        make_action_event(
            "product_view", "A", event_time=make_timestamp(), campaign={"code": "first"}
        ),
        make_action_event(
            "product_view",
            "A",
            event_time=make_timestamp(),
            campaign={"code": "second"},
        ),
        make_action_event(
            "product_view", "A", event_time=make_timestamp(5), campaign={"code": 7}
        ),
        make_action_event(
            "purchase",
            "gone",
            event_time=make_timestamp(MINUTES_PER_DAY),
            campaign="no object",
        ),
        make_action_event(
            "purchase", "A", event_time=make_timestamp(MINUTES_PER_DAY, 1)
        ),
        make_action_event(
            "purchase",
            "A",
            event_time=make_timestamp(MINUTES_PER_DAY, 2),
            campaign={"code": "own"},
        ),
        make_action_event(
            "purchase",
            "A",
            None,
            event_time=make_timestamp(),
            campaign={"code": "nobody"},
        ),
    ]
    customers_df = table(
        spark, "customers", {"customer_number": 1, "country": "Norway "}
    )
    products_df = table(spark, "products", {"product_code": "A", "msrp": Decimal(4)})
    events_df = decode_events(messages(spark, payloads).coalesce(1))
    assert collect_sorted_rows(
        marketing.attribute_campaigns(events_df, customers_df, products_df)
    ) == [
        ("", "Norway", 0, 0, 2, 1, 8),
        ("", "unknown", 0, 0, 1, 0, 4),
        ("first", "Norway", 1, 1, 0, 0, 0),
        ("own", "Norway", 1, 1, 1, 1, 4),
        ("second", "Norway", 1, 1, 2, 1, 4),
    ]
