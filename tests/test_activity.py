"""Edge case tests for window metrics, customer behaviour and topic health."""

import math
from datetime import datetime

from shoplens.operators import behaviour, metrics, topic_health
from shoplens.operators.events import (
    ACTIONS,
    CART_ADD,
    PURCHASE,
    VIEW,
    decode_events,
    decode_product_actions,
)
from shoplens.plans import activity, activity_sql
from tests.support import (
    make_action_event,
    make_timestamp,
    messages,
    collect_sorted_rows,
    run_sql,
)


def events(spark, payloads):
    return decode_events(messages(spark, payloads))


def test_top_products_break_ties_by_first_view_including_at_cutoff(spark):
    views = [make_action_event(VIEW, code) for code in "FEDCBAZZ"]
    other_events = [
        make_action_event(VIEW, ""),
        make_action_event(PURCHASE, "A"),
        make_action_event("Purchase", "A"),
        {},
        (make_action_event(CART_ADD, "A"), make_timestamp(1)),
    ]
    assert collect_sorted_rows(
        metrics.summarize_windows(
            metrics.count_events_by_window(events(spark, views + other_events))
        )
    ) == [
        (
            make_timestamp(0),
            make_timestamp(1),
            12,
            9,
            0,
            1,
            "Z",
            "Z(2); F(1); E(1); D(1); C(1)",
        ),
        (make_timestamp(1), make_timestamp(2), 1, 0, 1, 0, "", ""),
    ]


def test_last_window_of_day_ends_at_midnight(spark):
    end_of_day = datetime(2026, 3, 2, 23, 59, 59, 999999)
    report_df = metrics.build_window_report(
        metrics.count_events_by_window(
            events(
                spark, [({}, end_of_day), (make_action_event(VIEW, "A"), end_of_day)]
            ),
            "arrived_at",
        )
    )
    assert collect_sorted_rows(report_df.drop("window_start")) == [
        ("23:59-00:00", 2, "product", 1, "A", 1),
        ("23:59-00:00", 2, "type", 1, "unknown", 1),
        ("23:59-00:00", 2, "type", 2, VIEW, 1),
    ]


def test_empty_windows_are_filled_across_days_only_within_time_range(spark):
    totals_df = metrics.compute_window_totals(
        metrics.count_events_by_type(
            events(
                spark,
                [
                    ({}, make_timestamp(-1)),
                    ({}, make_timestamp(2)),
                    ({}, make_timestamp(5000)),
                ],
            )
        )
    )
    time_range_df = spark.createDataFrame(
        [(make_timestamp(0, 30), make_timestamp(3000, 10))], ["first", "last"]
    )
    filled_df = metrics.fill_empty_windows(totals_df, time_range_df)
    assert collect_sorted_rows(filled_df, "window_start", "total_events") == [
        (make_timestamp(minute), int(minute == 2)) for minute in range(3001)
    ]


def test_conversion_rates_are_null_without_views(spark):
    totals_df = metrics.compute_window_totals(
        metrics.count_events_by_type(events(spark, [make_action_event(PURCHASE, "A")]))
    )
    assert collect_sorted_rows(
        metrics.compute_conversion_rates(totals_df), "purchase", "purchase_rate"
    ) == [(1, None)]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark):
    times = [
        make_timestamp(0),
        make_timestamp(30),
        make_timestamp(60),
        make_timestamp(90, 0.000001),
        make_timestamp(91),
        make_timestamp(600),
    ]
    payloads = [
        make_action_event(VIEW, "A", event_time=time) for time in reversed(times)
    ] + [make_action_event(VIEW, "A", customer=None)]
    assert collect_sorted_rows(
        behaviour.sessionize_events(events(spark, payloads)),
        "session_start",
        "session_end",
        "view_count",
    ) == [
        (times[0], times[2], 3),
        (times[3], times[4], 2),
        (times[5], times[5], 1),
    ]


def test_funnel_requires_steps_in_order(spark):
    journeys = {
        1: [(VIEW, 0), (CART_ADD, 0), (PURCHASE, 0), (PURCHASE, 1)],
        2: [(CART_ADD, 0), (VIEW, 1), (PURCHASE, 2)],
        3: [(CART_ADD, 0), (VIEW, 1), (PURCHASE, 2), (CART_ADD, 3)],
        4: [(CART_ADD, 0), (PURCHASE, 1)],
        None: [(VIEW, 0), (CART_ADD, 1)],
    }
    payloads = [
        make_action_event(
            event_type, "A", customer_id, event_time=make_timestamp(minute)
        )
        for customer_id, steps in journeys.items()
        for event_type, minute in steps
    ]
    assert collect_sorted_rows(
        behaviour.compute_conversion_funnel(
            decode_product_actions(messages(spark, payloads), *ACTIONS)
        )
    ) == [("A", 3, 2, 1, 1)]


def test_outages_count_only_late_events_with_event_time_strictly_inside_gap(spark):
    payloads = [
        ({"event_time": make_timestamp(8)}, make_timestamp(3)),
        ({"event_time": make_timestamp(3)}, make_timestamp(13)),
        ({"event_time": make_timestamp(12)}, make_timestamp(13)),
        (None, make_timestamp(22, 59)),
        ({"event_time": make_timestamp(4)}, make_timestamp(3000)),
        ({"event_time": make_timestamp(2000)}, make_timestamp(3000)),
        ({"event_time": make_timestamp(13)}, make_timestamp(3001)),
    ]
    assert collect_sorted_rows(
        topic_health.detect_outages(messages(spark, payloads))
    ) == [
        (make_timestamp(3), make_timestamp(13), 600.0, 2),
        (make_timestamp(22, 59), make_timestamp(3000), 178621.0, 1),
    ]


def test_schema_drift_checks_top_level_fields(spark):
    payloads = [
        '{"city": 1, "city": null, "customer_id": "5", "extra": {"country": 5}, "": false}',
        "[1]",
    ]
    assert collect_sorted_rows(
        topic_health.detect_schema_drift(messages(spark, payloads)),
        "field_name",
        "json_type",
        "verdict",
    ) == [
        ("", "boolean", "new_field"),
        ("city", "null", "ok"),
        ("customer_id", "string", "wrong_type"),
        ("extra", "object", "new_field"),
    ]


def test_approx_active_customers_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    _, exact_rows = run_sql(activity_sql.EXACT_ACTIVE_CUSTOMERS, data_dir)
    for approx, exact in zip(
        collect_sorted_rows(activity.approx_active_customers(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx[:3] == exact[:3]
        assert approx[3] >= 1 and abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_delay_percentiles_are_within_one_percent_rank_error(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    _, exact_rows = run_sql(activity_sql.SORTED_DELAYS, data_dir)
    approx_rows = collect_sorted_rows(activity.event_delay_percentiles(spark, data_dir))
    for row, (hour, other_minute_count, delays) in zip(
        approx_rows, exact_rows, strict=True
    ):
        count = len(delays)
        assert row[:4] == (hour, count, other_minute_count, delays[-1])
        for value, quantile in zip(row[4:], (0.5, 0.95, 0.99), strict=True):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil((quantile + 0.01) * count) + 1)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]
