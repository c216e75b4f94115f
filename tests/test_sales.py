import json
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shoplens.jobs.orders import InvalidDumpError, ingest_dumps, read_sales
from shoplens.operators import affinity, sales
from shoplens.operators.affinity import choose_bulk_threshold, get_top_co_purchases
from shoplens.plans import sales_sql
from shoplens.plans.sales import event_keyed_publish
from shoplens.workspace import materialize
from tests.support import assert_matches_sql, make_timestamp, collect_sorted_rows, table

MONDAY = date(2025, 12, 29)
TUESDAY = date(2025, 12, 30)


def order(order_number, order_date, status="Shipped"):
    return {
        "order_number": order_number,
        "order_date": order_date,
        "status": status,
        "customer_number": 1,
    }


def make_order_line(order_number, code, quantity=1):
    return {
        "order_number": order_number,
        "product_code": code,
        "quantity_ordered": quantity,
        "price_each": Decimal("0.10"),
    }


def assert_affinity_is_exact(spark, orders, bulk_lines):
    pair_counts = Counter(pair for basket in orders for pair in permutations(basket, 2))
    co_purchases = {}
    for (code, other_code), count in pair_counts.items():
        co_purchases.setdefault(code, []).append((-count, other_code))
    expected = []
    order_counts = Counter(code for basket in orders for code in basket)
    for code in sorted(co_purchases):
        top_ranked = enumerate(sorted(co_purchases[code])[:5], start=1)
        expected += [
            (code, rank, other_code, -n, -n / order_counts[code])
            for rank, (n, other_code) in top_ranked
        ]
    rows = [
        (order_number, code)
        for order_number, basket in enumerate(orders)
        for code in basket
    ]
    order_lines_df = spark.createDataFrame(rows, ["order_number", "product_code"])
    assert (
        collect_sorted_rows(get_top_co_purchases(order_lines_df, bulk_lines=bulk_lines))
        == expected
    )


@pytest.mark.parametrize("bulk_lines", [0, 3, 12, 1000])
def test_affinity_is_exact_for_any_bulk_threshold(spark, bulk_lines):
    rng = random.Random(6)
    codes = [f"P{n}" for n in range(80)]
    orders = [
        rng.sample(codes, size)
        for size in [75, 40, 40, 15, *rng.choices([1, 2, 3, 6], k=40)]
    ] + [["alone"]]
    assert_affinity_is_exact(spark, orders, bulk_lines)


def test_overlapping_bulk_orders_do_not_materialize_product_pairs(spark, monkeypatch):
    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    rng = random.Random(7)
    codes = [f"P{n}" for n in range(600)]
    row_counts = []
    orders = [rng.sample(codes, size) for size in [300] * 20 + [3] * 100]
    monkeypatch.setattr(affinity, "CLASSES_PER_BLOCK", 256)
    monkeypatch.setattr(affinity, "materialize", materialize_spy)
    assert_affinity_is_exact(spark, orders, bulk_lines=128)
    assert max(row_counts) == sum(map(len, orders))


def test_single_bulk_order_is_not_expanded_into_pairs(spark):
    order_lines_df = spark.range(200_000).selectExpr(
        "1 AS order_number", "CAST(id AS string) AS product_code"
    )
    counts_df = get_top_co_purchases(order_lines_df, k=2).groupBy("other_code").count()
    assert collect_sorted_rows(counts_df) == [("0", 199_999), ("1", 199_999), ("10", 2)]


@pytest.mark.parametrize(
    ("sizes", "threshold"),
    [([3, 90], 128), ([3, 400], 128), ([100_000] + [400] * 50, 512)],
)
def test_bulk_threshold_adapts_to_order_size_distribution(spark, sizes, threshold):
    assert (
        choose_bulk_threshold(
            spark.createDataFrame([(size,) for size in sizes], ["count"])
        )
        == threshold
    )


def test_flat_or_missing_hour_ends_growth_streak(spark):
    units = [1, 2, 3, 3, 4, 0, 5, 6, 7, 9, 1]
    rows = [
        ("R", make_timestamp(60 * hour), "A", count)
        for hour, count in enumerate(units)
        if count
    ]
    streaks_df = sales.find_growth_streaks(
        spark.createDataFrame(rows, ["region", "hour_start", "product_code", "units"])
    )
    assert collect_sorted_rows(streaks_df) == [
        ("R", "A", make_timestamp(60), make_timestamp(120), 2, 1, 3),
        ("R", "A", make_timestamp(420), make_timestamp(540), 3, 5, 9),
    ]


def test_dashboard_period_ends_at_latest_order_even_if_cancelled(spark, tiny_shop):
    orders = [
        order(1, date(2025, 12, 28)),
        order(2, MONDAY),
        order(3, TUESDAY, "Cancelled"),
    ]
    details_df = table(
        spark,
        "order_details",
        make_order_line(1, "A"),
        make_order_line(2, "X", 3),
        make_order_line(2, "Y", -1),
        make_order_line(3, "A"),
        make_order_line(4, "A"),
    )
    lookup_dfs = tiny_shop["customers"], tiny_shop["products"]
    dashboard_df = sales.dashboard(
        table(spark, "order_headers", *orders), details_df, *lookup_dfs, days=2
    )
    assert collect_sorted_rows(dashboard_df) == [
        (days, MONDAY, "unknown", "Norway", 2, Decimal("0.20"), 1) for days in (1, 2)
    ]


def write_daily_dump(
    spark, dump_dir, dump_date, orders, order_lines, alter=lambda df: df
):
    table(spark, "order_headers", *orders).write.parquet(
        f"{dump_dir}/order_headers/dump_date={dump_date}"
    )
    alter(table(spark, "order_details", *order_lines)).write.parquet(
        f"{dump_dir}/order_details/dump_date={dump_date}"
    )


def test_reingesting_a_day_overwrites_only_its_partition_even_if_empty(
    spark, tiny_shop, folder
):
    target = f"{folder}/sales"
    write_daily_dump(
        spark,
        f"{folder}/first",
        MONDAY,
        [order(1, MONDAY)],
        [make_order_line(1, "A"), make_order_line(1, "B")],
    )
    write_daily_dump(
        spark,
        f"{folder}/first",
        TUESDAY,
        [order(2, TUESDAY)],
        [make_order_line(2, "A"), make_order_line(9, "A")],
    )
    assert ingest_dumps(tiny_shop, f"{folder}/first", [TUESDAY, MONDAY], target) == {
        MONDAY: 2,
        TUESDAY: 1,
    }
    tuesday_files = set(Path(target, f"order_date={TUESDAY}").iterdir())

    write_daily_dump(
        spark,
        f"{folder}/second",
        MONDAY,
        [order(1, MONDAY, "Cancelled")],
        [make_order_line(1, "A")],
    )
    assert ingest_dumps(tiny_shop, f"{folder}/second", [MONDAY], target) == {MONDAY: 0}
    assert collect_sorted_rows(read_sales(spark, target)) == [
        (2, "A", TUESDAY, 1, "Norway", "Ships", 1, Decimal("0.10"))
    ]
    assert set(Path(target, f"order_date={TUESDAY}").iterdir()) == tuesday_files


@pytest.mark.parametrize(
    "alter",
    [
        lambda df: df.drop("price_each"),
        lambda df: df.withColumn("quantity_ordered", lit("many")),
    ],
    ids=["missing column", "changed type"],
)
def test_schema_mismatch_in_any_dump_aborts_ingestion(spark, tiny_shop, folder, alter):
    write_daily_dump(
        spark, folder, MONDAY, [order(1, MONDAY)], [make_order_line(1, "A")]
    )
    write_daily_dump(
        spark, folder, TUESDAY, [order(2, TUESDAY)], [make_order_line(2, "A")], alter
    )
    for dump_dates in ([MONDAY, TUESDAY], [TUESDAY], [date(2020, 1, 1)]):
        with pytest.raises(InvalidDumpError):
            ingest_dumps(tiny_shop, folder, dump_dates, f"{folder}/sales")
    assert not Path(folder, "sales").exists()


def test_sales_lines_are_published_as_keyed_events(spark, data_dir):
    published_df = event_keyed_publish(spark, data_dir)
    assert_matches_sql(
        published_df.drop("partition_id", "payload"),
        sales_sql.PURCHASE_EVENTS,
        data_dir,
    )
    rows = published_df.collect()
    fields = ["event_id", "customer_id", "event_type", "product_code", "event_time"]
    assert all(
        json.loads(row.payload) == {name: row[name] for name in fields} for row in rows
    )
    assert len({(row.msg_key, row.partition_id) for row in rows}) == len(
        {row.msg_key for row in rows}
    )
