"""Test joins and key audits of the shop's tables with orphaned and duplicate rows."""

from decimal import Decimal

from shoplens.operators.catalog import with_profile, with_region
from shoplens.operators.quality import SHOP_CONSTRAINTS, audit_keys
from shoplens.operators.training import training_set
from tests.support import collect_sorted_rows, table


def make_rating(customer_number, product_code, rating="3") -> dict:
    return {
        "customer_number": customer_number,
        "product_code": product_code,
        "product_rating": rating,
    }


def test_training_set_drops_only_ratings_of_unknown_customers_or_products(
    spark, tiny_shop
):
    ratings = table(
        spark,
        "ratings",
        make_rating(1, "A", "4.5"),
        make_rating(1, "B", "four"),
        make_rating(1, "a"),
        make_rating(2, "A"),
    )
    training_df = training_set(ratings, tiny_shop["products"], tiny_shop["customers"])
    assert collect_sorted_rows(
        training_df, "product_code", "country", "msrp", "product_rating"
    ) == [
        ("A", "Norway ", 2.5, 4),
        ("B", "Norway ", 4.0, None),
    ]


def test_profile_requires_credit_limit_but_region_does_not(spark):
    customers = table(
        spark,
        "customers",
        {"customer_number": 1, "country": " X ", "credit_limit": Decimal(0)},
        {"customer_number": 2, "country": "Y"},
    )
    events = spark.createDataFrame([(1,), (2,), (3,), (None,)], "customer bigint")
    assert collect_sorted_rows(
        with_region(with_profile(events, customers), customers),
        "customer",
        "country",
        "region",
    ) == [
        (None, None, "unknown"),
        (1, " X ", "X"),
        (2, None, "Y"),
        (3, None, "unknown"),
    ]


def test_audit_distinguishes_null_keys_duplicates_and_orphans(spark, tiny_shop):
    tables = {name: table(spark, name) for name in SHOP_CONSTRAINTS}
    ratings = (
        [make_rating(1, "A")] * 3
        + [make_rating(None, "A")] * 2
        + [make_rating(9, "")] * 2
    )
    tables |= {"customers": tiny_shop["customers"], "products": tiny_shop["products"]}
    tables["ratings"] = table(spark, "ratings", *ratings)
    counts_by_table = {
        name: counts for name, *counts in collect_sorted_rows(audit_keys(tables))
    }
    assert counts_by_table["ratings"] == [7, 2, 3, 2, 2, 0]
    assert counts_by_table["reviews"] == [0] * 6
