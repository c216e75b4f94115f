"""Test loading embedding exports. The malformed input lines are synthetic test data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, inline
from shoplens.jobs.embeddings import load_stores, quarantine, upsert_store
from shoplens.operators.embeddings import ITEM, USER, validate_export_lines
from shoplens.operators.search import ExactSearch
from shoplens.plans import vectors, vectors_sql
from tests.support import assert_matches_sql, fail, collect_sorted_rows, table

LINES_SCHEMA = "line_no bigint, id string, embedding string"


def test_validation_reports_first_error_per_invalid_line(spark):
    cases = [
        (" 007 ", "[0, 0]", 7, None),
        ("-3", "[1e-2,2]", -3, None),
        ("7.0", "[1,2]", None, "bad_id"),
        (str(2**63), "[1,2]", None, "bad_id"),
        (None, "junk", None, "bad_id"),
        ("1", None, None, "bad_vector"),
        ("1", "[1e39]", None, "bad_vector"),
        ("1", "[]", None, "bad_dimension"),
        ("1", "[1,2,3]", None, "bad_dimension"),
    ]
    lines = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)], LINES_SCHEMA
    )
    validated_df = validate_export_lines(lines, USER, dimension=2)
    assert collect_sorted_rows(validated_df, "line_no", "id", "problem") == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]


def test_saved_index_lookup_recall_is_at_least_90_percent(spark, data_dir):
    merged_df = (
        vectors.embedding_upsert(spark, data_dir)
        .filter(col("kind") == ITEM)
        .select("id", "embedding")
    )
    result_df = vectors.saved_index_lookup(spark, data_dir)
    exact = collect_sorted_rows(
        ExactSearch(merged_df).similar(result_df.select("query_id")).drop("rank")
    )
    approximate = collect_sorted_rows(result_df.select("query_id", inline("items")))
    assert (
        len(approximate) == len(exact)
        and len(set(approximate) & set(exact)) >= 0.9 * len(exact) > 0
    )


def test_both_stores_round_trip_through_text_export(spark, data_dir):
    exported_df = vectors.embedding_text_export(spark, data_dir)
    assert_matches_sql(
        exported_df.drop("embedding_text"),
        f"WITH {vectors_sql.EXPORTS_CTE} SELECT * FROM stored",
        data_dir,
    )
    assert all(
        text.count(", ") == 31
        for (text,) in collect_sorted_rows(exported_df, "embedding_text")
    )
