import hashlib
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from shoplens.functions import hashing, text, timestamps, vectors
from shoplens.operators.ranking import top_k_per_group, with_row_number
from tests.support import collect_sorted_rows, settings


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def assert_cases(spark, column_fn, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_rating_strings_are_truncated_toward_zero(spark):
    valid_cases = {
        "4": 4,
        "4.9": 4,
        " 3 ": 3,
        "-1.5": -1,
        "+2": 2,
        "-0.5": 0,
        "2147483647.9": 2**31 - 1,
    }
    invalid_inputs = [
        "",
        "four",
        "4/5",
        "1e1",
        ".5",
        "4.",
        "4\n",
        "\t4",
        "2147483648",
        "٤",
        None,
    ]
    assert_cases(spark, text.whole_part, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_time_accepts_only_valid_timestamps(spark):
    valid_cases = {
        "2026-03-02": datetime(2026, 3, 2),
        "2026-03-02 10:00:00": datetime(2026, 3, 2, 10),
        "2026-03-02T10:00:00.25Z": datetime(2026, 3, 2, 10, 0, 0, 250000),
        "2026-01-01T01:30:00+05:30": datetime(2025, 12, 31, 20),
        "2024-02-29T23:00:00-01:00": datetime(2024, 3, 1),
    }
    invalid_inputs = [
        "2026",
        "10:00:00",
        "",
        "2026-02-30",
        "2026-03-02T24:00:00",
        "2026-03-02T10:00",
        " 2026-03-02",
    ]
    invalid_inputs += [
        "2026-03-02Z",
        "2026-03-02T10:00:00.1234567",
        "2026-03-02\n",
        "0000-01-01",
        "2026-3-2",
    ]
    assert_cases(
        spark, timestamps.parse_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_window_start_floors_pre_epoch_timestamps(spark):
    cases = {datetime(1969, 12, 31, 23, 59, 30): datetime(1969, 12, 31, 23, 50)}
    assert_cases(spark, lambda ts: timestamps.window_start(ts, 10), cases, "timestamp")


def test_plain_decimal_returns_shortest_string_without_exponent(spark):
    rng = random.Random(1)
    values = [
        21000.0,
        1234.5,
        1e7,
        -1.25e7,
        12345678.9,
        99999999.99,
        1e-4,
        -2.5e-7,
        0.001,
        2e23,
        1e300,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 12), 2) or 1.0
        for _ in range(500)
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, text.plain_decimal, values, "double") == expected


def test_scores_have_three_decimals(spark):
    assert_cases(
        spark,
        text.three_decimals,
        {1.0: "1.000", 0.86478: "0.865", 0.5625: "0.562", None: None},
        "double",
    )


@pytest.mark.parametrize("modulus", [1, 98, 2**31 + 11, 10**15 + 37])
def test_sha256_modulo_uses_all_256_bits(spark, modulus):
    keys = ["", "||", "Nantes|France|21000.0", "Ñandú|Perú |"]
    cases = {
        key: int(hashlib.sha256(key.encode()).hexdigest(), 16) % modulus for key in keys
    }
    assert_cases(spark, lambda key: hashing.sha256_modulo(key, modulus), cases)


def test_vector_serialization_round_trips_exactly(spark):
    floats = (
        np.random.default_rng(2)
        .integers(0, 2**32, 20_000, dtype=np.uint32)
        .view(np.float32)
    )
    vector = floats[np.isfinite(floats)].tolist()
    round_trip = evaluate(
        spark,
        lambda v: vectors.parse_vector(vectors.format_vector(v)),
        [vector],
        "array<float>",
    )
    assert round_trip == [vector]


def test_parse_vector_accepts_only_well_formed_numeric_arrays(spark):
    valid_cases = {"[]": [], "[1]": [1.0], "[ -1.5 ,2e1,+.5 ]": [-1.5, 20.0, 0.5]}
    invalid_inputs = [
        "",
        "[1",
        "1]",
        "[1,]",
        "[,1]",
        "[1 2]",
        "[nan]",
        "[null]",
        "[1f]",
        "[0x1p3]",
        " [1]",
        "[[1]]",
        None,
    ]
    assert_cases(
        spark, vectors.parse_vector, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_row_numbers_are_consecutive_across_partitions_and_restart_per_group(spark):
    df = spark.range(0, 3000, 1, 7).select((2999 - col("id")).alias("n"))
    df = df.withColumn("group", when(col("n") % 10 == 0, "small").otherwise("hot"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        global_df = with_row_number(df, ["n"])
        grouped_df = with_row_number(df, ["n"], within=["group"])
    assert global_df.rdd.getNumPartitions() == 8
    assert collect_sorted_rows(global_df, "n", "position") == [
        (n, n + 1) for n in range(3000)
    ]
    assert collect_sorted_rows(grouped_df, "n", "position") == [
        (n, n - n // 10 if n % 10 else n // 10 + 1) for n in range(3000)
    ]


def test_ranking_handles_empty_input(spark):
    empty_df = spark.range(0).withColumn("group", lit(1))
    assert with_row_number(empty_df, ["id"], within=["group"]).count() == 0
    assert top_k_per_group(empty_df, ["group"], ["id"], 3).count() == 0
