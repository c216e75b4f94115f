"""All PII in these tests is synthetic."""

import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from shoplens.llm import queries
from shoplens.llm.pseudonyms import FeistelCipher, pseudonymise, restore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings

KEY = "made-up key"
PII_TYPE_BY_VALUE = {
    "Ann.Lee42@mail.example.com": "email",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "4111111111111112": "account",
    "DE89 3704 0044 0532 0130 00": "iban",
    "DE89370400440532013000": "iban",
    "DE88370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "FR14 2004 1010 0505 0001 3M02 606": "iban",
    "BE68 5390 0754 7034": "iban",
    "192.0.22.255": "ip_address",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "667-01-0001": "social_security",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
}


def collect_texts(df) -> list[str]:
    return [text for _, text in collect_sorted_rows(df, "doc_id", "text")]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def get_format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    return dict(
        zip(
            PII_TYPE_BY_VALUE,
            collect_texts(
                pseudonymise(make_documents_df(spark, list(PII_TYPE_BY_VALUE)), KEY)
            ),
        )
    )


@pytest.mark.parametrize("radices", [[7], [17, 43], [10, 3, 26]])
def test_feistel_cipher_is_an_invertible_permutation(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    df = spark.createDataFrame(
        [(digits,) for digits in domain], "plain array<long>"
    ).coalesce(1)
    df = df.withColumn("hidden", FeistelCipher(KEY)(col("plain"), lit(radices), "test"))
    rows = collect_sorted_rows(
        df.withColumn(
            "back",
            FeistelCipher(KEY, inverse=True)(col("hidden"), lit(radices), "test"),
        )
    )
    assert (
        sorted(encrypted for _, encrypted, _ in rows)
        == [decrypted for _, _, decrypted in rows]
        == domain
    )


def test_pseudonyms_preserve_format_and_are_valid_for_their_pii_type(spark, pseudonyms):
    assert all(
        pseudonym != original
        and get_format_mask(pseudonym) == get_format_mask(original)
        for original, pseudonym in pseudonyms.items()
    )
    restored_df = restore(make_documents_df(spark, list(pseudonyms.values())), KEY)
    assert [row[1:] for row in collect_sorted_rows(restored_df)] == [
        (value, [pii_type]) for value, pii_type in PII_TYPE_BY_VALUE.items()
    ]
    card_digits = [int(digit) for digit in reversed(pseudonyms["4111111111111111"])]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_iban_pseudonyms_preserve_country_code_and_mod97_checksum(pseudonyms):
    def compute_mod97(iban: str) -> int:
        return (
            int(
                "".join(
                    str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "
                )
            )
            % 97
        )

    ibans = [
        value for value, pii_type in PII_TYPE_BY_VALUE.items() if pii_type == "iban"
    ]
    assert [compute_mod97(value) for value in ibans] == [1, 1, 0, 1, 1, 1]
    assert all(
        compute_mod97(pseudonyms[value]) == compute_mod97(value) for value in ibans
    )
    assert all(pseudonyms[value][:2] == value[:2] for value in ibans)
    assert (
        pseudonyms["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == pseudonyms["DE89370400440532013000"]
    )


def test_pii_in_long_text_is_replaced_with_key_dependent_pseudonyms(spark, pseudonyms):
    def embed_in_long_text(values) -> str:
        return f"{make_random_text(50_000)} " + ", 🚂 ".join(values) + "!!"

    docs_df = make_documents_df(spark, [embed_in_long_text(PII_TYPE_BY_VALUE)])
    assert collect_texts(pseudonymise(docs_df, KEY)) == [
        embed_in_long_text(pseudonyms.values())
    ]
    assert collect_texts(pseudonymise(docs_df, "another made-up key")) != [
        embed_in_long_text(pseudonyms.values())
    ]


def test_invalid_values_are_unchanged(spark):
    invalid_values = [
        "2023-02-29",
        "31.04.2020",
        "300.1.2.3",
        "1.2.3.4.5",
        "666-12-3456",
        "a4111111111111111b",
        "v 4.0",
    ]
    texts = [*EDGE_CASE_TEXTS, *invalid_values, "7" * 200_000, "a" * 200_000]
    result_df = pseudonymise(make_documents_df(spark, texts), KEY)
    assert collect_sorted_rows(result_df) == [
        (doc_id, text, []) for doc_id, text in enumerate(texts)
    ]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, pseudonyms):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["202-555-0143"] * 2, [None, None]),
        "doc",
        "result",
        "pii_kinds",
    )
    result_df = pseudonymise(docs_df, KEY)
    assert result_df.columns == docs_df.columns
    assert (
        collect_sorted_rows(result_df)
        == [(None, pseudonyms["202-555-0143"], "theirs", "theirs", ["phone"], "theirs")]
        * 2
    )
    assert pseudonymise(make_documents_df(spark, []), KEY).count() == 0


def test_query_replaces_all_pii_and_is_reversible(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: KEY}):
        result_df = queries.pseudonymised_documents(spark, data_dir)
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    for original, pseudonymised in zip(
        collect_texts(docs_df), collect_texts(result_df), strict=True
    ):
        matches = pii_pattern.findall(original)
        assert (
            not any(value in pseudonymised for value in matches)
            if matches
            else pseudonymised == original
        )
    assert collect_texts(restore(result_df, KEY)) == collect_texts(docs_df)
