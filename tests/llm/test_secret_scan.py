"""All credentials in these tests are synthetic."""

import re

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import lit, struct

from shoplens.llm import queries
from shoplens.llm.secret_examples import generate_synthetic_findings
from shoplens.llm.secret_features import extract_features
from shoplens.llm.secret_forest import SecretForest
from shoplens.llm.secret_scan import MASK, find_candidates, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

HEX = "3f9a1c07be52d8846e0b7a19c4d2f6e83b5a90c1"
SECRETS = {
    'token = "{}"': HEX,
    "and PASSWORD={} then": HEX[:18].upper(),
    "use {} there": "AKIA" + "Q7MZ3KD9XW2LTB5N",
    "clone with {}.": "ghp_" + "aZ3kP9qLm2Xv7RtB1nWc5YdH8sFj4GuE6oKi",
    "postgres://app:{}@db.example.com/shop": "t7Gq2LxP9vRb",
}
NON_SECRETS = [
    f"fixed in commit {HEX} last week",
    "request 0b9e4c1a-7d32-4f6e-9a58-c3d1e7f20b64 failed",
    'api_key = "your_token_here"',
    "password=xxxxxxxxxxxx",
    "secret: ${DATABASE_PASSWORD}",
    "see user_session_cache_manager_v2 for more",
]


@pytest.fixture(scope="module")
def model_path(tmp_path_factory) -> str:
    return f"{tmp_path_factory.mktemp('forest')}/model"


@pytest.fixture(scope="module")
def forest(spark, model_path) -> SecretForest:
    return SecretForest.fit(generate_synthetic_findings(spark), model_path)


def test_probability_expression_matches_mllib_and_is_accurate_on_holdout_set(
    spark, forest, model_path
):
    finding = struct("value", "before", "after", "path")
    holdout_df = spark.createDataFrame(
        generate_synthetic_findings(spark, 1000, seed=1).collect()
    )
    scoring_columns = {
        "ours": forest.probability(finding),
        "features": array_to_vector(extract_features(finding)),
    }
    scored_df = RandomForestClassificationModel.load(model_path).transform(
        holdout_df.withColumns(scoring_columns)
    )
    rows = scored_df.select(
        "is_secret", "ours", vector_to_array("probability")[1]
    ).collect()
    assert [expr_prob for _, expr_prob, _ in rows] == pytest.approx(
        [mllib_prob for _, _, mllib_prob in rows]
    )
    assert sum(
        (expr_prob >= 0.5) == is_secret for is_secret, expr_prob, _ in rows
    ) >= 0.98 * len(rows)
    assert SecretForest.load(spark, model_path) == forest


def test_redacts_secrets_and_preserves_non_secrets(spark, forest):
    texts = [
        template.format(value) for template, value in SECRETS.items()
    ] + NON_SECRETS
    expected = [(template.format(MASK), 1, 1) for template in SECRETS] + [
        (line, 1, 0) for line in NON_SECRETS
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            redact_secrets(make_documents_df(spark, texts), forest)
        )
    ] == expected


def test_path_and_context_distinguish_examples_from_leaked_secrets(spark, forest):
    rows = [
        (1, f'token = "{HEX}"', ".env"),
        (2, f'token = "{HEX}" # example', "tests/test_api.py"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, file string")
    assert collect_sorted_rows(
        redact_secrets(docs_df, forest, path="file"), "doc_id", "n_secrets"
    ) == [(1, 1), (2, 0)]


def test_candidates_have_correct_offsets_in_long_text(spark):
    text = " 🚂 ".join(
        [
            make_random_text(50_000),
            *[template.format(value) for template, value in SECRETS.items()],
        ]
    )
    candidates = collect_sorted_rows(
        find_candidates(make_documents_df(spark, [text, text], [7, 7])),
        "start",
        "value",
    )
    assert candidates == sorted(
        [(text.index(value), value) for value in SECRETS.values()] * 2
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark, forest):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000,
        "key = ",
        "password=" + HEX,
        "password=" + HEX,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "doc", "findings", "gaps", "n_secrets"
    ).withColumn("file", lit(None))
    result_df = redact_secrets(docs_df, forest, path="file")
    assert result_df.columns == [*docs_df.columns, "n_candidates"]
    assert [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")] == [
        *texts[:-2],
        *["password=" + MASK] * 2,
    ]
    assert set(collect_sorted_rows(result_df, "doc", "findings", "gaps")) == {
        ("theirs",) * 3
    }
    assert (
        redact_secrets(make_documents_df(spark, []), forest).count()
        == find_candidates(make_documents_df(spark, [])).count()
        == 0
    )


def test_fit_rejects_single_class_training_data(spark):
    findings_df = find_candidates(make_documents_df(spark, NON_SECRETS)).withColumn(
        "is_secret", lit(False)
    )
    with pytest.raises(ValueError, match="both"):
        SecretForest.fit(findings_df)


def test_query_redacts_only_credentials(spark, data_dir):
    credential_pattern = re.compile(r'AKIA\w{16}|(?i:password=\w{18}|token = "\w{40})')
    original_rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    redacted_rows = collect_sorted_rows(
        queries.redacted_documents(spark, data_dir), "doc_id", "text", "n_secrets"
    )
    for (_, original), (_, redacted, secret_count) in zip(
        original_rows, redacted_rows, strict=True
    ):
        assert secret_count == len(credential_pattern.findall(original))
        assert (
            not credential_pattern.search(redacted)
            if secret_count
            else redacted == original
        )
