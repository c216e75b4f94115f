import re

import pytest

import corpus_pipeline
from shoplens.llm import queries
from shoplens.llm.secret_scan import MASK
from tests.llm.support import make_random_text, with_conflicting_columns
from tests.llm.test_packing import validate_sequence_lengths, compute_expected_chunks
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The password is a dummy test value.
LEAK, MASKED = (
    f"{make_random_text(40, 3)} password={value} end"
    for value in ("3f9a1c07be52d8846e", MASK)
)
TEXTS = [
    None,
    "",
    make_random_text(200).upper(),
    make_random_text(200),
    make_random_text(200),
    make_random_text(195),
    LEAK,
    make_random_text(9000, 4),
]


@pytest.fixture
def docs(spark):
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in enumerate(TEXTS)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "original", "n_secrets", "length", "doc"
    )


def test_each_stage_processes_previous_stage_output(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    expected = compute_expected_chunks(
        [(3, TEXTS[3]), (6, MASKED), (7, TEXTS[7])], 4096
    )
    assert (
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert sum(validate_sequence_lengths(packed_df, 4096)) == sum(
        chunk[3] for chunk in expected
    )


def test_masking_preserves_rows_and_schema(spark, docs, folder):
    masked_df = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked_df.dtypes == docs.dtypes
    assert collect_sorted_rows(masked_df.where("doc_id != 6")) == collect_sorted_rows(
        docs.where("doc_id != 6")
    )
    assert collect_sorted_rows(
        masked_df.where("doc_id = 6"), "text", "n_chars", "n_secrets"
    ) == [(MASKED, len(MASKED), "theirs")]


def test_empty_corpus_returns_no_rows(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.pseudonymised_documents]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, small_data_dir, capsys, query
):
    query(spark, small_data_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
