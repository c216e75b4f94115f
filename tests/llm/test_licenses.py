import random
import re

import pytest

from shoplens.llm import queries
from shoplens.llm.license_templates import NOTICES, Template
from shoplens.llm.licenses import find_license_spans
from shoplens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def compute_expected_base_row(doc_id: int, text: str | None) -> tuple:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (n, label)
        for label, phrase in LICENSE_PHRASES.items()
        for n in range(len(words))
        if words[n : n + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_and_end_positions_match_brute_force(seed):
    rng = random.Random(seed)
    templates = [
        "".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(4)
    ] * 2
    text = "".join(rng.choices("aabbccd", k=80))
    automaton = SuffixAutomaton(templates)
    matches_by_end = {
        end: (length, state)
        for end, length, state in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        length, state = matches_by_end.get(end, (0, 0))
        expected_lengths = [
            max(
                size
                for size in range(end + 1)
                if text[end - size : end] in template_text
            )
            for template_text in templates
        ]
        assert length == max(expected_lengths)
        for template_idx, (template, size) in enumerate(
            zip(templates, expected_lengths)
        ):
            max_length, end_positions = automaton.places[state].get(
                template_idx, (0, [])
            )
            assert min(max_length, length) == size
            suffix = text[end - size : end]
            assert end_positions == [
                stop
                for stop in range(len(template) + 1)
                if suffix and template[:stop].endswith(suffix)
            ]


def test_matches_chain_across_small_edits_but_not_large_gaps(spark):
    words = [f"w{n}" for n in range(40)]
    edited_words = ["lead", *words[:10], "holder", "name", *words[11:30], *words[32:]]
    words_with_gap = [*words[:20], *["far"] * 30, *words[20:]]
    docs = make_documents_df(
        spark,
        [
            "\n// ".join(edited_words),
            " ".join(words_with_gap),
            " ".join(words * 2),
            " ".join(words[:3]),
        ],
    )
    spans = find_license_spans(docs, [Template("own", " ".join(words))])
    assert collect_sorted_rows(
        spans, "doc_id", "start", "stop", "template_start", "template_stop", "coverage"
    ) == [
        (0, 1, 40, 0, 40, 37 / 40),
        (1, 0, 20, 0, 20, 0.5),
        (1, 50, 70, 20, 40, 0.5),
        (2, 0, 40, 0, 40, 1.0),
        (2, 40, 80, 0, 40, 1.0),
        (3, None, None, None, None, None),
    ]


def test_handles_duplicates_null_ids_column_conflicts_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["MIT license"] * 3, [None, 1, 1]),
        "label",
        "scan",
        "start",
    )
    assert collect_sorted_rows(find_license_spans(docs), "doc_id", "label") == [
        (None, "mit"),
        (1, "mit"),
        (1, "mit"),
    ]
    assert find_license_spans(make_documents_df(spark, [])).count() == 0


def test_license_report_counts_base_phrases_and_adds_notice_labels(
    spark, folder, small_data_dir
):
    rng = random.Random(5)
    mit_notice = next(text for label, text in NOTICES if label == "mit")
    fragments = [
        "MIT",
        "license",
        "Apache",
        "general",
        "public",
        "lesser",
        "the",
        "licenseé",
        "_",
        " ",
        "GNU",
    ]
    texts = [
        mit_notice.replace("any person", "Example Ltd"),
        "CC BY-NC 4.0; GNU Lesser General Public License",
        mit_notice[:90],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[text for _, text in NOTICES],
        f"{make_random_text(100_000)} mit-license",
        "mit license " * 5000,
    ]
    texts += [" ".join(rng.choices(fragments, k=150)) for _ in range(60)]
    texts += [
        text
        for (text,) in collect_sorted_rows(
            queries.read_table(spark, small_data_dir, "documents"), "text"
        )
    ]
    make_documents_df(spark, texts).write.parquet(f"{folder}/documents.parquet")
    report = collect_sorted_rows(
        queries.license_report(spark, folder), *BASE_COLUMNS, "labels", "score"
    )
    assert [row[:6] for row in report] == [
        compute_expected_base_row(doc_id, text) for doc_id, text in enumerate(texts)
    ]
    assert [row[6] for row in report[:3]] == ["mit", "cc-by-nc,gpl,lgpl", ""]
    assert 0 < report[2][7] < 0.6 < report[0][7] < report[1][7] == 1
    assert all(
        set(row[5].split(",")) <= {"", *row[6].split(",")} and 0 <= row[7] <= 1
        for row in report
    )
