import random
import re
from collections import Counter

from pyspark.sql.functions import raise_error, when

from shoplens.llm import queries
from shoplens.llm.quality import RULES, Cascade, QualityProfile, QualityRule
from shoplens.llm.text_measures import METRICS, make_keyword_counter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts, keyed by the rule that rejects each one.
LOW_QUALITY_TEXTS = {
    "too_short": make_random_text(9),
    "repeated_phrases": f"{make_random_text(20)} {make_random_text(20)}",
    "symbol_heavy": make_random_text(40).replace(" ", " | "),
    "repeated_lines": "\n".join(
        f"{make_random_text(9, seed)}\nmenu" for seed in range(9)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in make_random_text(20).split()),
    "odd_word_length": " ".join(word * 8 for word in make_random_text(20).split()),
    "shouting": make_random_text(40).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "abusive": f"{make_random_text(40)} Stupid, pathetic clown!",
}


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", " "], k=rng.randrange(80)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a " * 50_000,
        make_random_text(100_000) + " " + make_random_text(7),
        "x" * 500_000,
    ]
    result_df = Cascade().judge(make_documents_df(spark, texts), METRIC_COLUMNS)
    assert collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    docs_df = make_documents_df(
        spark, [*LOW_QUALITY_TEXTS.values(), make_random_text(10), None]
    )
    rejected_by = [
        name
        for _, name in collect_sorted_rows(
            Cascade().judge(docs_df), "doc_id", "rejected_by"
        )
    ]
    assert rejected_by == [*LOW_QUALITY_TEXTS, None, "too_short"]
    assert collect_sorted_rows(Cascade(RULES[::-1]).keep(docs_df), "text") == [
        (make_random_text(10),)
    ]


def test_keyword_counter_matches_whole_words_only(spark):
    texts = [
        "Öde, ÖDE; öde",
        "blöde ödem öde2",
        "c++ and cxx",
        "so bad",
        *EDGE_CASE_TEXTS,
    ]
    metrics = {
        "listed": make_keyword_counter(["öde", "c++", "so bad", ""]),
        "unlisted": make_keyword_counter([]),
    }
    result_df = Cascade([], metrics).judge(
        make_documents_df(spark, texts), list(metrics)
    )
    expected_counts = [3, 0, 1, 1] + [0] * len(EDGE_CASE_TEXTS)
    assert collect_sorted_rows(result_df, "doc_id", *metrics) == [
        (doc_id, count, 0) for doc_id, count in enumerate(expected_counts)
    ]


def test_keeps_texts_below_abusive_word_threshold(spark):
    texts = [
        f"{make_random_text(20)} the clown took out the trash",
        f"{make_random_text(1000)} stupid, dumb and worthless",
    ]
    assert Cascade().keep(make_documents_df(spark, texts)).count() == len(texts)


def test_cascade_short_circuits_for_rejected_documents(spark):
    def raise_on_short_text(text):
        return when(text == "short", raise_error("measured in vain")).otherwise(0)

    cascade = Cascade(
        [RULES[0], QualityRule("trapped", "trap > 0")],
        {**METRICS, "trap": raise_on_short_text},
    )
    assert collect_sorted_rows(
        cascade.keep(make_documents_df(spark, ["short", make_random_text(30)])),
        "doc_id",
    ) == [(1,)]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    rules = [
        QualityRule("slow", "n_repeat_words > 0"),
        QualityRule("twin", "n_lines > 0"),
        QualityRule("cheap", "n_symbols > 0"),
    ]
    rules.append(QualityRule("paid", "n_symbols > 9"))
    outcomes = {
        frozenset({"cheap", "twin"}): 50,
        frozenset({"slow"}): 100,
        frozenset({"paid"}): 1,
        frozenset(): 500,
    }
    profile = QualityProfile(
        {"n_repeat_words": 1000, "n_lines": 20, "n_symbols": 10}, outcomes
    )
    assert [rule.name for rule in Cascade(rules).ordered(profile).rules] == [
        "cheap",
        "paid",
        "slow",
        "twin",
    ]
    assert (
        Cascade(rules).ordered(profile, free=["n_repeat_words"]).rules[0].name == "slow"
    )


def test_profile_estimates_cost_and_selectivity_from_sample(spark):
    docs_df = make_documents_df(
        spark,
        [
            (
                make_random_text(2000, seed).upper()
                if seed % 2
                else make_random_text(2000, seed)
            )
            for seed in range(60)
        ],
    )
    profile = Cascade().profile(docs_df, sample_size=40)
    assert sum(profile.outcomes.values()) == 40
    assert profile.costs["n_repeat_words"] > profile.costs["n_lines"] > 0
    assert Cascade().ordered(profile).rules[0].name == "shouting"


def test_passing_rows_are_unchanged_with_conflicting_columns(spark):
    docs_df = make_documents_df(
        spark, [make_random_text(30)] * 3 + [None], [1, 1, None, 2]
    )
    docs_df = with_conflicting_columns(docs_df, "doc", "n_words", "rejected_by", "kept")
    filtered_df = Cascade().tuned(docs_df).keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("text IS NOT NULL")
    )


def test_tuning_on_empty_input_preserves_rule_order(spark):
    docs_df = make_documents_df(spark, [])
    assert Cascade().tuned(docs_df).rules == RULES
    assert Cascade().keep(docs_df).count() == 0


def test_query_computes_metrics_for_all_documents_and_agrees_with_labels(
    spark, data_dir
):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    texts = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected_metrics = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in texts
    ]
    expected = [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected_metrics
    ]
    assert (
        collect_sorted_rows(verdicts_df, "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )
    labelled_df = verdicts_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    labelled_df = labelled_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    label_exprs = [
        "quality = 1 AND toxic = 0 AS clean",
        "toxic = 1 AND lang = 'en' AS abusive",
    ]
    outcomes = collect_sorted_rows(
        labelled_df.selectExpr("base_failed", "kept", *label_exprs)
    )
    assert not any(accepted for base_failed, accepted, _, _ in outcomes if base_failed)
    label_matches = [
        accepted == clean
        for base_failed, accepted, clean, _ in outcomes
        if not base_failed and clean is not None
    ]
    assert sum(label_matches) >= 0.93 * len(label_matches)
    abusive_rejected = [not accepted for _, accepted, _, abusive in outcomes if abusive]
    assert sum(abusive_rejected) > 0.75 * len(abusive_rejected)
