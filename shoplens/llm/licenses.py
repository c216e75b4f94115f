"""Licence notice detection: match texts against a suffix automaton and merge long matches into spans."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    inline_outer,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shoplens.functions.arrays import literal_array_get
from shoplens.llm.batches import select_id_and_text, rebatch_by_text_bytes
from shoplens.llm.license_templates import TEMPLATES, Template
from shoplens.llm.suffix_automaton import SuffixAutomaton

# Words are runs of digits, letters and non-ASCII bytes. ASCII letters are lowercased.
_WORD_TRANSLATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)
_MATCH_COLUMNS = ("template", "start", "template_start", "length")


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
) -> DataFrame:
    """Return one row per text span matching part of a template, or one row with null span fields if a text has none.

    A match is at least ``min_match`` consecutive words of a template, or all of a shorter template. Matches that
    advance in both the text and the template, skipping at most ``max_gap`` words in each, merge into one span.
    This tolerates filled-in names, changed words and comment markers within a notice. A word sequence that
    repeats in a template resolves to its next occurrence after the previous match.

    Each row has ``scan``, a unique id for the input row, along with ``doc_id`` and ``n_words``. Each span has its
    ``template`` index and ``label``, the word ranges ``start, stop`` and ``template_start, template_stop``, and
    ``coverage``, the fraction of the template's words that were matched.

    Null or empty texts have zero words. Each row is scanned in full and independently, regardless of its id.
    Empty input returns no rows, and other columns are ignored.
    """
    template_words = [_split_words(template.text.encode()) for template in templates]
    if not template_words or not all(template_words) or min_match < 1:
        raise ValueError(
            "needs templates that have words, and matches of at least one word"
        )
    scan_batch = partial(
        _scan,
        SuffixAutomaton(template_words),
        [min(len(words), min_match) for words in template_words],
    )
    match_fields = ", ".join(f"{name}: long" for name in _MATCH_COLUMNS)
    scanned = select_id_and_text(docs).mapInArrow(
        lambda batches: map(scan_batch, rebatch_by_text_bytes(batches)),
        f"doc_id long, n_words long, matches array<struct<{match_fields}>>",
    )
    with_scan_id = scanned.withColumn("scan", monotonically_increasing_id())
    spans = _merge_matches_into_spans(
        with_scan_id.select("scan", "doc_id", "n_words", inline_outer("matches")),
        max_gap,
    )
    template_index = col("template").cast("int")
    label = get(lit([template.label for template in templates]), template_index)
    coverage = col("covered") / literal_array_get(
        map(len, template_words), template_index
    )
    return spans.withColumns({"label": label, "coverage": coverage}).drop(
        "span", "covered"
    )


def _merge_matches_into_spans(matches: DataFrame, max_gap: int) -> DataFrame:
    window = Window.partitionBy("scan").orderBy("template", "start")
    stop_columns = {
        "stop": expr("start + length"),
        "template_stop": expr("template_start + length"),
    }
    previous_match = lag(
        struct("template", "stop", "template_start", "template_stop")
    ).over(window)
    continues_span = expr(
        f"""coalesce(template = last.template
        AND template_start > last.template_start AND template_stop > last.template_stop
        AND greatest(start - last.stop, template_start - last.template_stop) <= {max_gap}, false)"""
    )
    overlap = when(
        continues_span, expr("greatest(last.template_stop - template_start, 0)")
    ).otherwise(0)
    span_id = count_if(~continues_span).over(window)
    with_span_id = (
        matches.withColumns(stop_columns)
        .withColumn("last", previous_match)
        .withColumn("span", span_id)
    )
    return with_span_id.groupBy("scan", "doc_id", "n_words", "template", "span").agg(
        *[F.min(name).alias(name) for name in ("start", "template_start")],
        *[F.max(name).alias(name) for name in ("stop", "template_stop")],
        F.sum(col("length") - overlap).alias("covered"),
    )


def _scan(
    automaton: SuffixAutomaton, min_lengths: list[int], batch: pa.RecordBatch
) -> pa.RecordBatch:
    word_counts, matches = [], []
    for words in map(_split_words, batch["text"].cast(pa.binary()).to_pylist()):
        word_counts.append(len(words))
        matches.append(list(_find_maximal_matches(automaton, min_lengths, words)))
    matches_type = pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_COLUMNS]))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": word_counts,
            "matches": pa.array(matches, matches_type),
        }
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, min_lengths: list[int], words: list[bytes]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each template's maximal matches, including those nested in a longer match of another template."""
    longest_matches = {}
    for stop, length, state in automaton.matching_statistics(words, min(min_lengths)):
        for template, (max_length, ends) in automaton.places[state].items():
            if (match_length := min(length, max_length)) >= min_lengths[template]:
                longest_matches[template, stop - match_length] = match_length, ends
    last_ends: dict[int, int] = {}
    for (template, start), (length, ends) in longest_matches.items():
        last_ends[template] = next(
            (end for end in ends if end > last_ends.get(template, 0)), ends[0]
        )
        yield template, start, last_ends[template] - length, length


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()
