"""Document-level text metrics used by quality rules. Each expects a non-null text column."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shoplens.llm.expressions import let, extract_matches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Common English insults. Several also have harmless meanings, so only their density is a useful signal.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid trash worthless
""".split()


def n_words(text: Column) -> Column:
    return size(extract_matches(text, WORD_PATTERN))


def word_chars(text: Column) -> Column:
    """Count the code points inside words."""
    return F.length(concat_ws("", extract_matches(text, WORD_PATTERN)))


def n_symbols(text: Column) -> Column:
    return _count_characters(text, SYMBOL_PATTERN)


def n_capitals(text: Column) -> Column:
    return _count_characters(text, r"\p{Lu}")


def n_non_letters(text: Column) -> Column:
    """Count the code points inside words that are neither letters nor combining marks."""
    return _count_characters(text, r"[^\p{L}\p{M}\x20\x09-\x0D]")


def n_lines(text: Column) -> Column:
    """Count non-blank lines."""
    return size(_non_blank_lines(text))


def n_dup_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def n_repeat_words(text: Column) -> Column:
    """Count words covered by a repeated 5-gram, including its first occurrence."""

    def count_repeated_words(ngrams: Column) -> Column:
        # Most texts have no repeated n-grams, and a hash-based distinct check lets them skip the sort.
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(_repeated_ngram_starts(ngrams), _words_covered)
        )

    return let(let(extract_matches(text, WORD_PATTERN), _windows), count_repeated_words)


def n_echoes(text: Column) -> Column:
    """Count words that equal the preceding word."""
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    )


def make_keyword_counter(words: Collection[str]) -> Callable[[Column], Column]:
    """Build a metric that counts case-insensitive, whole-word matches of the given words or phrases."""
    alternatives = "|".join(re.escape(word) for word in words if word) or "(?!)"
    pattern = rf"(?<![\p{{L}}\p{{M}}\d])(?iu:{alternatives})(?![\p{{L}}\p{{M}}\d])"
    return lambda text: size(extract_matches(text, pattern))


_BASE_METRICS = (
    n_words,
    word_chars,
    n_symbols,
    n_capitals,
    n_non_letters,
    n_lines,
    n_dup_lines,
    n_repeat_words,
    n_echoes,
)
METRICS = {metric.__name__: metric for metric in _BASE_METRICS} | {
    "n_insults": make_keyword_counter(INSULTS)
}


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(concat_ws("", extract_matches(text, f"{character_class}+")))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _windows(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return transform(
        start_words, lambda _, i: array_join(F.slice(words, i + 1, WINDOW_WORDS), " ")
    )


def _repeated_ngram_starts(ngrams: Column) -> Column:
    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(sorted_entries, i - 1)["words"], get(sorted_entries, i + 1)["words"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    entries = transform(
        ngrams, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    return sort_array(let(sort_array(entries), find_duplicate_starts))


def _words_covered(starts: Column) -> Column:
    """Count the words covered by the n-grams, clipping each at the next start so overlaps count once."""
    span_lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)
