"""Column expression helpers for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    split,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced, even inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def interleave(gaps: Column, pieces: Column) -> Column:
    """Concatenate ``gaps[0] + pieces[0] + gaps[1] + ...``. ``gaps`` must have one more element than ``pieces``."""
    return array_join(
        zip_with(gaps, pieces, lambda gap, piece: concat_ws("", gap, piece)), ""
    )


def replace_matches(
    text: Column, pattern: str, replace_fn: Callable[[Column], Column]
) -> Column:
    """Replace all matches of ``pattern``. ``replace_fn`` maps the array of matches to an array of replacements."""
    return interleave(
        split(text, pattern), let(extract_matches(text, pattern), replace_fn)
    )
