"""Column expressions for string cleaning and number formatting."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    translate,
    trim,
    when,
)

UNKNOWN = "unknown"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return null_if_empty(trim(text))


def coalesce_unknown(text: Column | str) -> Column:
    return coalesce(text, lit(UNKNOWN))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def whole_part(text: Column | str) -> Column:
    """Truncate a decimal string toward zero to a 32-bit integer; return null on invalid input or overflow."""
    return regexp_extract(trim(text), r"\A([+-]?\d+)(?:\.\d+)?\z", 1).try_cast("int")


def three_decimals(number: Column | str) -> Column:
    """Format a number with exactly three decimal places, such as ``0.865``."""
    return bround(number, 3).cast("decimal(18,3)").cast("string")


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest decimal string, with a fractional part and no exponent: ``10000000.0``."""
    text = number.cast("string")
    # The JVM sometimes prints more digits than needed; use 15 significant digits if they round-trip.
    rounded = format_string("%.14E", number)
    scientific = when(rounded.try_cast("double") == number, rounded).otherwise(text)
    digits = regexp_replace(scientific, r"^-|\.|0*E.*", "")
    point_pos = substring_index(scientific, "E", -1).try_cast("int") + 1
    unsigned = (
        when(point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits))
        .when(
            point_pos >= length(digits), concat(rpad(digits, point_pos, "0"), lit(".0"))
        )
        .otherwise(overlay(digits, lit("."), point_pos + 1, 0))
    )
    sign = when(number < 0, "-").otherwise("")
    return when(~text.contains("E"), text).otherwise(concat(sign, unsigned))
