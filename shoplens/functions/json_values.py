"""Strict JSON parsing, and strictly typed accessors for the fields of the parsed object.

Each accessor returns null on a type mismatch, whereas a cast would silently coerce 5 to "5".
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shoplens.functions.text import is_full_match

INTEGER_PATTERN = r"-?\d+"
NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"


def may_contain_words(text: Column, *words: str) -> Column:
    """Return whether JSON text may contain any of ``words``, as a prefilter that is far cheaper than parsing.

    There are no false negatives, because JSON can encode a word only literally or with Unicode escapes.
    """
    return reduce(or_, [text.cast("string").contains(word) for word in (*words, "\\u")])


def parse_json_document(text: Column) -> Column:
    """Parse text for the accessors below. Use ``is_single_json_value`` to check that it was exactly one value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    that ends with the text's hash: anything but a single value fails to parse or shifts the hash's position.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def is_single_json_value(document: Column | str, text: Column) -> Column:
    return try_variant_get(document, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def members(document: Column | str) -> Column:
    """Return the object's fields as a map from name to value."""
    return try_variant_get(document, "$[0]", "map<string, variant>")


def get_field(document: Column | str, name: str, data_type: str = "variant") -> Column:
    """Return a field cast to ``data_type``. As a variant, it is SQL null only if the field is missing."""
    return try_variant_get(document, f"$[0].{name}", data_type)


def get_string_field(document: Column | str, name: str) -> Column:
    # Strings are the only JSON values that can be cast to binary, so the cast is a cheap type check.
    return get_field(document, name, "binary").cast("string")


def extract_array_strings(document: Column | str, name: str, field: str) -> Column:
    """Extract the non-empty string ``field`` from each object in the array ``name``, preserving order."""
    elements = get_field(document, name, f"array<struct<{field}: binary>>")
    return F.filter(elements[field].cast("array<string>"), lambda text: text != "")


def is_present(value: Column) -> Column:
    """Return whether a value is neither missing nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, array, object or null."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.isNotNull(), "number")
    )


def as_integer(value: Column) -> Column:
    """Cast a quoted or unquoted 64-bit JSON integer to bigint."""
    unquoted = when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
    return unquoted.otherwise(
        _extract_matching_string(value, INTEGER_PATTERN).try_cast("bigint")
    )


def as_number(value: Column) -> Column:
    """Cast any JSON number, or a string in plain decimal notation, to double."""
    unquoted = when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
    return unquoted.otherwise(
        _extract_matching_string(value, NUMBER_PATTERN).try_cast("double")
    )


def _extract_matching_string(value: Column, pattern: str) -> Column:
    text = value.try_cast("binary").cast("string")
    return when(is_full_match(text, pattern), text)
