"""Vector operations on array columns: distance, scoring, and serialization for export files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    arrays_overlap,
    btrim,
    concat,
    lit,
    size,
    split,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from shoplens.functions.text import is_full_match

DISTANCE_DECIMALS = 9

_NUMBER_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"
NUMBER_LIST_PATTERN = rf"\[(?:{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+| *+)\]"


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check whether a vector has at least one nonzero element."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def scale_vector(vector: Column, factor: Column) -> Column:
    """Multiply a vector by a scalar, evaluating ``factor`` once rather than per element."""
    return zip_with(vector, array_repeat(factor, size(vector)), lambda x, y: x * y)


def l2_normalize(vector: Column) -> Column:
    """Scale a nonzero vector to unit length, in double precision."""
    return scale_vector(vector, 1 / sqrt(dot(vector, vector)))


def vector_sum(vector: Column, dimension: int, weight: Column | float = 1.0) -> Column:
    """Sum vectors element-wise, using built-in sums to allow partial aggregation before the shuffle."""
    return array(*[F.sum(vector[i] * weight) for i in range(dimension)])


def cosine_distance(left: Column, right: Column) -> Column:
    """Return one minus the cosine similarity, rounded to 9 decimals, or null if either vector is all zeros."""
    norm_product = sqrt(dot(left, left)) * sqrt(dot(right, right))
    return F.round(1 - try_divide(dot(left, right), norm_product), DISTANCE_DECIMALS)


def distance_to_score(distance: Column) -> Column:
    """Convert cosine distance to a recommendation score: 1 for the same direction, 1/3 for the opposite."""
    return 1 / (1 + distance)


def format_vector(vector: Column) -> Column:
    """Format a vector as ``[a, b, ...]`` with enough precision to round-trip 32-bit floats."""
    return concat(lit("["), array_join(vector.cast("array<string>"), ", "), lit("]"))


def parse_vector(text: Column) -> Column:
    """Parse ``[a, b, ...]`` into 32-bit floats, or null if malformed. Values that overflow become infinite."""
    tokens = array_remove(split(btrim(text, lit("[] ")), ","), "")
    return when(
        is_full_match(text, NUMBER_LIST_PATTERN), tokens.try_cast("array<float>")
    )


def has_infinity(vector: Column) -> Column:
    return arrays_overlap(
        vector, lit([float("inf"), float("-inf")]).cast("array<float>")
    )
