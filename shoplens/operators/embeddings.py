"""Validate a model's ``id,embedding`` export and upsert it into a vector store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, size, trim, when

from shoplens.functions.text import is_full_match, null_if_empty
from shoplens.functions.vectors import has_infinity, parse_vector, format_vector
from shoplens.operators.frames import union_all, with_columns_evaluated_once
from shoplens.schemas import EMBEDDING_DIM
from shoplens.workspace import run_concurrently

ITEM, USER = "item", "user"
ID_TYPES = {ITEM: "string", USER: "bigint"}


def validate_export_lines(
    lines: DataFrame, kind: str, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Parse raw ``(line_no, id, embedding)`` lines and record any validation error in ``problem``.

    ``id`` and ``embedding`` are null on invalid lines; ``id_text`` and ``embedding_text`` keep the raw
    values. An item id is any non-empty string; a user id is a 64-bit integer, optionally space-padded.
    """
    raw_lines = lines.select(
        "line_no", col("id").alias("id_text"), col("embedding").alias("embedding_text")
    )
    trimmed_id = trim("id_text")
    id_exprs = {
        ITEM: null_if_empty("id_text"),
        USER: when(
            is_full_match(trimmed_id, r"[+-]?\d+"), trimmed_id.try_cast("bigint")
        ),
    }
    parsed = with_columns_evaluated_once(
        raw_lines, id=id_exprs[kind], embedding=parse_vector(col("embedding_text"))
    )
    error_reason = (
        when(col("id").isNull(), "bad_id")
        .when(col("embedding").isNull() | has_infinity(col("embedding")), "bad_vector")
        .when(size("embedding") != dimension, "bad_dimension")
    )
    validated_cols = {
        name: when(col("problem").isNull(), col(name)) for name in ("id", "embedding")
    }
    return parsed.withColumn("problem", error_reason).withColumns(validated_cols)


def get_latest_valid_lines(validated: DataFrame) -> DataFrame:
    """Return ``(id, embedding, line_no)`` from the last valid line for each id."""
    by_id = validated.filter(col("problem").isNull()).groupBy("id")
    return by_id.agg(
        max_by("embedding", "line_no").alias("embedding"),
        F.max("line_no").alias("line_no"),
    )


def get_invalid_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(col("problem").isNotNull()).select(
        "line_no", "id_text", "embedding_text", "problem"
    )


def upsert_vectors(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` and label each id's ``outcome``: inserted, updated or kept."""
    joined = existing.withColumnRenamed("embedding", "stored").join(
        updates, "id", "full"
    )
    outcome = (
        when(isnull("embedding"), "kept")
        .when(isnull("stored"), "inserted")
        .otherwise("updated")
    )
    return joined.select(
        "id",
        coalesce("embedding", "stored").alias("embedding"),
        outcome.alias("outcome"),
        "line_no",
    )


def to_export_lines(vectors: DataFrame) -> DataFrame:
    """Serialize vectors to the ``id`` and ``embedding`` string columns of an export file."""
    return vectors.select(
        col("id").cast("string").alias("id"),
        format_vector(col("embedding")).alias("embedding"),
    )


def filter_exports_by_kind(exports: DataFrame, kind: str) -> DataFrame:
    """Return the item or user lines from a combined exports table."""
    return exports.filter(col("kind") == kind).drop("kind")


def parse_exported_vectors(exports: DataFrame, kind: str) -> DataFrame:
    """Parse the item or user export into the latest vector per id, dropping invalid lines."""
    return get_latest_valid_lines(
        validate_export_lines(filter_exports_by_kind(exports, kind), kind)
    )


def parse_query_vectors(lines: DataFrame, dimension: int = EMBEDDING_DIM) -> DataFrame:
    """Parse valid vectors into search queries keyed by line number. Input ids are ignored."""
    validated = validate_export_lines(
        lines.withColumn("id", col("line_no").cast("string")), ITEM, dimension
    )
    return validated.filter(col("problem").isNull()).select(
        col("line_no").alias("query_id"), "embedding"
    )


def union_item_and_user_rows(
    spark: SparkSession, build_rows: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the item and user rows, prepending a ``kind`` column and casting ``id`` to string."""

    def build_labelled_rows(kind: str) -> DataFrame:
        return (
            build_rows(kind)
            .withColumn("id", col("id").cast("string"))
            .select(lit(kind).alias("kind"), "*")
        )

    return union_all(
        run_concurrently(
            spark, lambda: build_labelled_rows(ITEM), lambda: build_labelled_rows(USER)
        )
    )
