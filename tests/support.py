"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens import schemas
from shoplens.sources.tables import Shop

NOON = datetime(2026, 3, 2, 12)


def make_timestamp(minutes: float = 0, seconds: float = 0) -> datetime:
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def make_message(
    offset: int, payload, arrived_at: datetime = NOON, partition: int = 0
) -> tuple:
    """Build a topic message, encoding dicts as JSON and text as UTF-8. Bytes and None pass through."""
    serialized = (
        json.dumps(payload, default=datetime.isoformat)
        if isinstance(payload, dict)
        else payload
    )
    return (
        partition,
        offset,
        arrived_at,
        None,
        serialized.encode() if isinstance(serialized, str) else serialized,
    )


def messages(spark: SparkSession, payloads) -> DataFrame:
    """Build a messages DataFrame from payloads or ``(payload, arrived_at)`` pairs, with offsets from 0."""
    rows = [
        (
            make_message(offset, *item)
            if isinstance(item, tuple)
            else make_message(offset, item)
        )
        for offset, item in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def make_action_event(
    event_type: str, code: str, customer: int | None = 1, **fields
) -> dict:
    return {
        "event_type": event_type,
        "product_code": code,
        "customer_id": customer,
        **fields,
    }


def make_browsing_event(*codes: str, **fields) -> dict:
    return {"browse_history": [{"product_code": code} for code in codes], **fields}


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with the named shop table's schema, filling omitted columns with null."""
    schema = StructType.fromDDL(schemas.TABLES[name])
    return spark.createDataFrame(
        [tuple(map(row.get, schema.fieldNames())) for row in rows], schema
    )


def make_shop(spark: SparkSession, folder: str, **tables: list[dict]) -> Shop:
    for name, rows in tables.items():
        table(spark, name, *rows).coalesce(1).write.parquet(
            f"{folder}/tables/{name}.parquet"
        )
    return Shop(spark, f"{folder}/tables")


def make_vector_rows(vectors_by_id: dict) -> list[dict]:
    return [
        {"id": vector_id, "embedding": [float(component) for component in vector]}
        for vector_id, vector in vectors_by_id.items()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of plain tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        return result.columns, _sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert _is_close(left, right), (left, right)


def fail(*_):
    raise OSError("made-up failure")


def inject_failure_after_write(job):
    """Patch the job to fail after writing its first non-empty batch, before checkpointing its progress."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if not batch_df.isEmpty():
            fail()

    job.write_batch = write_then_fail
    return job


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, dict | tuple):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return (
        [_normalize_value(element) for element in value]
        if isinstance(value, list)
        else value
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    return left == right


def _sort_key(value):
    if isinstance(value, list | tuple):
        return True, [_sort_key(element) for element in value]
    return value is not None, value


def _sort_rows(rows) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)
