"""Salted joins that distribute skewed keys across tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from shoplens.functions.hashing import hash_bucket

ROWS_PER_SALT = 25_000
MAX_SALTS = 10_000
# Limits the hot keys embedded in a query plan. The rest are joined unsalted, with the same result.
MAX_HOT_KEYS = 1000
# Each entry is an id or one enriched product, so this amounts to tens of megabytes.
MAX_BROADCAST_ENTRIES = 200_000


def fits_broadcast(entries: int) -> bool:
    """Check whether an entry count is small enough to broadcast. Spark only learns the size after shuffling both sides."""
    return entries <= MAX_BROADCAST_ENTRIES


class HotKeys:
    """The most frequent join keys in a materialized DataFrame, with salt counts scaled to their row counts.

    Adaptive query execution detects skew from a join's input bytes, so it underestimates skew when
    narrow rows each join to a whole list. Such joins are salted explicitly.
    """

    def __init__(
        self, df: DataFrame, *key: str, salts: Mapping[int, int] | None = None
    ):
        self.key = list(key)
        self.hash = _hash(key[0], *map(col, key))
        self.salts = (
            _compute_salt_counts(df.select(self.hash)) if salts is None else salts
        )

    @classmethod
    def of_each(cls, df: DataFrame, **key_arrays: Column) -> list["HotKeys"]:
        """Detect hot keys for several joins in one pass. ``key_arrays`` maps each key name to an array column of values."""
        hashes = [
            transform(array_col, lambda value: _hash(name, value))
            for name, array_col in key_arrays.items()
        ]
        salts = _compute_salt_counts(df.select(explode(concat(*hashes))))
        return [cls(df, name, salts=salts) for name in key_arrays]

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join ``df`` to a lookup table with a few rows per key.

        Rows with a hot key are salted by hashing ``spread_by``. Only hot keys are replicated in ``table``.
        """
        if not self.salts:
            return df.join(table, self.key, how)
        salted = self._with_salts(df).withColumn(
            "_salt", hash_bucket(struct(*spread_by), col("_salts"))
        )
        replicated = self._with_salts(table).withColumn(
            "_salt", explode(sequence(lit(0), col("_salts") - 1))
        )
        return (
            salted.drop("_salts")
            .join(replicated.drop("_salts"), [*self.key, "_salt"], how)
            .drop("_salt")
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.salts)
        map_entries_sql = ", ".join(
            f"{key_hash}L, {salt_count}" for key_hash, salt_count in self.salts.items()
        )
        salt_count = expr(
            f"if(_hash IN ({hot_hashes_sql}), map({map_entries_sql})[_hash], 1)"
        )
        return (
            df.withColumn("_hash", self.hash)
            .withColumn("_salts", salt_count)
            .drop("_hash")
        )


def _hash(name: str, *values: Column) -> Column:
    """Hash key values as strings so that both sides of a join match even if their integer widths differ."""
    return xxhash64(lit(name), *[value.cast("string") for value in values])


def _compute_salt_counts(hashes: DataFrame) -> dict[int, int]:
    hot_key_counts = (
        hashes.toDF("hash").groupBy("hash").count().filter(col("count") > ROWS_PER_SALT)
    )
    salt_count = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    return dict(
        hot_key_counts.orderBy(desc("count"))
        .select("hash", salt_count)
        .take(MAX_HOT_KEYS)
    )
