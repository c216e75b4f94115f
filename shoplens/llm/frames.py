"""DataFrame helpers for checkpointing, size-aware broadcasting, sampling and preserving input columns."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from shoplens.workspace import materialize

# Broadcast tables have only a few small columns, so this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class AliasedFrame:
    """Expose a DataFrame as ``rows`` with positional aliases to avoid name collisions with intermediate columns."""

    def __init__(self, table: DataFrame):
        self.names = table.columns
        self.rows = table.toDF(*[f"_given_{i}" for i in range(len(self.names))])

    def __getitem__(self, name: str) -> Column:
        return col(
            f"_given_{[col_name.lower() for col_name in self.names].index(name.lower())}"
        )

    def restore(self, aliased_df: DataFrame, **overrides: Column) -> DataFrame:
        """Select the input columns under their original names. ``overrides`` replace or append columns by name."""
        restored = [
            overrides.pop(name.lower(), col(f"_given_{i}")).alias(name)
            for i, name in enumerate(self.names)
        ]
        return aliased_df.select(
            *restored, *[column.alias(name) for name, column in overrides.items()]
        )


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting is captured when the query plan is created.
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(cleanup_enabled_df)


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its row count, computed in a single pass."""
    observation = Observation()
    return (
        checkpoint_frame(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for a join and broadcast it if its row count is within the limit.

    Otherwise both sides of the join are plain shuffles, the plan shape that adaptive query execution
    needs to split skewed partitions.
    """
    checkpointed_df, count = checkpoint_and_count(df)
    return (
        broadcast(checkpointed_df) if count <= MAX_BROADCAST_ROWS else checkpointed_df
    )


def bounded_sample(df: DataFrame, size: int, *by: Column | str) -> DataFrame:
    """Deterministically sample at most ``size`` rows from across the DataFrame using a hash of ``by``."""
    row_hash = xxhash64(*by)
    candidates = df.filter(pmod(row_hash, lit(max(df.count(), 1))) < 2 * size)
    return candidates.orderBy(row_hash).limit(size)
