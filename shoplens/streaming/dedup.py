"""Streaming deduplication of redelivered events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, window

from shoplens.functions.timestamps import MINUTES_PER_HOUR, add_minutes, window_start
from shoplens.operators.events import ARRIVAL_ORDER, decode_events, event_dedup_key
from shoplens.sources.commits import CommitLog
from shoplens.streaming.clock import ZERO_WATERMARK_DELAY, WatermarkedJob
from shoplens.streaming.job import batch_time

EVENTS_SCHEMA = "partition_id bigint, msg_offset bigint, arrived_at timestamp, event_id string, event_type string"


def deduplicate_stream(
    events: DataFrame, *extra_cols: str, lookback_minutes: int = MINUTES_PER_HOUR
) -> DataFrame:
    """Drop events whose ID was seen within the previous ``lookback_minutes``, even as a dropped duplicate.

    Requires a stream with a watermark on ``arrived_at``, runs in update mode, and returns the arrival
    columns plus ``extra_cols``.

    Time is divided into buckets of ``lookback_minutes``. Only an ID's first event in a bucket can be kept,
    and it is dropped if the ID's last arrival in the previous bucket is within the lookback. The state is
    therefore two aggregates per ID and pair of buckets. Unlike ``dropDuplicates``, these are partially
    aggregated before the shuffle, so a hot key cannot overload one task. The watermark evicts expired state.
    """
    windowed_events = events.select(
        window(
            "arrived_at",
            f"{2 * lookback_minutes} minutes",
            f"{lookback_minutes} minutes",
        ),
        event_dedup_key().alias("identity"),
        window_start("arrived_at", lookback_minutes).alias("slot"),
        struct(*ARRIVAL_ORDER, batch_time().alias("batch_time"), *extra_cols).alias(
            "event"
        ),
    )
    in_previous_bucket = col("slot") == col("window.start")
    bucket_pairs = windowed_events.groupBy("window", "identity").agg(
        F.max(when(in_previous_bucket, col("event.arrived_at"))).alias("last_before"),
        F.min(when(~in_previous_bucket, col("event"))).alias("first"),
    )
    is_new = coalesce(
        col("first.arrived_at") > add_minutes("last_before", lookback_minutes),
        lit(True),
    )
    # Update mode re-emits a group on every change, so keep its first event only in the batch it arrived in.
    return (
        bucket_pairs.filter(is_new & (col("first.batch_time") == batch_time()))
        .select("first.*")
        .drop("batch_time")
    )


class DeduplicatedEventsJob(WatermarkedJob):
    """Base class for jobs on deduplicated events. A message is late once its hourly arrival window has closed.

    Spark evicts an hour's IDs once its watermark passes and silently drops later rows for that hour. Every
    message's arrival columns therefore also bypass the stateful operator, and the job's clock, which never
    lags Spark's watermark, determines which messages are late.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, disorder: str, details: Column
    ):
        super().__init__(spark, folder, MINUTES_PER_HOUR, disorder)
        self.details = details

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's deduplicated events, which have the arrival columns and the ``details`` fields."""
        raise NotImplementedError

    def transform(self, stream: DataFrame) -> DataFrame:
        events = decode_events(
            stream.withWatermark("arrived_at", self.disorder)
        ).withColumn("details", self.details)
        deduplicated = deduplicate_stream(events, "details").filter(
            col("details").isNotNull()
        )
        return deduplicated.unionByName(
            stream.select(*ARRIVAL_ORDER), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_metadata = col("details").isNull()
        step = self.clock.advance(batch_df.filter(is_metadata), batch_id)
        self.set_late_aside(batch_df.filter(is_metadata), step)
        self.write_events(
            batch_df.filter(~is_metadata & ~step.is_late()).select(
                *ARRIVAL_ORDER, "details.*"
            ),
            batch_id,
        )


class DedupJob(DeduplicatedEventsJob):
    """Appends deduplicated events and their offsets to a table, optionally with the message key and raw payload."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        disorder: str = ZERO_WATERMARK_DELAY,
        with_payload: bool = False,
    ):
        schema = (
            f"{EVENTS_SCHEMA}, msg_key string, payload binary"
            if with_payload
            else EVENTS_SCHEMA
        )
        self.events = CommitLog(spark, f"{folder}/events", schema)
        details = struct(
            *[name for name in self.events.columns if name not in ARRIVAL_ORDER]
        )
        super().__init__(spark, folder, disorder, details)

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        self.events.write(events, batch_id)

    def result(self) -> DataFrame:
        return self.events.read_all()
