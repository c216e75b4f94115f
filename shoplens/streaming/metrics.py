"""Streaming per-minute metrics, windowed by arrival time or event time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, unix_date

from shoplens.functions.timestamps import window_start
from shoplens.operators import metrics
from shoplens.operators.events import (
    ARRIVAL_ORDER,
    ARRIVAL_TYPE,
    arrival_sort_key,
    decode_events,
    decode_messages,
)
from shoplens.sources.commits import CommitLog, UpsertTable
from shoplens.sources.files import CSV_OPTIONS
from shoplens.streaming.clock import ZERO_WATERMARK_DELAY, TumblingWindowJob
from shoplens.streaming.job import StreamJob
from shoplens.workspace import materialize, run_concurrently

METRICS_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
    "lineSep": "\n",
}
EVENT_COUNTS_SCHEMA = f"""
    window_start timestamp, event_type string, viewed_code string, event_count bigint, first_arrival {ARRIVAL_TYPE}
"""


class ArrivalMetricsJob(TumblingWindowJob):
    """Appends each arrival-time window's metrics and ``top`` products to CSV with headers as the window closes.

    Empty windows are zero-filled. At shutdown, open windows with events are written separately to ``partial``;
    after a restart they keep aggregating and close as usual. ``skipped`` counts each closed window's
    undecodable messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        disorder: str = ZERO_WATERMARK_DELAY,
        minutes: int = 1,
        top: int = metrics.TOP_PRODUCTS,
    ):
        super().__init__(
            spark, folder, minutes, disorder, f"problem string, {EVENT_COUNTS_SCHEMA}"
        )
        self.minutes, self.top = minutes, top
        self.closed = CommitLog(
            spark,
            f"{folder}/closed",
            metrics.METRICS_SCHEMA,
            "csv",
            METRICS_CSV_OPTIONS,
        )
        self.partial = CommitLog(
            spark,
            f"{folder}/partial",
            metrics.METRICS_SCHEMA,
            "csv",
            METRICS_CSV_OPTIONS,
        )
        self.skipped = CommitLog(
            spark,
            f"{folder}/skipped",
            "window_start timestamp, problem string, messages bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        window_col = window_start("arrived_at", self.minutes).alias("window_start")
        return decode_messages(stream).select(
            *ARRIVAL_ORDER, window_col, "problem", "event_type", metrics.viewed_code()
        )

    def add_up(self, aggregates: DataFrame, messages: DataFrame) -> DataFrame:
        increments = messages.withColumns(
            {"event_count": lit(1), "first_arrival": arrival_sort_key()}
        ).select(*aggregates.columns)
        return metrics.add_up(
            aggregates.unionByName(increments), ["problem", *metrics.EVENT_COUNT_KEY]
        )

    def close(
        self,
        aggregates: DataFrame,
        start_ts: datetime,
        end_ts: datetime,
        commit_id: int,
    ) -> None:
        undecodable = aggregates.filter(col("problem").isNotNull()).withColumnRenamed(
            "event_count", "messages"
        )
        windows = self._gapless(
            self._summaries(aggregates), start_ts, end_ts
        ).sortWithinPartitions("window_start")
        run_concurrently(
            self.spark,
            lambda: self.skipped.write(undecodable, commit_id),
            lambda: self.closed.write(windows, commit_id),
        )

    def flush(self, aggregates: DataFrame, commit_id: int) -> None:
        self.partial.write(self._summaries(aggregates), commit_id)

    def flushed(self) -> DataFrame:
        """Return the windows flushed at the last shutdown that are still open."""
        return (
            self.partial.read_latest()
            .filter(col("window_start") >= lit(self.clock.last().now_closed))
            .fillna("")
        )

    def result(self) -> DataFrame:
        """Return the closed windows plus those open at the last shutdown, zero-filling any without events."""
        closed = self.closed.read_all().fillna("")
        shutdown_step = self.clock.step(self.partial.latest())
        if shutdown_step.last_arrival is None:
            return closed
        start_ts = max(shutdown_step.first_arrival, self.clock.last().now_closed)
        return closed.unionByName(
            self._gapless(self.flushed(), start_ts, shutdown_step.last_arrival)
        )

    def _summaries(self, aggregates: DataFrame) -> DataFrame:
        return metrics.summarize_windows(
            aggregates.filter(col("problem").isNull()), self.minutes, self.top
        )

    def _gapless(
        self, windows: DataFrame, start_ts: datetime, end_ts: datetime
    ) -> DataFrame:
        time_range = self.spark.sql(
            "SELECT :first AS first, :last AS last", {"first": start_ts, "last": end_ts}
        )
        return metrics.fill_empty_windows(windows, time_range, self.minutes)


class EventTimeMetricsJob(StreamJob):
    """Maintains a table of metrics by event-time window. A late event updates its window regardless of age.

    Windows never close, so the aggregates are kept in a table instead of Spark's state store. Each
    micro-batch reads and upserts only the affected windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minutes: int = 1,
        top: int = metrics.TOP_PRODUCTS,
    ):
        super().__init__(spark, folder)
        self.minutes, self.top = minutes, top
        # Using day as the leading key limits a batch's reads to the buckets of the few affected days.
        self.tallies = UpsertTable(
            spark,
            f"{folder}/tallies",
            f"day int, {EVENT_COUNTS_SCHEMA}",
            ["day", *metrics.EVENT_COUNT_KEY],
        )
        self.windows = UpsertTable(
            spark, f"{folder}/minutes", metrics.METRICS_SCHEMA, ["window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_events(stream).select(
            "event_ts", "event_type", "product_code", *ARRIVAL_ORDER
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_counts = materialize(
            metrics.count_events_by_window(batch_df, minutes=self.minutes)
        )
        day = unix_date(to_date("window_start"))
        existing_counts = self.tallies.read(
            before=batch_id,
            matching=new_counts.select(day.alias("day"), "window_start"),
        )
        merged_counts = materialize(
            metrics.add_up(
                new_counts.unionByName(existing_counts.drop("day")),
                metrics.EVENT_COUNT_KEY,
            )
        )
        self.tallies.upsert(
            merged_counts.join(
                new_counts, metrics.EVENT_COUNT_KEY, "left_semi"
            ).withColumn("day", day),
            batch_id,
        )
        self.windows.upsert(
            metrics.summarize_windows(merged_counts, self.minutes, self.top), batch_id
        )

    def result(self) -> DataFrame:
        return self.windows.read()
