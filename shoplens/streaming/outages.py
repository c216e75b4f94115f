"""Topic outage and recovery notifications for downstream consumers."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from shoplens.functions.timestamps import add_minutes, seconds_between, window_start
from shoplens.operators.metrics import TOP_PRODUCTS, explode_windows
from shoplens.operators.ranking import with_row_number
from shoplens.sources.commits import CommitLog
from shoplens.streaming.clock import ZERO_WATERMARK_DELAY
from shoplens.streaming.metrics import ArrivalMetricsJob

OUTAGE_THRESHOLD_MINUTES = 10
MONITOR_SCHEMA = "window_start timestamp, messages bigint, total_events bigint, idle_minutes bigint, notice string"


class OutageMonitorJob(ArrivalMetricsJob):
    """Writes the arrival metrics and also appends each closed window's traffic counts to ``watched``.

    ``notice`` is ``down`` in the window where the idle time reaches ``silence_minutes``, and ``up``
    in the next window that has any message, decodable or not.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        disorder: str = ZERO_WATERMARK_DELAY,
        minutes: int = 1,
        top: int = TOP_PRODUCTS,
        silence_minutes: int = OUTAGE_THRESHOLD_MINUTES,
    ):
        super().__init__(spark, folder, disorder, minutes, top)
        if silence_minutes < 1:
            raise ValueError(
                f"a silence lasts at least one minute, not {silence_minutes}"
            )
        self.silence_minutes = math.ceil(silence_minutes / minutes) * minutes
        self.watched = CommitLog(spark, f"{folder}/watched", MONITOR_SCHEMA)

    def close(
        self,
        aggregates: DataFrame,
        start_ts: datetime,
        end_ts: datetime,
        commit_id: int,
    ) -> None:
        super().close(aggregates, start_ts, end_ts, commit_id)
        # Each active window starts a range that also covers the idle windows before the next active one.
        active = self._busy_windows(
            aggregates, self.watched.read_latest(before=commit_id)
        )
        range_end = coalesce(add_minutes("next_busy", -self.minutes), lit(end_ts))
        ranges = active.withColumns(
            {
                "from": greatest("busy", window_start(lit(start_ts), self.minutes)),
                "until": range_end,
            }
        )
        idle_minutes = (seconds_between("busy", "window_start") / 60).cast("bigint")
        is_recovery = (idle_minutes == 0) & (
            add_minutes("last_busy", self.silence_minutes) < col("busy")
        )
        columns = {
            name: when(idle_minutes == 0, col(name)).otherwise(0)
            for name in ("messages", "total_events")
        }
        columns |= {
            "idle_minutes": idle_minutes,
            "notice": when(idle_minutes == self.silence_minutes, "down").when(
                is_recovery, "up"
            ),
        }
        self.watched.write(
            explode_windows(ranges, "from", "until", self.minutes).withColumns(columns),
            commit_id,
        )

    def result(self) -> DataFrame:
        return self.watched.read_all()

    @staticmethod
    def _busy_windows(aggregates: DataFrame, committed: DataFrame) -> DataFrame:
        """Return the new active (non-empty) windows and the last committed one, with lag and lead start times."""
        total_events = F.sum(
            when(col("problem").isNull(), col("event_count")).otherwise(0)
        ).alias("total_events")
        new_active = aggregates.groupBy(col("window_start").alias("busy")).agg(
            F.sum("event_count").alias("messages"), total_events
        )
        last_active = committed.agg(
            F.max(add_minutes("window_start", -col("idle_minutes"))).alias("busy")
        ).dropna()
        active = with_row_number(
            new_active.unionByName(last_active, allowMissingColumns=True), ["busy"]
        )
        lag_windows = active.selectExpr("position + 1 AS position", "busy AS last_busy")
        lead_windows = active.selectExpr(
            "position - 1 AS position", "busy AS next_busy"
        )
        return active.join(lag_windows, "position", "left").join(
            lead_windows, "position", "left"
        )
