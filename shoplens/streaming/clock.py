"""Arrival-time watermarking for streaming jobs: closing windows and handling late messages."""

import json
import logging
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta
from threading import Lock

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when

from shoplens.sources import filesystem
from shoplens.sources.commits import CommitLog, write_once, written_path
from shoplens.streaming.job import StreamJob
from shoplens.workspace import materialize

log = logging.getLogger(__name__)

ZERO_WATERMARK_DELAY = "0 seconds"
LATE_SCHEMA = "partition_id bigint, msg_offset bigint, arrived_at timestamp"
_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class ClockStep:
    """A watermark update, triggered by micro-batch ``batch`` or by an idle tick after it.

    ``was_closed`` and ``now_closed`` are the watermarks before and after this step; windows before a watermark
    are closed. ``first_arrival`` and ``last_arrival`` are the earliest and latest on-time arrivals so far.
    """

    number: int = -1
    batch: int = -1
    is_tick: bool = False
    late_messages: int = 0
    first_arrival: datetime | None = None
    last_arrival: datetime | None = None
    was_closed: datetime | None = None
    now_closed: datetime | None = None

    def is_late(self) -> Column:
        return col("arrived_at") < self.was_closed if self.was_closed else lit(False)


class WatermarkClock:
    """Tracks the watermark, saving each step to a write-ahead log so that retries are deterministic.

    A window of ``minutes`` closes once the latest arrival or tick time passes its end by the watermark
    delay, ``disorder``.
    """

    def __init__(self, spark: SparkSession, folder: str, minutes: int, disorder: str):
        self.spark, self.minutes = spark, minutes
        self.disorder = pd.Timedelta(disorder).to_pytimedelta()
        self.steps = CommitLog(spark, folder, "step string", "text")
        self._last_number: int | None = None

    def last(self) -> ClockStep:
        if self._last_number is None or self.steps.has(self._last_number + 1):
            self._last_number = self.steps.latest()
        return self.step(self._last_number)

    def step(self, step_id: int | None) -> ClockStep:
        if step_id is None:
            return ClockStep()
        fields = json.loads(
            filesystem.read_text(
                self.spark, written_path(self.spark, self.steps.folder(step_id))
            )
        )
        timestamps = {
            name: datetime.fromisoformat(value)
            for name, value in fields.items()
            if isinstance(value, str)
        }
        return ClockStep(**fields | timestamps)

    def advance(self, messages: DataFrame, batch_id: int) -> ClockStep:
        """Advance the watermark for a micro-batch and return the new step, or the last step if already seen."""
        last_step = self.last()
        if last_step.batch >= batch_id:
            return last_step
        step = replace(
            last_step,
            number=last_step.number + 1,
            batch=batch_id,
            is_tick=False,
            was_closed=last_step.now_closed,
        )
        on_time_micros = unix_micros(when(~step.is_late(), col("arrived_at")))
        late_count, *bounds = messages.agg(
            count_if(step.is_late()), F.min(on_time_micros), F.max(on_time_micros)
        ).first()
        arrivals = [
            _EPOCH + timedelta(microseconds=micros)
            for micros in bounds
            if micros is not None
        ]
        arrivals += filter(None, (last_step.first_arrival, last_step.last_arrival))
        if arrivals:
            watermark = self._closed_at(max(arrivals), last_step)
            step = replace(
                step,
                first_arrival=min(arrivals),
                last_arrival=max(arrivals),
                now_closed=watermark,
            )
        return self._save(replace(step, late_messages=late_count))

    def tick(self, now: datetime) -> ClockStep:
        """Return a new step if a message has been seen and ``now`` closes more windows, otherwise the last step."""
        last_step = self.last()
        watermark = self._closed_at(now, last_step)
        if last_step.now_closed in (None, watermark):
            return last_step
        step = replace(
            last_step, number=last_step.number + 1, is_tick=True, late_messages=0
        )
        return self._save(
            replace(step, was_closed=last_step.now_closed, now_closed=watermark)
        )

    def _closed_at(self, timestamp: datetime, last_step: ClockStep) -> datetime:
        timestamp -= self.disorder
        start = timestamp - (timestamp - _EPOCH) % timedelta(minutes=self.minutes)
        return max(start, last_step.now_closed or start)

    def _save(self, step: ClockStep) -> ClockStep:
        step_json = json.dumps(asdict(step), default=datetime.isoformat)
        folder = self.steps.folder(step.number)
        write_once(
            self.spark,
            folder,
            lambda path: filesystem.write_text(self.spark, path, step_json),
        )
        self._last_number = step.number
        return step


class WatermarkedJob(StreamJob):
    """Processes each message or, if its window has already closed, records its partition and offset in ``late``."""

    def __init__(self, spark: SparkSession, folder: str, minutes: int, disorder: str):
        super().__init__(spark, folder)
        self.disorder = disorder
        self.clock = WatermarkClock(spark, f"{folder}/clock", minutes, disorder)
        self.late = CommitLog(spark, f"{folder}/late", LATE_SCHEMA)

    def set_late_aside(self, messages: DataFrame, step: ClockStep) -> None:
        if step.late_messages:
            log.warning(
                "%d messages broke arrival order and are listed in %s",
                step.late_messages,
                self.late.path,
            )
            self.late.write(messages.where(step.is_late()), step.number)


class TumblingWindowJob(WatermarkedJob):
    """Aggregates messages by arrival-time window and closes each window exactly once, even if the stream is idle.

    Open-window aggregates are kept in a table because Spark's streaming state only advances on new data and
    drops late rows. ``transform`` must keep a row with the arrival columns for every message.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minutes: int,
        disorder: str,
        aggregates_schema: str,
    ):
        super().__init__(spark, folder, minutes, disorder)
        self.open = CommitLog(spark, f"{folder}/open", aggregates_schema)
        self._one_step_at_a_time = Lock()

    def add_up(self, aggregates: DataFrame, messages: DataFrame) -> DataFrame:
        """Merge new messages into the running aggregates, which have a ``window_start`` column."""
        raise NotImplementedError

    def close(
        self,
        aggregates: DataFrame,
        start_ts: datetime,
        end_ts: datetime,
        commit_id: int,
    ) -> None:
        """Commit the closed windows, from the one containing ``start_ts`` through the one containing ``end_ts``."""
        raise NotImplementedError

    def flush(self, aggregates: DataFrame, commit_id: int) -> None:
        """Write the windows that are still open at shutdown, separately from the closed ones."""
        raise NotImplementedError

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._one_step_at_a_time:
            self._finish_tick()
            self._take(self.clock.advance(batch_df, batch_id), batch_df)

    def idle(self, now: datetime) -> None:
        with self._one_step_at_a_time:
            self._finish_tick()
            # A partially failed micro-batch must be retried before the next tick.
            if self.open.has(self.clock.last().number):
                self._take(self.clock.tick(now), None)

    def finish(self) -> None:
        with self._one_step_at_a_time:
            if (commit_id := self.open.latest()) is not None:
                self.flush(self.open.read(commit_id), commit_id)

    def _finish_tick(self) -> None:
        if (last_step := self.clock.last()).is_tick:
            self._take(last_step, None)

    def _take(self, step: ClockStep, messages: DataFrame | None) -> None:
        """Apply a clock step. The open-window aggregates are written last and serve as its commit marker."""
        if self.open.has(step.number):
            return
        aggregates = self.open.read_latest(before=step.number)
        if messages is not None:
            self.set_late_aside(messages, step)
            aggregates = materialize(
                self.add_up(aggregates, messages.where(~step.is_late()))
            )
        if step.now_closed != step.was_closed:
            is_closed = col("window_start") < step.now_closed
            start_ts = max(step.first_arrival, step.was_closed or step.first_arrival)
            if start_ts < step.now_closed:
                self.close(
                    aggregates.where(is_closed),
                    start_ts,
                    step.now_closed - timedelta(seconds=1),
                    step.number,
                )
            aggregates = aggregates.where(~is_closed)
        self.open.write(aggregates, step.number)
