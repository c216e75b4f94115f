"""Test streaming job output after each small batch of synthetic messages."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from threading import Event, Timer

import pytest
from pyspark.errors import StreamingQueryException

from shoplens import schemas
from shoplens.operators.events import CART_ADD, PURCHASE, VIEW
from shoplens.sources.files import stream_csv
from shoplens.sources.topic import FolderTopic, from_kafka_records
from shoplens.streaming.consumers import Consumer, LandingJob
from shoplens.streaming.dedup import DedupJob
from shoplens.streaming.metrics import ArrivalMetricsJob, EventTimeMetricsJob
from shoplens.streaming.outages import OutageMonitorJob
from shoplens.streaming.recommendations import CartJob
from shoplens.streaming.sales import DemandAlertsJob, HourlySalesJob, StockAlertsJob
from shoplens.streaming.votes import VoteTallyJob
from tests.support import (
    NOON,
    make_action_event,
    make_timestamp,
    make_browsing_event,
    fail,
    inject_failure_after_write,
    make_message,
    collect_sorted_rows,
    settings,
    table,
)


class StreamHarness:
    """Appends ``(payload, arrival)`` pairs to a topic and runs a job until it has processed them."""

    def __init__(self, spark, path):
        self.topic = FolderTopic(spark, path)
        self.offset = 0

    def append(self, *messages):
        rows = [
            make_message(self.offset + n, *message)
            for n, message in enumerate(messages)
        ]
        self.offset += len(rows)
        df = self.topic.spark.createDataFrame(rows, schemas.MESSAGES)
        df.repartition(1).write.mode("append").parquet(self.topic.path)

    def __call__(self, job, *messages):
        self.append(*messages)
        job.catch_up(self.topic.stream())


@pytest.fixture
def feed(spark, folder):
    return StreamHarness(spark, f"{folder}/topic")


def read_csv_lines(log) -> list[str]:
    """Return the sorted data lines of a log's CSV files, with the date stripped from timestamps."""
    lines = [
        line
        for path in Path(log.path).rglob("*.csv")
        for line in path.read_text().splitlines()[1:]
    ]
    return sorted(line.replace("2026-03-02 ", "") for line in lines)


def test_closed_windows_are_appended_and_open_window_is_stored_separately(
    spark, folder, feed
):
    job = ArrivalMetricsJob(spark, folder)
    feed(
        job,
        (make_action_event(VIEW, "A"), make_timestamp(0, 5)),
        ("junk", make_timestamp(0, 6)),
        (make_action_event(VIEW, "B"), make_timestamp(5)),
    )
    idle_lines = [
        f'12:0{minute}:00,12:0{minute + 1}:00,0,0,0,0,"",""' for minute in range(1, 5)
    ]
    assert read_csv_lines(job.closed) == [
        "12:00:00,12:01:00,1,1,0,0,A,A(1)",
        *idle_lines,
    ]
    assert collect_sorted_rows(job.skipped.read_all()) == [
        (make_timestamp(0), "bad_json", 1)
    ]
    job.finish()
    assert read_csv_lines(job.partial) == ["12:05:00,12:06:00,1,1,0,0,B,B(1)"]

    job = ArrivalMetricsJob(spark, folder)
    feed(
        job,
        (make_action_event(VIEW, "A"), make_timestamp(5, 59.999999)),
        (make_action_event(VIEW, ' a,"b"\r\n'), make_timestamp(6)),
        (None, make_timestamp(7)),
    )
    job.finish()
    assert "12:05:00,12:06:00,2,2,0,0,B,B(1); A(1)" in read_csv_lines(job.closed)
    assert job.partial.read_latest().count() == 0
    top_products = collect_sorted_rows(job.result(), "window_start", "top_product")
    assert top_products[5:] == [
        (make_timestamp(5), "B"),
        (make_timestamp(6), ' a,"b"\r\n'),
        (make_timestamp(7), ""),
    ]
    assert all(
        path.read_text().startswith("window_start,window_end,")
        for path in Path(job.closed.path).rglob("*.csv")
    )


def test_live_job_closes_idle_windows_by_wall_clock(spark, folder, feed):
    job = ArrivalMetricsJob(spark, folder, minutes=60, top=1)
    stop = Event()
    arrival_time = datetime.now() - timedelta(hours=3)
    feed(job, *[(make_action_event(VIEW, code), arrival_time) for code in "ABB"])
    close_windows = job.idle
    job.idle = lambda now: (close_windows(now), stop.set())
    timeout_timer = Timer(60, stop.set)
    timeout_timer.start()
    with settings(spark, {"spark.sql.streaming.noDataProgressEventInterval": "500"}):
        job.run_until(stop, feed.topic.stream(), "1 second")
    timeout_timer.cancel()
    closed_windows = collect_sorted_rows(
        job.closed.read_all().fillna(""),
        "window_start",
        "total_events",
        "top_5_products",
    )
    assert [row[1:] for row in closed_windows[:3]] == [(3, "B(2)"), (0, ""), (0, "")]


def test_outage_alerts_alternate_and_failed_idle_tick_is_recovered_first(
    spark, folder, feed, monkeypatch
):
    def new_job():
        return OutageMonitorJob(spark, folder, silence_minutes=2)

    feed(job := new_job(), ({}, make_timestamp(0)), ("junk", make_timestamp(2)))
    monkeypatch.setattr(job.open, "write", fail)
    with pytest.raises(OSError, match="made-up"):
        job.idle(make_timestamp(6).replace(tzinfo=UTC))
    feed(
        job := new_job(),
        ({}, make_timestamp(5)),
        ({}, make_timestamp(6)),
        ({}, make_timestamp(7)),
    )
    expected = [
        (1, 1, 0, None),
        (0, 0, 1, None),
        (1, 0, 0, None),
        (0, 0, 1, None),
        (0, 0, 2, "down"),
        (0, 0, 3, None),
    ]
    assert collect_sorted_rows(job.result()) == [
        (make_timestamp(minute), *row)
        for minute, row in enumerate([*expected, (1, 1, 0, "up")])
    ]
    assert collect_sorted_rows(job.late.read_all()) == [(0, 2, make_timestamp(5))]
    assert len(read_csv_lines(job.closed)) == 7


def test_running_job_flushes_on_stop(spark, folder, feed):
    job = ArrivalMetricsJob(spark, folder)
    stop = Event()
    feed(job, ({}, make_timestamp(0)))
    stop.set()
    job.run_until(stop, feed.topic.stream(), "1 second")
    assert not spark.streams.active
    assert collect_sorted_rows(job.flushed(), "window_start", "total_events") == [
        (make_timestamp(0), 1)
    ]


def test_messages_are_counted_within_allowed_lateness_and_reported_otherwise(
    spark, folder, feed, caplog
):
    job = ArrivalMetricsJob(spark, folder, disorder="2 minutes")
    feed(job, ({}, make_timestamp(0)), ({}, make_timestamp(4)))
    feed(job, ({}, make_timestamp(2)))
    assert "broke arrival order" not in caplog.text
    feed(job, ({}, make_timestamp(0)))
    assert "broke arrival order" in caplog.text
    job.finish()
    assert collect_sorted_rows(job.result(), "window_start", "total_events") == [
        (make_timestamp(n), 1 - n % 2) for n in range(5)
    ]
    assert collect_sorted_rows(job.late.read_all()) == [(0, 3, make_timestamp(0))]


@pytest.mark.parametrize(
    ("new_job", "handled"),
    [
        (
            lambda shop, folder: DedupJob(shop.spark, folder),
            lambda job: job.result().groupBy().count(),
        ),
        (
            lambda shop, folder: ArrivalMetricsJob(shop.spark, folder),
            lambda job: job.result().select("purchase"),
        ),
        (HourlySalesJob, lambda job: job.result().select("units")),
        (
            lambda shop, folder: DemandAlertsJob(shop, folder, rising_hours=9),
            lambda job: job.recent.read_latest()
            .union(job.open.read_latest())
            .select("units"),
        ),
    ],
    ids=["dedup", "arrival metrics", "hourly sales", "demand alerts"],
)
def test_messages_after_future_timestamp_are_processed_or_reported_as_late(
    tiny_shop, folder, feed, new_job, handled
):
    def make_purchases(*minutes):
        return [
            (
                make_action_event(PURCHASE, "A", event_id=f"e{minute}"),
                make_timestamp(minute),
            )
            for minute in minutes
        ]

    feed(new_job(tiny_shop, folder), *make_purchases(0, 300))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        feed(
            inject_failure_after_write(new_job(tiny_shop, folder)),
            *make_purchases(1, 2),
        )
    feed(job := new_job(tiny_shop, folder), *make_purchases(3, 301))
    job.finish()
    assert sum(count for (count,) in collect_sorted_rows(handled(job))) == 3
    assert collect_sorted_rows(job.late.read_all()) == [
        (0, 2, make_timestamp(1)),
        (0, 3, make_timestamp(2)),
        (0, 4, make_timestamp(3)),
    ]


def test_late_event_updates_its_event_time_window(spark, folder, feed):
    job = EventTimeMetricsJob(spark, folder)
    old_event_time = make_timestamp(-(10**6))
    feed(
        job,
        (make_action_event(VIEW, "A", event_time=old_event_time), make_timestamp(0)),
        (make_action_event(VIEW, "B", event_time=old_event_time), make_timestamp(1)),
    )
    feed(job, ({}, make_timestamp(500)))
    feed(
        job,
        (make_action_event(VIEW, "B", event_time=old_event_time), make_timestamp(900)),
    )
    assert collect_sorted_rows(job.result(), "window_start", "top_5_products") == [
        (old_event_time, "B(2); A(1)"),
        (make_timestamp(500), ""),
    ]


def test_dedup_state_expires_exactly_one_hour_after_id_was_last_seen(
    spark, folder, feed
):
    job = DedupJob(spark, folder, with_payload=True)
    duplicate = {"event_id": "e"}
    feed(
        job,
        (duplicate, make_timestamp(10)),
        (duplicate, make_timestamp(10)),
        ({}, make_timestamp(10)),
        ({"event_id": ""}, make_timestamp(10)),
    )
    feed(job, (duplicate, make_timestamp(20)), (duplicate, make_timestamp(80)))
    feed(
        job,
        (duplicate, make_timestamp(140)),
        (duplicate, make_timestamp(200, 0.000001)),
    )
    assert collect_sorted_rows(job.result(), "msg_offset") == [(0,), (2,), (3,), (7,)]
    assert (7, b'{"event_id": "e"}') in collect_sorted_rows(
        job.result(), "msg_offset", "payload"
    )

    feed.append(({"event_id": "much later"}, make_timestamp(1000)))
    query = job.start(feed.topic.stream())
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_hourly_sales_exclude_purchases_with_duplicate_event_id(
    tiny_shop, folder, feed
):
    job = HourlySalesJob(tiny_shop, folder)
    feed(
        job,
        (make_action_event(VIEW, "A", event_id="e"), make_timestamp(0)),
        (make_action_event(PURCHASE, "A"), make_timestamp(1)),
    )
    feed(
        job,
        (make_action_event(PURCHASE, "A", event_id="e"), make_timestamp(2)),
        (make_action_event(PURCHASE, "?", None), make_timestamp(3)),
    )
    feed(
        job,
        (
            make_action_event(PURCHASE, "A", event_time=make_timestamp(5)),
            make_timestamp(5000),
        ),
    )
    assert collect_sorted_rows(job.result()) == [
        (NOON, "Norway", "Ships", 2, Decimal(5)),
        (NOON, "unknown", "unknown", 1, 0),
    ]


def test_demand_alerts_are_emitted_once_when_hourly_window_closes(
    tiny_shop, folder, feed
):
    def make_purchases(hour):
        return [(make_action_event(PURCHASE, "A"), make_timestamp(60 * hour))] * (
            hour + 1
        )

    job = DemandAlertsJob(tiny_shop, folder)
    feed(
        job,
        *make_purchases(0),
        *make_purchases(1),
        *make_purchases(2),
        *make_purchases(3),
    )
    assert collect_sorted_rows(job.result()) == []
    job.finish()
    assert collect_sorted_rows(job.result()) == [
        ("Norway", "Ships", make_timestamp(180), 4, 1)
    ]
    feed(job, (make_action_event(VIEW, "A"), make_timestamp(240)))
    assert (
        collect_sorted_rows(job.alerts.read_all())
        == collect_sorted_rows(job.result())
        == [("Norway", "Ships", make_timestamp(180), 4, 1)]
    )
    feed(job, *make_purchases(4), *make_purchases(6))
    job.finish()
    assert collect_sorted_rows(job.result(), "hour_start", "base_units") == [
        (make_timestamp(180), 1),
        (make_timestamp(240), 2),
    ]


def test_stock_alert_is_emitted_once_per_product_at_low_stock_threshold(
    tiny_shop, folder, feed
):
    job = StockAlertsJob(tiny_shop, folder)
    feed(
        job, *[(make_action_event(PURCHASE, code), make_timestamp(0)) for code in "A?B"]
    )
    feed(
        job,
        *[(make_action_event(PURCHASE, code), make_timestamp(1)) for code in "BAAA"],
    )
    feed(job, (make_action_event(PURCHASE, "A"), make_timestamp(2)))
    assert collect_sorted_rows(
        job.result(), "product_code", "msg_offset", "remaining"
    ) == [("A", 5, 10), ("B", 2, -1)]


def test_recommendations_update_when_cart_changes(tiny_shop, folder, feed):
    job = CartJob(tiny_shop["item_emb"], folder, k=1)
    feed(
        job,
        *[
            (make_action_event(CART_ADD, code, customer), make_timestamp(0))
            for code, customer in [("A", 1), ("?", 1), ("C", 2), ("C", None)]
        ],
    )
    assert collect_sorted_rows(
        job.result(), "customer", "cart_size", "product_code"
    ) == [(1, 2, "B"), (2, 1, "B")]
    feed(
        job,
        (make_action_event(PURCHASE, "A"), make_timestamp(1)),
        (make_action_event(CART_ADD, "B"), make_timestamp(1)),
    )
    assert collect_sorted_rows(
        job.result(), "customer", "cart_size", "product_code"
    ) == [(1, 2, "A"), (2, 1, "B")]
    feed(job, (make_action_event(PURCHASE, "B"), make_timestamp(2)))
    assert collect_sorted_rows(job.result(), "customer") == [(2,)]


def test_restarted_consumer_does_not_reset_to_latest_offsets(spark, folder, feed):
    feed.append((b"before", make_timestamp(0)))
    for payload in (b"\xff", None):
        job = LandingJob(spark, folder)
        job.subscribe_after(feed.topic.read())
        feed(job, (payload, make_timestamp(1)))
        feed.append((b"while stopped", make_timestamp(1)))
    assert collect_sorted_rows(job.result(), "msg_offset", "payload") == [
        (1, b"\xff"),
        (2, b"while stopped"),
        (3, None),
    ]


@pytest.mark.parametrize(
    "new_job", [LandingJob, Consumer.for_metrics], ids=["landing", "consumer"]
)
def test_failure_between_write_and_checkpoint_creates_no_duplicates(
    spark, folder, feed, new_job
):
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        feed(
            inject_failure_after_write(new_job(spark, folder)), ({}, make_timestamp(0))
        )
    job = new_job(spark, folder)
    feed(job, ({}, make_timestamp(1)))
    assert collect_sorted_rows(job.result(), "msg_offset") == [(0,), (1,)]


def test_run_without_new_messages_writes_nothing(spark, folder, feed):
    job = Consumer.for_recommendations(spark, folder)
    feed(
        job,
        (make_browsing_event("A"), make_timestamp(0)),
        ({}, make_timestamp(0)),
        (None, make_timestamp(0)),
    )
    files = set(Path(job.receipts.path).rglob("*"))
    job.catch_up(feed.topic.stream())
    assert set(Path(job.receipts.path).rglob("*")) == files
    assert collect_sorted_rows(job.progress()) == [(0, 3, 1, 0, 3)]
    assert collect_sorted_rows(job.result(), "msg_offset") == [(0,)]


def test_votes_are_deduplicated_across_files(spark, tmp_path):
    (tmp_path / "files").mkdir()
    batches = [
        ["1,X,R,Ann,P,2026-03-02T12:00:00Z", ",,,Bo,,"],
        ["1,X ,R, Ann,P,2026-03-02T12:00:00Z", ",,,Bo,,"],
    ]
    batches[1] += ["1,X,R,Ann,Q,", "2,X,R, ,P,"]
    for batch_index, lines in enumerate(batches):
        header = "vote_id,city,region,candidate,party,event_time"
        (tmp_path / f"files/{batch_index}.csv").write_text("\n".join([header, *lines]))
        stream = stream_csv(spark, f"{tmp_path}/files", schemas.VOTES)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            inject_failure_after_write(VoteTallyJob(spark, f"{tmp_path}/job")).catch_up(
                stream
            )
        job = VoteTallyJob(spark, f"{tmp_path}/job").run([stream])
    assert collect_sorted_rows(job.result()) == [
        ("R", "Ann", 2, NOON),
        ("unknown", "Bo", 1, None),
    ]


def test_publish_assigns_contiguous_offsets_per_partition(spark, folder):
    topic = FolderTopic(spark, f"{folder}/topic", partitions=2)
    messages_df = spark.createDataFrame(
        [(str(n % 7), b"{}") for n in range(30)], "msg_key string, payload binary"
    )
    assert [topic.publish(messages_df), topic.publish(messages_df)] == [30, 30]
    stored_rows = collect_sorted_rows(
        topic.read(), "partition_id", "msg_offset", "msg_key"
    )
    assert len({(partition, key) for partition, _, key in stored_rows}) == 7
    for partition in range(2):
        offsets = [
            offset
            for partition_id, offset, _ in stored_rows
            if partition_id == partition
        ]
        assert offsets == list(range(len(offsets)))


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        spark.createDataFrame([(b"7", b"{}", "activity", 2, 9, NOON)], schema)
    )
    assert messages_df.dtypes == table(spark, "user_activity").dtypes
    assert collect_sorted_rows(messages_df) == [(2, 9, NOON, "7", b"{}")]
