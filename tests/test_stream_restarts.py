"""Batch boundaries, restarts and failures must not change a streaming job's final output."""

from datetime import UTC, datetime

import pytest

from shoplens.plans import streams_sql
from shoplens.sources import topic
from shoplens.sources.tables import Shop
from shoplens.streaming.dedup import DedupJob
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def pauses(data_dir) -> list[datetime]:
    """Return the midpoints of the topic's busiest minute and of an hour that raises an alert."""
    peak_minute_sql = "SELECT mode(date_trunc('minute', arrived_at::TIMESTAMP)) + INTERVAL 30 SECOND FROM user_activity"
    alert_hour_sql = f"SELECT max(hour_start) + INTERVAL 30 MINUTE FROM ({streams_sql.DEMAND_ALERTS})"
    return sorted(
        run_sql(sql, data_dir)[1][0][0].replace(tzinfo=UTC)
        for sql in (peak_minute_sql, alert_hour_sql)
    )


def test_replay_handles_unordered_multi_file_archive(spark, small_data_dir, folder):
    Shop(spark, small_data_dir)["user_activity"].repartition(5).write.parquet(
        f"{folder}/archive"
    )
    job = DedupJob(spark, f"{folder}/job").run(
        topic.TopicArchive(spark, f"{folder}/archive").replay()
    )
    assert_matches_sql(
        job.result(), streams_sql.DEDUPLICATED_STREAM_EVENTS, small_data_dir
    )


def test_large_archive_is_replayed_in_multiple_batches(
    spark, data_dir, folder, monkeypatch
):
    monkeypatch.setattr(
        topic, "REPLAY_BYTES_PER_CORE", 150_000 // spark.sparkContext.defaultParallelism
    )
    job = DedupJob(spark, folder).run(Shop(spark, data_dir).topic().replay())
    assert job.events.latest() >= 3
    assert_matches_sql(job.result(), streams_sql.DEDUPLICATED_STREAM_EVENTS, data_dir)


def test_explicit_pauses_add_to_size_based_batch_boundaries(
    spark, data_dir, pauses, monkeypatch
):
    monkeypatch.setattr(
        topic, "REPLAY_BYTES_PER_CORE", 150_000 // spark.sparkContext.defaultParallelism
    )
    archive = Shop(spark, data_dir).topic()
    stages = [stage for stage, _ in archive.stages(pauses)]
    assert stages == sorted(stages) and set(stages) == {0, 1, 2}
    assert len(stages) == len(list(archive.replay())) + 2 > 3
