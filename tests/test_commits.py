from pathlib import Path
from types import SimpleNamespace

import pytest

from shoplens import workspace
from shoplens.sources import commits
from shoplens.sources.commits import CommitLog, UpsertTable
from tests.support import collect_sorted_rows

SCHEMA = "key int, value int"


def test_commits_are_idempotent_and_visible_only_when_complete(spark, folder):
    log = CommitLog(spark, folder, "id bigint")
    assert log.read_all().count() == log.read_latest().count() == 0
    log.write(spark.range(1), 0)
    log.write(spark.range(50), 0)
    log.write(spark.range(1, 3), 3)
    Path(log.folder(4), "write_attempt=lost").mkdir(parents=True)
    Path(log.folder(4), "write_attempt=lost/part-0.parquet").write_text(
        "made-up remains of an interrupted write"
    )
    assert collect_sorted_rows(log.read_all()) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(log.read_latest(before=3)) == [(0,)]
    assert log.write(spark.range(9, 10)) == 4
    assert collect_sorted_rows(log.read_latest()) == [(9,)]


def test_parallel_listing_skips_incomplete_commits(spark, folder, monkeypatch):
    monkeypatch.setattr(commits, "PARALLEL_LISTINGS", 2)
    log = CommitLog(spark, folder, "id bigint")
    for commit_id in (0, 1, 3, 4):
        log.write(spark.range(commit_id, commit_id + 1, numPartitions=1), commit_id)
    spark.range(1).write.parquet(f"{log.folder(2)}/write_attempt=lost")
    assert collect_sorted_rows(log.read_all()) == [(0,), (1,), (3,), (4,)]


def test_upsert_table_matches_reference_dict_across_compactions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(commits, "MERGE_FAN_IN", 3)
    table = UpsertTable(spark, folder, SCHEMA, ["key"])
    snapshots = [{}]
    for commit_id in range(11):
        changes = (
            {commit_id % 4: commit_id, 100 + commit_id: None} if commit_id != 5 else {}
        )
        table.upsert(spark.createDataFrame(list(changes.items()), SCHEMA).coalesce(1))
        snapshots.append(snapshots[-1] | changes)
    for commit_id, snapshot in enumerate(snapshots):
        assert dict(collect_sorted_rows(table.read(before=commit_id))) == snapshot
    assert {Path(path).parents[2].name for path in table.read().inputFiles()} == {
        "commit=8",
        "commit=9",
        "commit=10",
    }
    assert collect_sorted_rows(
        table.read(matching=spark.createDataFrame([(2,), (2,), (50,)], "key int"))
    ) == [(2, 10)]


def test_key_lookup_prunes_unrelated_buckets(spark, folder):
    table = UpsertTable(spark, folder, SCHEMA, ["key"])
    table.upsert(spark.range(200).selectExpr("int(id) AS key", "int(id) AS value"))
    target_bucket = table.log.read(0).filter("key = 7").first().bucket
    for path in Path(folder).rglob("*.parquet"):
        if path.parent.name != f"bucket={target_bucket}":
            path.write_text("made-up damage")
    assert collect_sorted_rows(table.read(matching=spark.range(7, 8).toDF("key"))) == [
        (7, 7)
    ]


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    first, second = (workspace.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second and first.startswith(workspace.shared_root(spark))


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
