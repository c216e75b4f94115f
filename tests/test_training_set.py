import uuid
from pathlib import Path

import pytest

from shoplens.jobs.training_set import build_training_set, append_batch, read_batches
from shoplens.sources.tables import Shop
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def shop(spark, small_data_dir):
    return Shop(spark, small_data_dir)


def test_directory_with_unrelated_files_is_not_overwritten(spark, shop, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        build_training_set(spark, shop, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_append_batch_preserves_existing_batches(spark, shop, folder):
    assert append_batch(shop, folder, 1, ["city"], [])
    files = set(Path(folder).rglob("*"))
    assert append_batch(shop, folder, 2, [], ["msrp"])
    assert not append_batch(shop, folder, 1)
    assert files < set(Path(folder).rglob("*"))
    non_null_flags_df = (
        read_batches(spark, folder)
        .selectExpr("batch", "city IS NOT NULL", "msrp IS NOT NULL")
        .distinct()
    )
    assert collect_sorted_rows(non_null_flags_df) == [
        (1, True, False),
        (2, False, True),
    ]
