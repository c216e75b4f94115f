import pytest

from shoplens import cli
from shoplens.jobs.training_set import read_training_set
from shoplens.operators.events import decode_browse_events
from shoplens.plans import reviews_sql, tables_sql
from shoplens.sources.files import write_json
from shoplens.sources.tables import Shop
from shoplens.sources.topic import FolderTopic
from shoplens.streaming.metrics import ArrivalMetricsJob
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def shop(spark, small_data_dir):
    return Shop(spark, small_data_dir)


def run(command: str) -> None:
    assert cli.main(command.split()) == 0


def test_every_command_prints_help(capsys):
    for command in (*cli.batch.commands, *cli.streams.commands):
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.run.__name__.replace("_", "-"), "--help"])
        assert command.run.__doc__.split()[0] in capsys.readouterr().out


def test_query_and_training_set_commands_match_reference_sql(spark, shop, folder):
    run(f"query product_catalog --data {shop.folder} --output {folder}/catalog")
    assert_matches_sql(
        spark.read.parquet(f"{folder}/catalog"), tables_sql.PRODUCT_CATALOG, shop.folder
    )
    run(
        f"training-set --source {shop.folder} --target {folder}/training --customer-groups 2"
    )
    assert_matches_sql(
        read_training_set(spark, f"{folder}/training"),
        tables_sql.TRAINING_SET,
        shop.folder,
    )


def test_published_purchases_are_counted_in_arrival_metrics(spark, shop, folder):
    run(f"publish-purchases --data {shop.folder} --topic {folder}/topic")
    run(f"stream-arrival-metrics --topic {folder}/topic --folder {folder}/metrics")
    published_count = FolderTopic(spark, f"{folder}/topic").read().count()
    assert collect_sorted_rows(
        ArrivalMetricsJob(spark, f"{folder}/metrics").result(), "purchase"
    ) == [(published_count,)]


def test_ingest_publish_and_lookup_reviews_end_to_end(spark, shop, folder):
    write_json(shop["reviews"], f"{folder}/delivery")
    run(f"ingest-reviews --source {folder}/delivery --lake {folder}/lake")
    run(f"publish-reviews --lake {folder}/lake --target {folder}/index")
    run(
        f"lookup-reviews sentiment mixed --index {folder}/index --output {folder}/found"
    )
    expected_sql = (
        f"SELECT * FROM ({reviews_sql.LOOKUP_ENTRIES}) WHERE lookup_value = 'mixed'"
    )
    assert_matches_sql(spark.read.parquet(f"{folder}/found"), expected_sql, shop.folder)
