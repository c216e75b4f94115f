"""CLI commands that publish to a topic or run a streaming job."""

import signal
import threading
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.cli import commands as shared
from shoplens.cli.commands import (
    DATA_OPTION,
    FOLDER_OPTION,
    ITEM_STORE_OPTION,
    TOP_K_OPTION,
    optional,
    required,
)
from shoplens.jobs import orders
from shoplens.operators.embeddings import (
    ITEM,
    validate_export_lines,
    get_latest_valid_lines,
)
from shoplens.operators.metrics import TOP_PRODUCTS
from shoplens.sources.files import stream_csv
from shoplens.sources.tables import Shop
from shoplens.sources.topic import FolderTopic, KafkaTopic
from shoplens.sources.vector_store import VectorStore, read_export
from shoplens.streaming.consumers import LandingJob
from shoplens.streaming.dedup import DedupJob
from shoplens.streaming.enrichment import EnrichmentJob
from shoplens.streaming.job import StreamJob
from shoplens.streaming.metrics import ArrivalMetricsJob, EventTimeMetricsJob
from shoplens.streaming.outages import OUTAGE_THRESHOLD_MINUTES, OutageMonitorJob
from shoplens.streaming.recommendations import CartJob, ReleaseRegistry, SimilarItemsJob
from shoplens.streaming.sales import DemandAlertsJob, HourlySalesJob, StockAlertsJob
from shoplens.streaming.votes import VoteTallyJob

TOPIC_OPTIONS = {
    **required("--topic", "name of a Kafka topic, or a folder that stands in for one"),
    **optional("--kafka", "Kafka bootstrap servers"),
}
INTERVAL_OPTION = optional(
    "--interval", "keep running, with a micro-batch this often, such as '30 seconds'"
)
CONSUMER_OPTIONS = {
    **TOPIC_OPTIONS,
    **FOLDER_OPTION,
    **INTERVAL_OPTION,
    **optional(
        "--from-start",
        "a new Kafka reader starts at the earliest offsets",
        action="store_true",
    ),
}
WATERMARK_DELAY_OPTION = optional(
    "--disorder",
    "how far the topic's partitions may lag each other",
    default="10 seconds",
)
WINDOW_OPTIONS = {
    **optional("--minutes", "length of a window", type=int, default=1),
    **optional("--top", "products to list per window", type=int, default=TOP_PRODUCTS),
}
OUTAGE_THRESHOLD_OPTION = optional(
    "--silence-minutes",
    "how long a silence makes an outage",
    type=int,
    default=OUTAGE_THRESHOLD_MINUTES,
)

commands = shared.CommandRegistry()


@commands.add(DATA_OPTION, TOPIC_OPTIONS)
def publish_purchases(spark: SparkSession, options: Namespace) -> None:
    """Publish the sold order lines as purchase events keyed by customer."""
    orders.publish_purchases(Shop(spark, options.data), _build_topic(spark, options))


@commands.add(
    CONSUMER_OPTIONS,
    DATA_OPTION,
    shared.VECTOR_STORE_OPTIONS,
    shared.LAKE_OPTIONS,
    TOP_K_OPTION,
    optional(
        "--rewind",
        "forget the saved position and replay the topic into the same lake",
        action="store_true",
    ),
)
def stream_enrich(spark: SparkSession, options: Namespace) -> None:
    """Enrich browse events with recommendations and catalog data, and write them to the lake."""
    stores = shared.get_vector_stores(spark, options)
    shop = Shop(spark, options.data)
    job = EnrichmentJob(
        shop, options.folder, options.lake, stores, options.k, options.compression
    )
    if options.rewind:
        job.rewind()
    _run_streaming_job(
        job,
        _build_topic(spark, options, options.from_start or options.rewind).stream(),
        options.interval,
    )


@commands.add(CONSUMER_OPTIONS)
def stream_land(spark: SparkSession, options: Namespace) -> None:
    """Land the raw messages as Parquet."""
    _consume_topic(LandingJob(spark, options.folder), options)


@commands.add(CONSUMER_OPTIONS, WATERMARK_DELAY_OPTION, WINDOW_OPTIONS)
def stream_arrival_metrics(spark: SparkSession, options: Namespace) -> None:
    """Append counts and top products to CSV as each arrival-time window closes."""
    _consume_topic(
        ArrivalMetricsJob(
            spark, options.folder, options.disorder, options.minutes, options.top
        ),
        options,
    )


@commands.add(
    CONSUMER_OPTIONS, WATERMARK_DELAY_OPTION, WINDOW_OPTIONS, OUTAGE_THRESHOLD_OPTION
)
def stream_outage_watch(spark: SparkSession, options: Namespace) -> None:
    """Write the arrival metrics, and notices when the topic falls silent and when it returns."""
    settings = options.disorder, options.minutes, options.top, options.silence_minutes
    _consume_topic(OutageMonitorJob(spark, options.folder, *settings), options)


@commands.add(CONSUMER_OPTIONS, WINDOW_OPTIONS)
def stream_event_time_metrics(spark: SparkSession, options: Namespace) -> None:
    """Maintain metrics per event-time window, updating windows as late events arrive."""
    _consume_topic(
        EventTimeMetricsJob(spark, options.folder, options.minutes, options.top),
        options,
    )


@commands.add(CONSUMER_OPTIONS, WATERMARK_DELAY_OPTION)
def stream_dedup(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate events, dropping those whose id was seen in the preceding hour."""
    _consume_topic(
        DedupJob(spark, options.folder, options.disorder, with_payload=True), options
    )


@commands.add(CONSUMER_OPTIONS, DATA_OPTION, WATERMARK_DELAY_OPTION)
def stream_sales(spark: SparkSession, options: Namespace) -> None:
    """Aggregate hourly units and revenue by region and category."""
    _consume_topic(
        HourlySalesJob(Shop(spark, options.data), options.folder, options.disorder),
        options,
    )


@commands.add(CONSUMER_OPTIONS, DATA_OPTION, WATERMARK_DELAY_OPTION)
def stream_demand_alerts(spark: SparkSession, options: Namespace) -> None:
    """Alert when a category's purchases in a region have risen three hours in a row."""
    _consume_topic(
        DemandAlertsJob(Shop(spark, options.data), options.folder, options.disorder),
        options,
    )


@commands.add(CONSUMER_OPTIONS, DATA_OPTION)
def stream_stock_alerts(spark: SparkSession, options: Namespace) -> None:
    """Alert once per product when purchases reduce its stock to ten units."""
    _consume_topic(StockAlertsJob(Shop(spark, options.data), options.folder), options)


@commands.add(CONSUMER_OPTIONS, ITEM_STORE_OPTION, TOP_K_OPTION)
def stream_carts(spark: SparkSession, options: Namespace) -> None:
    """Maintain recommendations based on each customer's cart contents."""
    _consume_topic(
        CartJob(
            VectorStore(spark, options.item_store, ITEM).read(),
            options.folder,
            options.k,
        ),
        options,
    )


@commands.add(
    required("--source", "id,embedding CSV export"),
    required("--model", "its name"),
    ITEM_STORE_OPTION,
)
def release_model(spark: SparkSession, options: Namespace) -> None:
    """Deploy an item export's valid lines as the active model for stream-similar-items. No restart is needed."""
    vectors_df = get_latest_valid_lines(
        validate_export_lines(read_export(spark, options.source), ITEM)
    )
    ReleaseRegistry(VectorStore(spark, options.item_store, ITEM)).deploy(
        options.model, vectors_df
    )


@commands.add(CONSUMER_OPTIONS, ITEM_STORE_OPTION, TOP_K_OPTION)
def stream_similar_items(spark: SparkSession, options: Namespace) -> None:
    """Find similar items for each browse event, using the model that was active at its arrival time."""
    registry = ReleaseRegistry(VectorStore(spark, options.item_store, ITEM))
    _consume_topic(SimilarItemsJob(registry, options.folder, options.k), options)


@commands.add(
    required("--source", "folder that vote files arrive in"),
    FOLDER_OPTION,
    INTERVAL_OPTION,
    shared.MULTI_LINE_OPTION,
)
def stream_votes(spark: SparkSession, options: Namespace) -> None:
    """Maintain running vote totals from incoming vote files."""
    stream_df = stream_csv(spark, options.source, schemas.VOTES, options.multi_line)
    _run_streaming_job(VoteTallyJob(spark, options.folder), stream_df, options.interval)


def _build_topic(
    spark: SparkSession, options: Namespace, from_start: bool = False
) -> KafkaTopic | FolderTopic:
    if options.kafka:
        return KafkaTopic(spark, options.kafka, options.topic, from_start=from_start)
    return FolderTopic(spark, options.topic)


def _consume_topic(job: StreamJob, options: Namespace) -> None:
    _run_streaming_job(
        job,
        _build_topic(job.spark, options, options.from_start).stream(),
        options.interval,
    )


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, trigger_interval: str | None
) -> None:
    """Process the available data and stop or, given a trigger interval, run until SIGINT or SIGTERM."""
    if trigger_interval is None:
        job.run([stream_df])
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.run_until(stop_event, stream_df, trigger_interval)
