"""CLI commands for batch jobs and ad hoc queries."""

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from shoplens.cli import commands as shared
from shoplens.cli.commands import (
    DATA_OPTION,
    FOLDER_OPTION,
    TOP_K_OPTION,
    MULTI_LINE_OPTION,
    OUTPUT_OPTION,
    VECTOR_STORE_OPTIONS,
    TARGET_OPTION,
    optional,
    required,
)
from shoplens.jobs import embeddings, file_drops, orders
from shoplens.jobs.events import decode_topic
from shoplens.jobs.labelling import Labeller
from shoplens.jobs.learning import TRAINERS
from shoplens.jobs.lookups import ItemLookup
from shoplens.jobs.phrase_search import PhraseIndex, train_phrase_search
from shoplens.jobs.product_search import DescriptionIndex
from shoplens.jobs.recommendations import publish_recommendations
from shoplens.jobs.refresh import RefreshJob
from shoplens.jobs.reviews import ReviewIndex, ReviewLake
from shoplens.jobs.training_set import (
    DEFAULT_CUSTOMER_GROUPS,
    build_training_set,
    append_batch,
)
from shoplens.models.cell_index import DEFAULT_CELLS
from shoplens.models.factors import DEFAULT_BLOCKS
from shoplens.operators.embeddings import ID_TYPES, ITEM, parse_query_vectors
from shoplens.operators.reviews import LOOKUP_COLUMNS
from shoplens.operators.training import CUSTOMER_FEATURES, PRODUCT_FEATURES
from shoplens.plans import (
    activity,
    events,
    learning,
    recommendations,
    reviews,
    sales,
    streams,
    tables,
    vectors,
)
from shoplens.schemas import EMBEDDING_DIM
from shoplens.sources.database import KeyRanges
from shoplens.sources.label_service import HttpLabelService
from shoplens.sources.lake import Lake
from shoplens.sources.tables import Shop
from shoplens.sources.topic import TopicArchive
from shoplens.sources.vector_store import VectorStore, read_export, write_export

QUERIES = {
    name: function
    for module in (
        activity,
        events,
        learning,
        recommendations,
        reviews,
        sales,
        streams,
        tables,
        vectors,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STORE_OPTIONS = {
    **required("--store", "folder of the vector store"),
    **required("--kind", "its kind", choices=ID_TYPES),
}
DIMENSION_OPTION = optional(
    "--dimension", "numbers per vector", type=int, default=EMBEDDING_DIM
)
KEY_RANGES_OPTION = optional(
    "--ranges", "key ranges to read side by side", type=int, default=4
)
REVIEW_LAKE_OPTION = required("--lake", "folder of the review lake")
CSV_SOURCE_OPTION = required("--source", "headed CSV file, or a folder of them")
CELLS_OPTION = optional(
    "--cells", "cells of the store's index", type=int, default=DEFAULT_CELLS
)
LOOKUP_OPTIONS = {
    **shared.ITEM_STORE_OPTION,
    **CELLS_OPTION,
    **optional("--probes", "cells to search; by default all", type=int),
}
BLOCKS_OPTION = optional(
    "--blocks", "tasks that solve for the vectors", type=int, default=DEFAULT_BLOCKS
)

commands = shared.CommandRegistry()


@commands.add(
    {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        }
    },
    DATA_OPTION,
    OUTPUT_OPTION,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    shared.write_or_show(QUERIES[options.name](spark, options.data), options)


@commands.add(
    required("--source", "folder of the shop's tables, or a jdbc: address"),
    TARGET_OPTION,
    optional(
        "--customer-groups",
        "folders to write; 0 is one per customer",
        type=int,
        default=DEFAULT_CUSTOMER_GROUPS,
    ),
    KEY_RANGES_OPTION,
    shared.CREDENTIAL_OPTIONS,
)
def training_set(spark: SparkSession, options: Namespace) -> None:
    """Join ratings with products and customers, and overwrite the stored training set."""
    is_jdbc = options.source.startswith("jdbc:")
    source = (
        shared.get_database(options.source, options)
        if is_jdbc
        else Shop(spark, options.source)
    )
    build_training_set(
        spark, source, options.target, options.customer_groups or None, options.ranges
    )


@commands.add(
    DATA_OPTION,
    TARGET_OPTION,
    required("--batch", "number of the batch", type=int),
    optional(
        "--customer-features",
        "customer columns to deliver",
        nargs="*",
        default=CUSTOMER_FEATURES,
    ),
    optional(
        "--product-features",
        "product columns to deliver",
        nargs="*",
        default=PRODUCT_FEATURES,
    ),
)
def training_batch(spark: SparkSession, options: Namespace) -> None:
    """Append a training batch with its own feature columns to the existing batches."""
    features = options.customer_features, options.product_features
    append_batch(Shop(spark, options.data), options.target, options.batch, *features)


@commands.add({"model": {"choices": TRAINERS}}, DATA_OPTION, TARGET_OPTION)
def train(spark: SparkSession, options: Namespace) -> None:
    """Fit a model to the shop's tables and save it in a new folder."""
    TRAINERS[options.model](Shop(spark, options.data), options.target)


@commands.add(
    required("--url", "jdbc: address"),
    required("--table", "table to read"),
    TARGET_OPTION,
    optional("--column", "integer column to cut into ranges"),
    optional(
        "--bounds",
        "where the cuts begin and end; no rows are left out",
        type=int,
        nargs=2,
    ),
    KEY_RANGES_OPTION,
    shared.CREDENTIAL_OPTIONS,
)
def extract(spark: SparkSession, options: Namespace) -> None:
    """Extract a database table to Parquet, optionally reading key ranges in parallel."""
    key_ranges = (
        KeyRanges(options.column, options.ranges, options.bounds)
        if options.column
        else None
    )
    shared.get_database(options.url, options).extract(
        spark, options.table, key_ranges, options.target
    )


@commands.add(
    required("--item-file", "item export"),
    required("--user-file", "user export"),
    VECTOR_STORE_OPTIONS,
    DIMENSION_OPTION,
    CELLS_OPTION,
    MULTI_LINE_OPTION,
)
def load_embeddings(spark: SparkSession, options: Namespace) -> int:
    """Overwrite and index both vector stores. Exit with status 1 if a file is rejected."""
    files = (options.item_file, options.user_file)
    stores = shared.get_vector_stores(spark, options)
    reports = embeddings.load_stores(
        *files, *stores, options.dimension, options.cells, options.multi_line
    )
    return int(any(report.abort for report in reports))


@commands.add(CSV_SOURCE_OPTION, STORE_OPTIONS, DIMENSION_OPTION, MULTI_LINE_OPTION)
def upsert_embeddings(spark: SparkSession, options: Namespace) -> None:
    """Upsert an export into a vector store, quarantining invalid lines."""
    export_df = read_export(spark, options.source, options.multi_line)
    embeddings.upsert_store(
        export_df, VectorStore(spark, options.store, options.kind), options.dimension
    )


@commands.add(STORE_OPTIONS, TARGET_OPTION)
def export_embeddings(spark: SparkSession, options: Namespace) -> None:
    """Export a vector store as id,embedding CSV."""
    write_export(VectorStore(spark, options.store, options.kind).read(), options.target)


@commands.add(
    {"codes": {"nargs": "+", "help": "product codes"}},
    LOOKUP_OPTIONS,
    TOP_K_OPTION,
    OUTPUT_OPTION,
)
def similar_items(spark: SparkSession, options: Namespace) -> None:
    """Find the nearest neighbours of the given products. Fail if a product code has no vector."""
    lookup = _build_item_lookup(spark, options)
    codes_df = spark.createDataFrame([(code,) for code in options.codes], "id string")
    unmatched_row = codes_df.join(lookup.items, "id", "left_anti").first()
    if unmatched_row:
        raise SystemExit(f"the item store has no vector for {unmatched_row.id}")
    shared.write_or_show(
        lookup.by_code(codes_df, options.k).orderBy("query_id", "rank"), options
    )


@commands.add(
    {"vector": {"help": "numbers in brackets"}},
    LOOKUP_OPTIONS,
    DIMENSION_OPTION,
    TOP_K_OPTION,
    OUTPUT_OPTION,
)
def nearest_items(spark: SparkSession, options: Namespace) -> None:
    """Find the products nearest to a given vector."""
    raw_df = spark.createDataFrame(
        [(1, options.vector)], "line_no bigint, embedding string"
    )
    query_df = parse_query_vectors(raw_df, options.dimension)
    if query_df.isEmpty():
        raise SystemExit(
            f"the vector must be {options.dimension} finite numbers in brackets"
        )
    shared.write_or_show(
        _build_item_lookup(spark, options)
        .by_vector(query_df, options.k)
        .drop("query_id")
        .orderBy("rank"),
        options,
    )


def _build_item_lookup(spark: SparkSession, options: Namespace) -> ItemLookup:
    num_probes = options.cells if options.probes is None else options.probes
    return ItemLookup(
        VectorStore(spark, options.item_store, ITEM), options.cells, num_probes
    )


@commands.add(
    {"words": {"nargs": "+", "help": "what to look for"}},
    required("--index", "folder written by 'train descriptions'"),
    TOP_K_OPTION,
    OUTPUT_OPTION,
)
def search_products(spark: SparkSession, options: Namespace) -> None:
    """Run a semantic search for a phrase over product descriptions."""
    query_df = spark.createDataFrame(
        [(1, " ".join(options.words))], "id bigint, text string"
    )
    results_df = DescriptionIndex(spark, options.index).search(query_df, options.k)
    shared.write_or_show(results_df.drop("query_id").orderBy("rank"), options)


@commands.add(DATA_OPTION, TARGET_OPTION, OUTPUT_OPTION)
def learn_searches(spark: SparkSession, options: Namespace) -> None:
    """Train the phrase search model on search history and evaluate it on held-out searches."""
    shop = Shop(spark, options.data)
    train_phrase_search(shop["products"], shop["product_searches"], options.target)
    shared.write_or_show(PhraseIndex(spark, options.target).quality(), options)


@commands.add(
    {"words": {"nargs": "+"}},
    required("--index", "folder made by learn-searches"),
    TOP_K_OPTION,
    OUTPUT_OPTION,
)
def answer_search(spark: SparkSession, options: Namespace) -> None:
    """Search products by phrase, including terms that appear only in search history."""
    query_df = spark.createDataFrame(
        [(1, " ".join(options.words))], "search_id bigint, phrase string"
    )
    results_df = PhraseIndex(spark, options.index).answer(query_df, options.k)
    shared.write_or_show(results_df.drop("search_id").orderBy("rank"), options)


@commands.add(DATA_OPTION, VECTOR_STORE_OPTIONS, TARGET_OPTION, TOP_K_OPTION)
def recommend(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the published recommendations for all customers."""
    item_store, user_store = shared.get_vector_stores(spark, options)
    publish_recommendations(
        Shop(spark, options.data),
        user_store.read(),
        item_store.read(),
        options.target,
        options.k,
    )


@commands.add(
    DATA_OPTION,
    FOLDER_OPTION,
    VECTOR_STORE_OPTIONS,
    TARGET_OPTION,
    DIMENSION_OPTION,
    TOP_K_OPTION,
    BLOCKS_OPTION,
)
def refresh(spark: SparkSession, options: Namespace) -> None:
    """Retrain, reload the vector stores and publish recommendations. Rerun with the same folder to resume."""
    shop = Shop(spark, options.data)
    stores = shared.get_vector_stores(spark, options)
    RefreshJob(
        shop,
        options.folder,
        *stores,
        options.target,
        options.dimension,
        k=options.k,
        blocks=options.blocks,
    ).run()


@commands.add(required("--source", "Parquet dataset of raw messages"), TARGET_OPTION)
def decode_messages(spark: SparkSession, options: Namespace) -> None:
    """Decode stored messages into a typed table, quarantining malformed ones."""
    decode_topic(TopicArchive(spark, options.source).read(), options.target)


@commands.add(shared.LAKE_OPTIONS)
def compact_lake(spark: SparkSession, options: Namespace) -> None:
    """Remove duplicate records left by a failed stream. Restarting the stream also removes them."""
    Lake(spark, options.lake, options.compression).compact()


@commands.add(
    DATA_OPTION,
    required("--dumps", "folder of the daily order dumps"),
    required("--days", "dates to load", type=date.fromisoformat, nargs="+"),
    TARGET_OPTION,
)
def ingest_dumps(spark: SparkSession, options: Namespace) -> None:
    """Load the order dumps for the given dates into the sales table."""
    orders.ingest_dumps(
        Shop(spark, options.data), options.dumps, options.days, options.target
    )


@commands.add(
    required("--source", "JSON Lines file, or a folder of them"), REVIEW_LAKE_OPTION
)
def ingest_reviews(spark: SparkSession, options: Namespace) -> None:
    """Ingest a batch of reviews and merge it into the current reviews."""
    ReviewLake(spark, options.lake).ingest(options.source)


@commands.add(
    REVIEW_LAKE_OPTION,
    required("--url", "address of the labelling service"),
    optional(
        "--key-variable",
        "name of the executors' environment variable that holds the service's key",
    ),
    optional(
        "--parallel-calls", "calls to have under way at once", type=int, default=8
    ),
)
def label_reviews(spark: SparkSession, options: Namespace) -> None:
    """Send unlabelled review texts to an external labelling service and store the responses."""
    service = HttpLabelService(options.url, options.key_variable)
    reviews_df = ReviewLake(spark, options.lake).current()
    Labeller(spark, options.lake).request(
        reviews_df, service, service.name, options.parallel_calls
    )


@commands.add(REVIEW_LAKE_OPTION, TARGET_OPTION)
def publish_reviews(spark: SparkSession, options: Namespace) -> None:
    """Publish labelled reviews to the lookup index, including those labelled by the service."""
    reviews_df = ReviewLake(spark, options.lake).current()
    ReviewIndex(spark, options.target).publish(
        Labeller(spark, options.lake).complete(reviews_df)
    )


@commands.add(
    {
        "by": {"choices": LOOKUP_COLUMNS},
        "value": {"help": "a review id, a sentiment or a product code"},
    },
    required("--index", "where the reviews were published"),
    OUTPUT_OPTION,
)
def lookup_reviews(spark: SparkSession, options: Namespace) -> None:
    """Look up published reviews."""
    shared.write_or_show(
        ReviewIndex(spark, options.index).lookup(options.by, options.value), options
    )


@commands.add(CSV_SOURCE_OPTION, TARGET_OPTION, MULTI_LINE_OPTION)
def count_votes(spark: SparkSession, options: Namespace) -> None:
    """Aggregate the per-city vote files into a results CSV."""
    file_drops.count_vote_files(
        spark, options.source, options.target, options.multi_line
    )


@commands.add(CSV_SOURCE_OPTION, TARGET_OPTION, MULTI_LINE_OPTION)
def summarize_trips(spark: SparkSession, options: Namespace) -> None:
    """Clean trip files and write route statistics as Parquet, partitioned by city."""
    file_drops.summarize_trip_files(
        spark, options.source, options.target, options.multi_line
    )
