"""Load, export, index and search the vector stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplens.functions.vectors import parse_vector
from shoplens.jobs.embeddings import upsert_store
from shoplens.jobs.lookups import ItemLookup
from shoplens.models.cell_index import DEFAULT_CELLS, CellIndex
from shoplens.operators.catalog import enrich_with_catalog
from shoplens.operators.embeddings import (
    ID_TYPES,
    ITEM,
    USER,
    parse_exported_vectors,
    union_item_and_user_rows,
    filter_exports_by_kind,
    parse_query_vectors,
)
from shoplens.operators.events import VIEW, decode_product_actions
from shoplens.operators.model_health import compare_embedding_versions
from shoplens.operators.search import (
    DEFAULT_TOP_K,
    DEFAULT_PROBES,
    ApproximateSearch,
    ExactSearch,
    to_queries,
)
from shoplens.sources.files import read_csv
from shoplens.sources.tables import Shop
from shoplens.sources.vector_store import EXPORT_SCHEMA, VectorStore, write_export
from shoplens.workspace import materialize, create_scratch_folder


def similar_items(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each product's ``k`` nearest neighbours, excluding itself, with names and scores."""
    shop = Shop(spark, data_dir)
    enriched_df = enrich_with_catalog(
        ExactSearch(shop["item_emb"]).similar(k=k), shop["products"]
    )
    return enriched_df.select(
        "query_id", "rank", "product_code", "product_name", "distance", "score"
    )


def items_for_user(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` nearest products for each stored user vector."""
    shop = Shop(spark, data_dir)
    neighbours = ExactSearch(shop["item_emb"]).nearest(to_queries(shop["user_emb"]), k)
    return neighbours.withColumnRenamed("query_id", "user_id")


def query_vector_search(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` nearest products for each vector parsed from the user export, regardless of its id."""
    shop = Shop(spark, data_dir)
    queries = parse_query_vectors(
        filter_exports_by_kind(shop["embedding_exports"], USER)
    )
    return (
        ExactSearch(shop["item_emb"])
        .nearest(queries, k)
        .withColumnRenamed("query_id", "line_no")
    )


def ivf_partition(
    spark: SparkSession, data_dir: str, cells: int = DEFAULT_CELLS, seed: int = 42
) -> DataFrame:
    """Build, save and reload both stores' cosine IVF indexes; return each vector's cell, centroid and distance."""
    shop = Shop(spark, data_dir)
    index_dir = create_scratch_folder(spark, "indexes")

    def build_cell_assignments(kind: str) -> DataFrame:
        CellIndex.build(shop[f"{kind}_emb"], cells, seed).save(f"{index_dir}/{kind}")
        index = CellIndex.load(spark, f"{index_dir}/{kind}", ID_TYPES[kind])
        return index.members.join(index.centroid_table(), "cell").select(
            "id", "cell", "centroid", "distance"
        )

    return union_item_and_user_rows(spark, build_cell_assignments)


def ivf_search(
    spark: SparkSession,
    data_dir: str,
    cells: int = DEFAULT_CELLS,
    probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """About the five nearest products of every user, from the nearest cells of an index only."""
    shop = Shop(spark, data_dir)
    neighbours = ApproximateSearch.over(shop["item_emb"], cells).nearest(
        to_queries(shop["user_emb"]), probes=probes
    )
    return neighbours.withColumnRenamed("query_id", "user_id")


def approx_similar_items(
    spark: SparkSession,
    data_dir: str,
    cells: int = DEFAULT_CELLS,
    probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """Return each product's five approximate nearest neighbours, excluding itself. More ``probes`` improve recall."""
    return ApproximateSearch.over(Shop(spark, data_dir)["item_emb"], cells).similar(
        probes=probes
    )


def ivf_recall_report(
    spark: SparkSession, data_dir: str, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Report recall and the fraction of items scanned for each probe count, across all users."""
    shop = Shop(spark, data_dir)
    return ApproximateSearch.over(shop["item_emb"], cells).recall_report(
        to_queries(shop["user_emb"])
    )


def saved_index_lookup(
    spark: SparkSession,
    data_dir: str,
    cells: int = DEFAULT_CELLS,
    probes: int = DEFAULT_PROBES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Upsert the export into an item store, then use its saved index to find items similar to each viewed product."""
    shop = Shop(spark, data_dir)
    store = VectorStore(spark, create_scratch_folder(spark, "items"), ITEM)
    store.replace(shop["item_emb"])
    store.index(cells)
    upsert_store(filter_exports_by_kind(shop["embedding_exports"], ITEM), store)
    return ItemLookup(store, cells, probes).answers(
        decode_product_actions(shop.messages(), VIEW).select("product_code"), k
    )


def embedding_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the embedding export, keeping the last valid line for each id."""
    exports = Shop(spark, data_dir)["embedding_exports"]
    return union_item_and_user_rows(
        spark, lambda kind: parse_exported_vectors(exports, kind)
    )


def embedding_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into copies of both stores and return the merged rows with each id's outcome."""
    shop = Shop(spark, data_dir)
    store_dir = create_scratch_folder(spark, "stores")

    def upsert_export(kind: str) -> DataFrame:
        store = VectorStore(spark, f"{store_dir}/{kind}", kind)
        store.replace(shop[f"{kind}_emb"])
        return upsert_store(
            filter_exports_by_kind(shop["embedding_exports"], kind), store
        )

    return union_item_and_user_rows(spark, upsert_export)


def embedding_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both stores to CSV and read the embeddings back as text and as parsed vectors."""
    shop = Shop(spark, data_dir)
    export_dir = create_scratch_folder(spark, "exports")

    def export_and_reload(kind: str) -> DataFrame:
        write_export(shop[f"{kind}_emb"], f"{export_dir}/{kind}")
        export_df = read_csv(
            spark, f"{export_dir}/{kind}", EXPORT_SCHEMA, multi_line=True
        ).toDF("id", "embedding_text")
        return export_df.withColumn("embedding", parse_vector(col("embedding_text")))

    return union_item_and_user_rows(spark, export_and_reload)


def model_version_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exported item vectors with those currently served."""
    shop = Shop(spark, data_dir)
    return compare_embedding_versions(
        shop["item_emb"],
        materialize(parse_exported_vectors(shop["embedding_exports"], ITEM)),
    )
