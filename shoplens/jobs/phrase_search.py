"""Semantic search for shopper queries, including those with terms that do not appear in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    sha2,
)

from shoplens import schemas
from shoplens.functions.hashing import is_held_out
from shoplens.models.phrases import (
    DEFAULT_DIMENSION,
    PhraseEncoder,
    build_product_vectors,
    normalize_text,
)
from shoplens.operators.joins import HotKeys
from shoplens.operators.search import DEFAULT_TOP_K, ExactSearch, to_queries
from shoplens.sources.files import read_parquet
from shoplens.workspace import materialize

SEARCH_RESULTS_SCHEMA = (
    "search_id bigint, rank int, product_code string, product_name string, score double"
)
QUALITY_SCHEMA = "measure string, searches bigint, share double"


class PhraseIndex:
    """Persisted search index: ``products`` holds product vectors and names, and ``terms`` the phrase encoder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def build(
        cls,
        products: DataFrame,
        searches: DataFrame,
        folder: str,
        dimension: int = DEFAULT_DIMENSION,
    ) -> "PhraseIndex":
        """Build an index in a new folder, training on the catalog and the non-holdout searches."""
        index = cls(products.sparkSession, folder)
        names = products.select(col("product_code").alias("id"), "product_name")
        build_product_vectors(products, dimension).join(names, "id").write.parquet(
            f"{folder}/products"
        )
        training = searches.filter(~is_held_out(col("search_id")))
        PhraseEncoder.fit(products, training, index.products(), dimension).save(
            f"{folder}/terms"
        )
        return index

    def products(self) -> DataFrame:
        return read_parquet(
            self.spark,
            f"{self.folder}/products",
            f"{schemas.ITEM_VECTORS}, product_name string",
        )

    def answer(self, searches: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` indexed products for each ``(search_id, phrase)`` containing an ASCII letter.

        Phrases are deduplicated after normalization, so equivalent ones are searched once and share results.
        """
        requests = searches.filter("phrase RLIKE '[A-Za-z]'").select(
            "search_id", normalize_text("phrase").alias("text")
        )
        requests = materialize(requests.withColumn("query_id", sha2("text", 256)))
        phrases = requests.select(col("query_id").alias("id"), "text").distinct()
        queries = materialize(
            to_queries(
                PhraseEncoder.load(self.spark, f"{self.folder}/terms").embed(phrases)
            )
        )
        neighbours = ExactSearch(self.products()).nearest(queries, k)
        names = self.products().selectExpr("id AS product_code", "product_name")
        query_results = materialize(neighbours.join(names, "product_code"))
        results = HotKeys(requests, "query_id").join(
            requests.drop("text"), query_results, ["search_id"]
        )
        return results.select(
            "search_id", "rank", "product_code", "product_name", "score"
        )

    def evaluate(
        self, products: DataFrame, searches: DataFrame, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Write all search results to ``answers`` and holdout metrics to ``quality``, and return the results."""
        self.answer(searches, k).write.parquet(f"{self.folder}/answers")
        results = read_parquet(
            self.spark, f"{self.folder}/answers", SEARCH_RESULTS_SCHEMA
        )
        holdout = searches.filter(is_held_out(col("search_id")))
        _compute_quality_metrics(results, holdout, products).write.parquet(
            f"{self.folder}/quality"
        )
        return results

    def quality(self) -> DataFrame:
        """Read the two quality metrics, each with the number of holdout searches it was computed on.

        ``same_line``: fraction of results in the same product line as a product opened from that search.
        ``named_product``: fraction of product-name searches that return a product with that name.
        """
        return read_parquet(self.spark, f"{self.folder}/quality", QUALITY_SCHEMA)


def train_phrase_search(
    products: DataFrame, searches: DataFrame, folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build and evaluate an index in a new folder, and return the search results."""
    return PhraseIndex.build(products, searches, folder).evaluate(products, searches, k)


def _compute_quality_metrics(
    results: DataFrame, searches: DataFrame, products: DataFrame
) -> DataFrame:
    product_lines = products.select("product_code", "product_line")
    opened = searches.select("search_id", explode("opened").alias("product_code")).join(
        product_lines, "product_code"
    )
    relevant_lines = opened.groupBy("search_id").agg(
        collect_set("product_line").alias("lines")
    )
    retrieved = results.join(relevant_lines, "search_id").join(
        product_lines, "product_code"
    )
    by_line = retrieved.selectExpr(
        "'same_line' AS measure",
        "search_id",
        "array_contains(lines, product_line) AS met",
    )
    names = products.select(normalize_text("product_name").alias("name"))
    name_queries = searches.select(
        "search_id", normalize_text("phrase").alias("name")
    ).join(names, "name", "left_semi")
    is_name_match = normalize_text("product_name") == col("name")
    by_name = (
        results.join(name_queries, "search_id")
        .groupBy("search_id")
        .agg(F.max(is_name_match).alias("met"))
    )
    outcomes = by_line.unionByName(
        by_name.withColumn("measure", lit("named_product"))
    ).groupBy("measure")
    return outcomes.agg(
        count_distinct("search_id").alias("searches"),
        avg(col("met").cast("int")).alias("share"),
    )
