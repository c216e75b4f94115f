"""Semantic product search using description embeddings rather than exact keyword matching."""

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.models.cell_index import DEFAULT_CELLS
from shoplens.models.descriptions import WordVectors, get_product_descriptions
from shoplens.operators.search import (
    DEFAULT_TOP_K,
    DEFAULT_PROBES,
    ApproximateSearch,
    ExactSearch,
    to_queries,
)
from shoplens.sources.files import read_parquet


class DescriptionIndex:
    """Word vectors and the description embeddings derived from them, persisted in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def build(cls, products: DataFrame, folder: str) -> "DescriptionIndex":
        descriptions = get_product_descriptions(products)
        word_vectors = WordVectors.fit(descriptions)
        word_vectors.save(f"{folder}/words")
        word_vectors.embed(descriptions).write.parquet(f"{folder}/descriptions")
        return cls(products.sparkSession, folder)

    def vectors(self) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/descriptions", schemas.ITEM_VECTORS
        )

    def similar(
        self,
        k: int = DEFAULT_TOP_K,
        cells: int = DEFAULT_CELLS,
        probes: int = DEFAULT_PROBES,
    ) -> DataFrame:
        """Return each product's ``k`` nearest other products, searching the ``probes`` closest of ``cells`` cells."""
        return ApproximateSearch.over(self.vectors(), cells).similar(k, probes)

    def search(self, phrases: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the ``k`` nearest products for each ``(id, text)`` phrase with an in-vocabulary word."""
        queries = WordVectors.load(self.spark, f"{self.folder}/words").embed(phrases)
        return ExactSearch(self.vectors()).nearest(to_queries(queries), k)
