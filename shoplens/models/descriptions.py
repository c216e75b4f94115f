"""Product description embeddings using reflective random indexing (Cohen et al., 2010).

Each description gets a deterministic random signature. A word's vector is the weighted sum of the
signatures of the descriptions that contain it, so co-occurring words get similar vectors.
A text's embedding is the TF-IDF-weighted sum of its word vectors, so two texts can be similar without
sharing a word. Only joins and aggregations are used: the vocabulary is unbounded and is never
collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    log,
    md5,
    regexp_extract_all,
    unhex,
    xxhash64,
)

from shoplens.functions.text import ascii_lower
from shoplens.functions.vectors import l2_normalize, vector_sum
from shoplens.schemas import EMBEDDING_DIM
from shoplens.sources.files import read_parquet
from shoplens.workspace import materialize

WORD_PATTERN = r"\p{L}+"


def get_product_descriptions(products: DataFrame) -> DataFrame:
    """Return ``(id, text)`` for products whose description contains an ASCII letter."""
    return (
        products.select("product_code", "product_description")
        .toDF("id", "text")
        .filter("text RLIKE '[A-Za-z]'")
    )


@dataclass
class WordVectors:
    """Word embeddings. ``words`` holds each word's unit vector (``meaning``) and IDF weight (``rarity``).

    Documents are deduplicated by text, ignoring ASCII case, so duplicates share an embedding.
    """

    words: DataFrame
    dimension: int

    @classmethod
    def fit(
        cls, texts: DataFrame, dimension: int = EMBEDDING_DIM, seed: int = 42
    ) -> "WordVectors":
        term_freqs = materialize(_compute_term_frequencies(texts))
        # Normalize by document length so that long descriptions do not get more total weight.
        doc_lengths = materialize(
            term_freqs.groupBy("document").agg(
                F.sum(col("weight") ** 2).alias("length")
            )
        )
        seeded_terms = term_freqs.join(doc_lengths, "document").withColumn(
            "seeded", xxhash64("document", lit(seed))
        )
        sums = [
            F.sum(_signature_component(axis) * col("weight") / col("length"))
            for axis in range(dimension)
        ]
        contexts = seeded_terms.groupBy("word").agg(
            array(*sums).alias("context"), count("*").alias("documents")
        )
        idf = log((doc_lengths.count() + 1) / (col("documents") + 0.5)).alias("rarity")
        return cls(
            materialize(
                contexts.select(
                    "word", l2_normalize(col("context")).alias("meaning"), idf
                )
            ),
            dimension,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordVectors":
        words = read_parquet(
            spark, path, "word string, meaning array<double>, rarity double"
        )
        first_row = words.first()
        return cls(words, len(first_row.meaning) if first_row else EMBEDDING_DIM)

    def save(self, path: str) -> None:
        self.words.write.parquet(path)

    def embed(self, texts: DataFrame) -> DataFrame:
        """Return ``(id, embedding)`` for each ``(id, text)`` row with at least one in-vocabulary word."""
        total = vector_sum(
            col("meaning"), self.dimension, col("weight") * col("rarity")
        )
        totals = (
            _compute_term_frequencies(texts)
            .join(self.words, "word")
            .groupBy("document")
            .agg(total.alias("total"))
        )
        vectors = materialize(
            totals.select(
                "document",
                l2_normalize(col("total")).cast("array<float>").alias("embedding"),
            )
        )
        return _as_documents(texts).join(vectors, "document").select("id", "embedding")


def _as_documents(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", ascii_lower("text")).withColumn(
        "document", unhex(md5("text"))
    )


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    documents = _as_documents(texts).select("document", "text").distinct()
    words = documents.select(
        "document",
        explode(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("word"),
    )
    return words.groupBy("document", "word").agg((1 + log(count("*"))).alias("weight"))


def _signature_component(axis: int) -> Column:
    """Return one component of a document's random signature, uniformly distributed between -1 and 1."""
    return xxhash64("seeded", lit(axis)) / float(2**63)
