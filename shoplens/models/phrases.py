"""Search phrase embeddings, learned from the catalog and from search click-throughs.

A product's embedding is a weighted sum of random signatures for its product line, name tokens and code. A word's
vector is the mean embedding of the products it describes or led to clicks on, which also covers words that never
appear in the catalog. Only joins and aggregations are used: neither the vocabulary nor the catalog is collected
to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    transform,
    trim,
    when,
    xxhash64,
)

from shoplens.functions.text import ascii_lower
from shoplens.functions.vectors import dot, scale_vector, l2_normalize, vector_sum
from shoplens.operators.frames import union_all
from shoplens.sources.files import read_parquet
from shoplens.workspace import materialize

DEFAULT_DIMENSION = 64

# Feature weights for product embeddings.
_LINE_WEIGHT = 1.0
_NAME_WORDS_WEIGHT = 0.7
_CODE_WEIGHT = 0.5
# Term weights for phrase embeddings; words have a weight of at most 1. The trigram and fallback weights
# matter only for out-of-vocabulary words.
_WHOLE_NAME_WEIGHT = 5.0
_TRIGRAM_WEIGHT = 0.05
_FALLBACK_WEIGHT = 1e-9
_FALLBACK = "any"


def normalize_text(text: Column | str) -> Column:
    """Trim the text, lowercase ASCII letters and collapse repeated spaces."""
    return regexp_replace(ascii_lower(trim(text)), " +", " ")


def build_product_vectors(
    products: DataFrame, dimension: int = DEFAULT_DIMENSION
) -> DataFrame:
    """Return ``(id, embedding)`` unit vectors. A shared product line or name tokens increase similarity."""
    tokenized = products.select(
        "product_code", "product_line", _distinct_words("product_name").alias("words")
    )
    word_weight = _NAME_WORDS_WEIGHT / sqrt(greatest(size("words"), lit(1)))
    feature_dfs = [
        tokenized.select(
            "product_code", concat(lit("line:"), "product_line"), lit(_LINE_WEIGHT)
        ),
        tokenized.select("product_code", explode("words"), word_weight),
        tokenized.select(
            "product_code", concat(lit("code:"), "product_code"), lit(_CODE_WEIGHT)
        ),
    ]
    features = union_all(df.toDF("id", "trait", "weight") for df in feature_dfs)
    sums = [
        F.sum(xxhash64("trait", lit(axis)) / float(2**63) * col("weight"))
        for axis in range(dimension)
    ]
    totals = features.groupBy("id").agg(array(*sums).alias("total"))
    return totals.select(
        "id", l2_normalize(col("total")).cast("array<float>").alias("embedding")
    )


@dataclass
class PhraseEncoder:
    """Embeds a phrase as the sum of its term vectors.

    ``terms`` holds the vector (``meaning``) of every word, character trigram and full product name.
    """

    terms: DataFrame
    dimension: int

    @classmethod
    def fit(
        cls,
        products: DataFrame,
        searches: DataFrame,
        vectors: DataFrame,
        dimension: int,
    ) -> "PhraseEncoder":
        """Fit on product text and ``(phrase, opened)`` searches. Unknown product codes are ignored."""

        def average_by_term(df: DataFrame, smoothing: int = 0) -> DataFrame:
            total = vector_sum(col("embedding"), dimension, col("weight"))
            sums = df.groupBy("term").agg(
                total.alias("total"), F.sum("weight").alias("weight")
            )
            return sums.select(
                "term",
                scale_vector(col("total"), 1 / (col("weight") + smoothing)).alias(
                    "embedding"
                ),
            )

        def apply_weight(means: DataFrame, weight: Column) -> DataFrame:
            return means.select(
                "term", scale_vector(col("embedding"), weight).alias("meaning")
            )

        # Down-weight words that are rare or linked to dissimilar products: their smoothed mean has a small norm.
        specificity = dot(col("embedding"), col("embedding")) ** 2
        words = materialize(
            average_by_term(
                _compute_term_weights(products, searches).join(vectors, "id"),
                smoothing=1,
            )
        )
        unit_weight = lit(1.0).alias("weight")
        trigrams = average_by_term(
            words.select(
                explode(_trigrams(col("term"))).alias("term"), "embedding", unit_weight
            )
        )
        name_terms = explode(
            array(_full_name_term("product_name"), lit(_FALLBACK))
        ).alias("term")
        names = average_by_term(
            products.select(
                col("product_code").alias("id"), name_terms, unit_weight
            ).join(vectors, "id")
        )
        name_weight = when(col("term") == _FALLBACK, _FALLBACK_WEIGHT).otherwise(
            _WHOLE_NAME_WEIGHT
        )
        terms = [
            apply_weight(words, specificity),
            apply_weight(trigrams, _TRIGRAM_WEIGHT * specificity),
            apply_weight(names, name_weight),
        ]
        return cls(union_all(terms), dimension)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseEncoder":
        terms = read_parquet(spark, path, "term string, meaning array<double>")
        first_row = terms.first()
        return cls(terms, len(first_row.meaning) if first_row else DEFAULT_DIMENSION)

    def save(self, path: str) -> None:
        self.terms.write.parquet(path)

    def embed(self, phrases: DataFrame) -> DataFrame:
        """Return ``(id, embedding)`` for ``(id, text)`` rows with unique ids.

        Text with no known terms falls back to the direction of the mean product embedding.
        """
        words = _distinct_words("text")
        trigrams = flatten(transform(words, _trigrams))
        terms = concat(words, trigrams, array(_full_name_term("text"), lit(_FALLBACK)))
        matched_terms = phrases.select("id", explode(terms).alias("term")).join(
            self.terms, "term"
        )
        total = vector_sum(col("meaning"), self.dimension)
        return matched_terms.groupBy("id").agg(
            total.cast("array<float>").alias("embedding")
        )


def _compute_term_weights(products: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(term, id, weight)``. Product text has weight 1; each search splits a weight of 1 across its clicks."""
    text = concat_ws(
        " ", "product_name", "product_line", "product_vendor", "product_description"
    )
    product_texts = products.select(
        col("product_code").alias("id"), text.alias("text"), lit(1.0).alias("weight")
    )
    clicked_searches = searches.filter(size("opened") > 0).select(
        col("phrase").alias("text"), (1 / size("opened")).alias("weight"), "opened"
    )
    texts = product_texts.unionByName(
        clicked_searches.select(explode("opened").alias("id"), "text", "weight")
    )
    words = texts.select(explode(_distinct_words("text")).alias("term"), "id", "weight")
    return words.groupBy("term", "id").agg(F.sum("weight").alias("weight"))


def _distinct_words(text_col: str) -> Column:
    return array_distinct(regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0))


def _full_name_term(text_col: str) -> Column:
    return concat(lit("name:"), normalize_text(text_col))


def _trigrams(word: Column) -> Column:
    trigrams = regexp_extract_all(
        concat(lit("<"), word, lit(">")), lit("(?=(...))."), 1
    )
    return transform(trigrams, lambda trigram: concat(lit("letters:"), trigram))
