"""A sentiment classifier for reviews: logistic regression on unigrams and bigrams."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
)

from shoplens.operators.reviews import SENTIMENTS
from shoplens.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{N}']+"
DEFAULT_FEATURES = 2**16


@dataclass
class SentimentModel:
    classifier: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        iterations: int = 20,
        regularization: float = 0.01,
        features: int = DEFAULT_FEATURES,
    ) -> "SentimentModel":
        """Fit on rows with a ``review_text`` and a ``sentiment`` from ``SENTIMENTS``.

        ``features`` is the number of hash buckets for terms.
        """
        if train_df.isEmpty():
            raise ValueError("there are no labelled reviews to learn from")
        label = (
            (array_position(lit(SENTIMENTS), col("sentiment")) - 1)
            .cast("double")
            .alias("label")
        )
        encoded = _build_features(train_df, features)
        regression = LogisticRegression(
            family="multinomial", maxIter=iterations, regParam=regularization, tol=1e-4
        )
        return cls(regression.fit(materialize(encoded.select("features", label))))

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.classifier.save(path)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``predicted`` label from ``SENTIMENTS``, using only ``review_text``."""
        scored = self.classifier.transform(
            _build_features(reviews, self.classifier.numFeatures)
        )
        predicted_label = get(lit(SENTIMENTS), col("prediction").cast("int"))
        return scored.select(*reviews.columns, predicted_label.alias("predicted"))


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows where ``predicted`` equals ``sentiment``, or None if none are labelled."""
    return predictions.agg(
        avg((col("predicted") == col("sentiment")).cast("int"))
    ).first()[0]


def _build_features(reviews: DataFrame, num_features: int) -> DataFrame:
    text = lower(coalesce("review_text", lit("")))
    tokenized = reviews.withColumn(
        "words", regexp_extract_all(text, lit(WORD_PATTERN), 0)
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    terms = with_bigrams.withColumn("terms", concat("words", "pairs"))
    return HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="features"
    ).transform(terms)
