"""Training jobs that fit models, save them to new folders and report evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from shoplens.functions.hashing import is_held_out
from shoplens.functions.vectors import cosine_distance, is_nonzero_vector
from shoplens.jobs.product_search import DescriptionIndex
from shoplens.models.content import (
    DEFAULT_NUM_FEATURES,
    ID_COLUMNS,
    ContentModel,
    is_holdout_rating,
    root_mean_squared_error,
)
from shoplens.models.encoders import FeatureEncoders
from shoplens.models.factors import DEFAULT_BLOCKS, FactorModel
from shoplens.models.profiles import ProfileModel
from shoplens.models.sentiment import DEFAULT_FEATURES, SentimentModel, accuracy
from shoplens.operators.reviews import get_current_reviews, is_labelled
from shoplens.operators.training import filter_valid_ratings, training_set
from shoplens.schemas import EMBEDDING_DIM
from shoplens.sources.tables import Shop
from shoplens.sources.vector_store import write_export
from shoplens.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Predictions for rows excluded from training, and the model's metric on the holdout set."""

    predictions: DataFrame
    measure: str
    value: float | None


def encode_features(training: DataFrame, folder: str) -> DataFrame:
    """Fit and save the user and item encoders, and return the encoded training set."""
    training = materialize(training)
    encoders = FeatureEncoders.fit(training)
    encoders.save(folder)
    return encoders.transform(training).select(
        *ID_COLUMNS, *encoders.COLUMNS, "product_rating"
    )


def train_factors(
    training: DataFrame,
    folder: str,
    dimension: int = EMBEDDING_DIM,
    seed: int = 42,
    num_blocks: int = DEFAULT_BLOCKS,
) -> FactorModel:
    """Train user and item embeddings, saving the model, ``item_export`` and ``user_export`` under ``folder``."""
    model = FactorModel.fit(
        filter_valid_ratings(training), dimension, seed, blocks=num_blocks
    )
    model.save(f"{folder}/model")
    write_export(model.items, f"{folder}/item_export")
    write_export(model.users, f"{folder}/user_export")
    return model


def train_content_model(
    training: DataFrame, folder: str, num_features: int = DEFAULT_NUM_FEATURES
) -> Evaluation:
    """Train a model to predict ratings from features, and evaluate it on the holdout set."""
    examples = filter_valid_ratings(training)
    model = ContentModel.fit(
        examples.filter(~is_holdout_rating()), weights=num_features
    )
    model.save(folder)
    predictions = model.predict(examples.filter(is_holdout_rating()))
    predictions = materialize(
        predictions.select(*ID_COLUMNS, "product_rating", "prediction")
    )
    return _build_evaluation(
        predictions, "root mean squared error", root_mean_squared_error(predictions)
    )


def train_profile_model(
    customers: DataFrame, users: DataFrame, folder: str
) -> Evaluation:
    """Train a profile-to-embedding model, and predict for holdout customers and those without an embedding."""
    has_vector = col("stored").isNotNull()
    profiles = materialize(
        customers.select(
            "customer_number", "city", "postal_code", "country", "credit_limit"
        )
        .join(
            users.filter(is_nonzero_vector("embedding")).toDF(
                "customer_number", "stored"
            ),
            "customer_number",
            "left",
        )
        .withColumn("is_held_out", has_vector & is_held_out(col("customer_number")))
    )
    is_training = has_vector & ~col("is_held_out")
    model = ProfileModel.fit(
        profiles.filter(is_training).withColumnRenamed("stored", "embedding")
    )
    model.save(folder)
    predictions = materialize(model.predict(profiles.filter(~is_training)))
    distance = predictions.agg(
        avg(cosine_distance(col("embedding"), col("stored")))
    ).first()[0]
    return _build_evaluation(
        predictions.select("customer_number", "is_held_out", "embedding"),
        "mean distance",
        distance,
    )


def train_sentiment_model(
    reviews: DataFrame, folder: str, num_features: int = DEFAULT_FEATURES
) -> Evaluation:
    """Train a sentiment classifier on labelled reviews, and predict for holdout and unlabelled reviews."""
    label = when(is_labelled(), col("sentiment")).alias("sentiment")
    examples = materialize(
        reviews.filter(col("review_text") != "").select(
            "review_id", "review_text", label
        )
    )
    is_training = col("sentiment").isNotNull() & ~is_held_out(col("review_id"))
    model = SentimentModel.fit(examples.filter(is_training), features=num_features)
    model.save(folder)
    predictions = materialize(
        model.predict(examples.filter(~is_training)).drop("review_text")
    )
    return _build_evaluation(predictions, "accuracy", accuracy(predictions))


def _build_evaluation(
    predictions: DataFrame, metric_name: str, value: float | None
) -> Evaluation:
    log.info("held-out %s: %s", metric_name, value)
    return Evaluation(predictions, metric_name, value)


def _build_training_set(shop: Shop) -> DataFrame:
    return training_set(shop["ratings"], shop["products"], shop["customers"])


# Training jobs by name. Each takes the shop's tables and an output folder.
TRAINERS = {
    "encoders": lambda shop, folder: encode_features(_build_training_set(shop), folder),
    "factors": lambda shop, folder: train_factors(_build_training_set(shop), folder),
    "content": lambda shop, folder: train_content_model(
        _build_training_set(shop), folder
    ),
    "profiles": lambda shop, folder: train_profile_model(
        shop["customers"], shop["user_emb"], folder
    ),
    "descriptions": lambda shop, folder: DescriptionIndex.build(
        shop["products"], folder
    ),
    "sentiment": lambda shop, folder: train_sentiment_model(
        get_current_reviews(shop["reviews"]), folder
    ),
}
