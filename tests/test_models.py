"""Tests for the accuracy of fitted models and their handling of unseen data."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from shoplens.jobs import learning
from shoplens.jobs.product_search import DescriptionIndex
from shoplens.models.content import (
    ContentModel,
    is_holdout_rating,
    root_mean_squared_error,
)
from shoplens.models.encoders import Encoder
from shoplens.models.factors import FactorModel
from shoplens.models.profiles import ProfileModel
from shoplens.models.sentiment import SentimentModel
from shoplens.operators import search
from shoplens.operators.reviews import SENTIMENTS, get_current_reviews
from shoplens.operators.training import filter_valid_ratings
from shoplens.plans.learning import semantic_product_search
from shoplens.plans.tables import training_dataset
from shoplens.sources.tables import Shop
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop(spark, data_dir)


@pytest.fixture(scope="module")
def training(spark, data_dir):
    return training_dataset(spark, data_dir)


def test_saved_encoder_handles_null_unseen_and_constant_values(spark, folder):
    schema = "name string, size double, constant double"
    training_rows = [
        ("b", 1.0, 0.1),
        ("B", 3.0, 0.1),
        ("b ", None, 0.1),
        (None, None, 0.1),
    ] * 7
    Encoder.fit(
        spark.createDataFrame(training_rows, schema), ["name"], ["size", "constant"]
    ).save(folder)
    test_df = spark.createDataFrame(
        [("b ", 4.0, 0.1), ("B", None, 7.0), ("new", 1.0, None), (None, 2.0, 0.1)],
        schema,
    )
    encoded_df = (
        Encoder.load(spark, folder)
        .transform(test_df)
        .withColumn("size_z", F.round("size_z", 9))
    )
    assert collect_sorted_rows(
        encoded_df, "name", "name_slot", "size_z", "constant_z"
    ) == [
        (None, None, 0.0, 0.0),
        ("B", 0, 0.0, 0.0),
        ("b ", 2, 2.0, 0.0),
        ("new", None, -1.0, 0.0),
    ]


def test_factor_model_fits_training_ratings(spark, training, folder):
    learning.train_factors(training, folder)
    model = FactorModel.load(spark, f"{folder}/model")
    ratings_df = filter_valid_ratings(training)
    assert collect_sorted_rows(model.users, "id") == collect_sorted_rows(
        ratings_df.select("customer_number").distinct()
    )
    assert collect_sorted_rows(model.items, "id") == collect_sorted_rows(
        ratings_df.select("product_code").distinct()
    )
    rating_stddev = ratings_df.agg(stddev_pop("product_rating")).first()[0]
    assert root_mean_squared_error(model.predict(ratings_df)) <= 0.7 * rating_stddev


def test_factor_model_supports_64_bit_ids(spark):
    ratings = [(2**40, "A", 5), (-1, "A", 1)]
    ratings_df = spark.createDataFrame(
        ratings, ["customer_number", "product_code", "product_rating"]
    )
    assert (
        root_mean_squared_error(
            FactorModel.fit(ratings_df, dimension=4).predict(ratings_df)
        )
        <= 0.3
    )


def test_content_model_beats_mean_baseline_without_holdout_leakage(
    spark, training, folder
):
    ratings_df = filter_valid_ratings(training)
    evaluation = learning.train_content_model(training, f"{folder}/model")
    mean_rating = (
        ratings_df.filter(~is_holdout_rating()).agg(avg("product_rating")).first()[0]
    )
    baseline_rmse = root_mean_squared_error(
        evaluation.predictions.withColumn("prediction", lit(mean_rating))
    )
    assert evaluation.value <= 0.95 * baseline_rmse

    masked_df = ratings_df.withColumn(
        "product_rating", when(is_holdout_rating(), 1).otherwise(col("product_rating"))
    )
    masked_evaluation = learning.train_content_model(masked_df, f"{folder}/masked")
    original_rows, masked_rows = (
        collect_sorted_rows(result.predictions.drop("product_rating"))
        for result in (evaluation, masked_evaluation)
    )
    assert [row[2] for row in original_rows] == pytest.approx(
        [row[2] for row in masked_rows], abs=1e-6
    )

    outlier_df = ratings_df.limit(1).withColumns(
        {"city": lit("?"), "postal_code": lit(None), "msrp": lit(1e12)}
    )
    assert (
        1
        <= ContentModel.load(spark, f"{folder}/model")
        .predict(outlier_df)
        .first()
        .prediction
        <= 5
    )


def test_profile_model_beats_mean_embedding_baseline(spark, shop, folder):
    evaluation = learning.train_profile_model(
        shop["customers"], shop["user_emb"], f"{folder}/model"
    )
    unit_vectors = {
        key: np.array(embedding) / np.linalg.norm(embedding)
        for key, embedding in shop["user_emb"].collect()
        if any(embedding)
    }
    holdout_ids = {
        row.customer_number
        for row in evaluation.predictions.filter("is_held_out").collect()
    }
    baseline = sum(
        vector for key, vector in unit_vectors.items() if key not in holdout_ids
    )
    assert evaluation.value <= 0.9 * np.mean(
        [
            1 - unit_vectors[key] @ baseline / np.linalg.norm(baseline)
            for key in holdout_ids
        ]
    )

    unseen_customers_df = table(
        spark,
        "customers",
        {"customer_number": 1},
        {"customer_number": 2, "credit_limit": Decimal(-5)},
    )
    for (vector,) in collect_sorted_rows(
        ProfileModel.load(spark, f"{folder}/model").predict(unseen_customers_df),
        "embedding",
    ):
        assert len(vector) == 32 and np.linalg.norm(vector) == pytest.approx(1)


@pytest.mark.parametrize(
    "probes", [10, search.DEFAULT_PROBES], ids=["all cells", "nearest cells"]
)
def test_semantic_search_mostly_matches_same_product_line(spark, shop, probes):
    product_lines = dict(
        collect_sorted_rows(shop["products"], "product_code", "product_line")
    )
    matches = collect_sorted_rows(
        semantic_product_search(spark, shop.folder, probes=probes),
        "query_id",
        "product_code",
    )
    assert (
        len(matches)
        == 5
        * shop["products"].filter(col("product_description").rlike("[A-Za-z]")).count()
    )
    assert (
        np.mean(
            [product_lines[query] == product_lines[match] for query, match in matches]
        )
        >= 0.8
    )


def test_description_vectors_use_full_text_and_ignore_case(spark, folder):
    filler = "the " * 20_000
    texts = {
        "a": "Brass Lamp",
        "b": "bRASS lamp",
        "c": filler + "sail",
        "d": filler + "wheel",
        "e": "",
        "f": "1:43 é",
    }
    products_df = table(
        spark,
        "products",
        *[{"product_code": c, "product_description": t} for c, t in texts.items()],
    )
    vectors = dict(
        collect_sorted_rows(DescriptionIndex.build(products_df, folder).vectors())
    )
    assert set(vectors) == set("abcd")
    assert vectors["a"] == vectors["b"] and vectors["c"] != vectors["d"]


def test_semantic_search_finds_products_without_term_overlap(spark, folder):
    texts = {
        "ship1": "sail mast hull",
        "ship2": "mast hull keel",
        "car1": "wheel hood door",
        "car2": "hood door horn",
    }
    products_df = table(
        spark,
        "products",
        *[{"product_code": c, "product_description": t} for c, t in texts.items()],
    )
    queries_df = spark.createDataFrame(
        [(1, "A SAIL, please"), (2, "unheard of")], ["id", "text"]
    )
    results_df = DescriptionIndex.build(products_df, folder).search(queries_df, k=2)
    assert collect_sorted_rows(results_df, "query_id", "rank", "product_code") == [
        (1, 1, "ship1"),
        (1, 2, "ship2"),
    ]


def test_sentiment_model_learns_from_review_text(spark, shop, folder):
    evaluation = learning.train_sentiment_model(
        get_current_reviews(shop["reviews"]), f"{folder}/model"
    )
    assert evaluation.value >= 0.8
    edge_cases_df = spark.createDataFrame(
        [("",), ("🚂",), (None,)], "review_text string"
    )
    predictions_df = SentimentModel.load(f"{folder}/model").predict(edge_cases_df)
    assert all(row.predicted in SENTIMENTS for row in predictions_df.collect())
