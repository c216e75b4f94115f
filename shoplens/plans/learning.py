"""Fit encoders and models on the shop's tables and save them to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs import learning
from shoplens.jobs.phrase_search import train_phrase_search
from shoplens.jobs.product_search import DescriptionIndex
from shoplens.jobs.recommendations import read_recommendations
from shoplens.jobs.refresh import RefreshJob
from shoplens.models.cell_index import DEFAULT_CELLS
from shoplens.models.content import DEFAULT_NUM_FEATURES
from shoplens.models.factors import DEFAULT_BLOCKS
from shoplens.models.sentiment import DEFAULT_FEATURES
from shoplens.operators.catalog import enrich_with_catalog
from shoplens.operators.embeddings import ITEM, USER, union_item_and_user_rows
from shoplens.operators.reviews import get_current_reviews
from shoplens.operators.search import DEFAULT_TOP_K, DEFAULT_PROBES
from shoplens.plans.tables import training_dataset
from shoplens.schemas import EMBEDDING_DIM
from shoplens.sources.tables import Shop
from shoplens.sources.vector_store import VectorStore
from shoplens.workspace import create_scratch_folder


def feature_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training set's categorical features as one-hot indexes and its numeric features as z-scores."""
    return learning.encode_features(
        training_dataset(spark, data_dir), create_scratch_folder(spark, "encoders")
    )


def train_embeddings(
    spark: SparkSession,
    data_dir: str,
    dimension: int = EMBEDDING_DIM,
    seed: int = 42,
    blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Train user and item embeddings whose dot products predict the ratings."""
    training_df = training_dataset(spark, data_dir)
    model = learning.train_factors(
        training_df, create_scratch_folder(spark, "factors"), dimension, seed, blocks
    )
    return union_item_and_user_rows(spark, {ITEM: model.items, USER: model.users}.get)


def content_rating_model(
    spark: SparkSession, data_dir: str, weights: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Train the content-based model and return actual and predicted ratings for the holdout set."""
    training_df = training_dataset(spark, data_dir)
    return learning.train_content_model(
        training_df, create_scratch_folder(spark, "content"), weights
    ).predictions


def user_embedding_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer embeddings from profile features for held-out customers and those without a usable embedding."""
    tables = Shop(spark, data_dir)
    model_dir = f"{create_scratch_folder(spark, 'profiles')}/model"
    return learning.train_profile_model(
        tables["customers"], tables["user_emb"], model_dir
    ).predictions


def semantic_product_search(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    cells: int = DEFAULT_CELLS,
    probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """Each product's ``k`` closest matches by the meaning of their descriptions, within its nearest cells."""
    products = Shop(spark, data_dir)["products"]
    index = DescriptionIndex.build(
        products, create_scratch_folder(spark, "descriptions")
    )
    matches = enrich_with_catalog(index.similar(k, cells, probes), products)
    return matches.select("query_id", "rank", "product_code", "product_name", "score")


def review_sentiment_model(
    spark: SparkSession, data_dir: str, features: int = DEFAULT_FEATURES
) -> DataFrame:
    """Train a text classifier and predict the sentiment of held-out and unlabelled reviews."""
    current_reviews = get_current_reviews(Shop(spark, data_dir)["reviews"])
    return learning.train_sentiment_model(
        current_reviews, f"{create_scratch_folder(spark, 'sentiment')}/model", features
    ).predictions


def retrain_and_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on copies of the item and user vector stores and return every customer's recommendations."""
    tables = Shop(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "refresh")
    item_store, user_store = (
        VectorStore(spark, f"{scratch_dir}/{kind}s", kind) for kind in (ITEM, USER)
    )
    item_store.replace(tables["item_emb"])
    user_store.replace(tables["user_emb"])
    RefreshJob(
        tables,
        f"{scratch_dir}/run",
        item_store,
        user_store,
        f"{scratch_dir}/recommendations",
    ).run()
    return read_recommendations(spark, f"{scratch_dir}/recommendations")


def product_text_search(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products per search query, using a model trained on the catalog and other searches."""
    tables = Shop(spark, data_dir)
    return train_phrase_search(
        tables["products"],
        tables["product_searches"],
        create_scratch_folder(spark, "phrases"),
        k,
    )
