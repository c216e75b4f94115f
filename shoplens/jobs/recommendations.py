"""Publish and read the recommendations table served by the storefront."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.recommend import recommend_for_customers
from shoplens.operators.search import DEFAULT_TOP_K, ExactSearch
from shoplens.operators.users import UserDirectory
from shoplens.sources.commits import CommitLog
from shoplens.sources.tables import Shop

RECOMMENDATIONS_SCHEMA = """
    customer_number bigint, user_embedding_id bigint, rank int, product_code string, product_name string,
    product_line string, product_vendor string, msrp double, distance double, score double
"""


def publish_recommendations(
    shop: Shop, users: DataFrame, items: DataFrame, path: str, k: int = DEFAULT_TOP_K
) -> None:
    """Atomically replace the serving table at ``path`` with the top ``k`` products per customer."""
    df = recommend_for_customers(
        shop["customers"], UserDirectory(users), ExactSearch(items), shop["products"], k
    )
    CommitLog(shop.spark, path, RECOMMENDATIONS_SCHEMA).write(
        df.sortWithinPartitions("customer_number", "rank")
    )


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return CommitLog(spark, path, RECOMMENDATIONS_SCHEMA).read_latest()
