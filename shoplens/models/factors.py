"""User and item embeddings learned from ratings by alternating least squares (ALS)."""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplens import schemas
from shoplens.functions.vectors import dot
from shoplens.operators.ranking import with_row_number
from shoplens.workspace import materialize

DEFAULT_BLOCKS = 4


@dataclass
class FactorModel:
    """User and item factors as ``(id, embedding)`` tables; their dot product predicts the rating."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        dimension: int = schemas.EMBEDDING_DIM,
        seed: int = 42,
        iterations: int = 8,
        regularization: float = 0.15,
        blocks: int = DEFAULT_BLOCKS,
    ) -> "FactorModel":
        """Fit ALS on ``customer_number, product_code, product_rating`` rows.

        ``blocks`` sets the parallelism for users and for items; allow about one per two million ratings.
        Like the seed, it affects the random initialization and therefore the resulting embeddings.
        """
        spark = train_df.sparkSession
        ratings = materialize(
            train_df.select("customer_number", "product_code", "product_rating")
        )
        if ratings.isEmpty():
            return cls(
                spark.createDataFrame([], schemas.USER_VECTORS),
                spark.createDataFrame([], schemas.ITEM_VECTORS),
            )
        # ALS requires 32-bit ids, so assign integer surrogate keys to customers and products.
        user_keys, item_keys = (
            with_row_number(ratings.select(key).distinct(), [key], name=name)
            for key, name in (("customer_number", "user"), ("product_code", "item"))
        )
        als = ALS(
            rank=dimension,
            maxIter=iterations,
            regParam=regularization,
            seed=seed,
            ratingCol="product_rating",
            numUserBlocks=blocks,
            numItemBlocks=blocks,
            checkpointInterval=5,
        )
        indexed_ratings = ratings.join(user_keys, "customer_number").join(
            item_keys, "product_code"
        )
        model = als.fit(
            materialize(indexed_ratings.select("user", "item", "product_rating"))
        )

        def restore_ids(factors: DataFrame, key_mapping: DataFrame) -> DataFrame:
            joined = key_mapping.toDF("id", "number").join(
                factors.toDF("number", "embedding"), "number"
            )
            return materialize(joined.drop("number"))

        return cls(
            restore_ids(model.userFactors, user_keys),
            restore_ids(model.itemFactors, item_keys),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        return cls(
            spark.read.schema(schemas.USER_VECTORS).parquet(f"{path}/users"),
            spark.read.schema(schemas.ITEM_VECTORS).parquet(f"{path}/items"),
        )

    def save(self, path: str) -> None:
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` to each customer-product pair, or null if either id is unknown."""
        joined = pairs.join(
            self.users.toDF("customer_number", "user_vector"), "customer_number", "left"
        ).join(self.items.toDF("product_code", "item_vector"), "product_code", "left")
        return joined.select(
            *pairs.columns,
            dot(col("user_vector"), col("item_vector")).alias("prediction"),
        )
