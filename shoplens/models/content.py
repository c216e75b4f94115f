"""A content-based rating model: ridge regression on user and product features and their crosses."""

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat_ws, greatest, least, lit, sqrt

from shoplens.functions.hashing import is_held_out
from shoplens.models.encoders import FeatureEncoders
from shoplens.operators.training import HIGHEST_RATING, LOWEST_RATING
from shoplens.workspace import materialize

# User-item interactions: each pair of a user category and an item category gets its own coefficient.
FEATURE_CROSSES = [
    ("country", "product_line"),
    ("country", "product_scale"),
    ("city", "product_line"),
]
ID_COLUMNS = ["customer_number", "product_code"]
DEFAULT_NUM_FEATURES = 2**18
# L2 regularization as a pseudo-count: each coefficient shrinks toward zero as if it had also been
# observed in this many average ratings.
PRIOR_RATINGS = 10.0


def is_holdout_rating() -> Column:
    return is_held_out(concat_ws("|", *ID_COLUMNS))


def root_mean_squared_error(predictions: DataFrame) -> float | None:
    """Return the RMSE of ``prediction`` against ``product_rating``, or None if there are no rows."""
    return predictions.agg(
        sqrt(avg((col("prediction") - col("product_rating")) ** 2))
    ).first()[0]


@dataclass
class ContentModel:
    encoders: FeatureEncoders
    regression: LinearRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        iterations: int = 20,
        weights: int = DEFAULT_NUM_FEATURES,
    ) -> "ContentModel":
        """Fit the model on training rows that have a rating.

        ``weights`` is the number of feature hash buckets. Allow a few for every customer and product.
        """
        train_df = materialize(train_df)
        row_count = train_df.count()
        if not row_count:
            raise ValueError("there are no ratings to learn from")
        encoders = FeatureEncoders.fit(train_df)
        regression = LinearRegression(
            labelCol="product_rating",
            solver="l-bfgs",
            maxIter=iterations,
            tol=1e-4,
            regParam=PRIOR_RATINGS / row_count,
            standardization=False,
        )
        encoded = materialize(
            _build_features(train_df, encoders, weights).select(
                "features", "product_rating"
            )
        )
        return cls(encoders, regression.fit(encoded))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContentModel":
        return cls(
            FeatureEncoders.load(spark, f"{path}/encoders"),
            LinearRegressionModel.load(f"{path}/regression"),
        )

    def save(self, path: str) -> None:
        self.encoders.save(f"{path}/encoders")
        self.regression.save(f"{path}/regression")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Null and unseen values do not contribute."""
        scored = self.regression.transform(
            _build_features(df, self.encoders, self.regression.numFeatures)
        )
        clipped = least(
            greatest("prediction", lit(float(LOWEST_RATING))),
            lit(float(HIGHEST_RATING)),
        )
        return scored.select(*df.columns, clipped.alias("prediction"))


def _build_features(
    df: DataFrame, encoders: FeatureEncoders, weights: int
) -> DataFrame:
    crosses = {
        f"{user}_by_{item}": col(f"{user}_slot") * 2**32 + col(f"{item}_slot")
        for user, item in FEATURE_CROSSES
    }
    columns = [*encoders.COLUMNS, *crosses, *ID_COLUMNS]
    categorical = [name for name in columns if not name.endswith("_z")]
    hasher = FeatureHasher(
        numFeatures=weights,
        inputCols=columns,
        categoricalCols=categorical,
        outputCol="features",
    )
    return hasher.transform(encoders.transform(df).withColumns(crosses))
