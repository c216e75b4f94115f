"""One-hot encoders and standard scalers for customer and product features."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, try_divide

from shoplens.operators.ranking import with_row_number
from shoplens.workspace import materialize, run_concurrently

USER_CATEGORIES = ("city", "postal_code", "country")
USER_NUMBERS = ("credit_limit",)
ITEM_CATEGORIES = ("product_line", "product_scale")
ITEM_NUMBERS = ("quantity_in_stock", "buy_price", "msrp")

_SLOTS_SCHEMA = "feature string, value string, slot int"
_FEATURES_SCHEMA = (
    "place int, feature string, is_category boolean, mean double, deviation double"
)


@dataclass
class Encoder:
    """Indexes categorical features as ``<name>_slot`` and standardizes numeric features as ``<name>_z``.

    A slot is a category's one-hot index, assigned in code point order. The mapping is kept in a
    DataFrame because features such as postal code have unbounded cardinality.
    """

    categories: Sequence[str]
    slots: DataFrame
    scalers: dict[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
    ) -> "Encoder":
        values = (
            df.unpivot([], list(categorical_cols), "feature", "value")
            .dropna()
            .distinct()
        )
        indexed = with_row_number(values, ["value"], within=["feature"])
        slots = materialize(
            indexed.select(
                "feature", "value", (col("position") - 1).cast("int").alias("slot")
            )
        )
        stats = df.agg(
            *[array(avg(name), stddev_pop(name)).alias(name) for name in numeric_cols]
        ).first()
        scalers = {
            name: (mean or 0.0, stddev or 0.0)
            for name, (mean, stddev) in stats.asDict().items()
        }
        return cls(list(categorical_cols), slots, scalers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        features = sorted(
            spark.read.schema(_FEATURES_SCHEMA).parquet(f"{path}/features").collect()
        )
        return cls(
            [row.feature for row in features if row.is_category],
            spark.read.schema(_SLOTS_SCHEMA).parquet(f"{path}/slots"),
            {
                row.feature: (row.mean, row.deviation)
                for row in features
                if not row.is_category
            },
        )

    def save(self, path: str) -> None:
        names = [*self.categories, *self.scalers]
        means, stddevs = zip(
            *(self.scalers.get(name, (0.0, 0.0)) for name in names), strict=True
        )
        features = pa.table(
            {
                "place": pa.array(range(len(names)), pa.int32()),
                "feature": names,
                "is_category": [name in self.categories for name in names],
                "mean": means,
                "deviation": stddevs,
            }
        )
        self.slots.write.parquet(f"{path}/slots")
        self.slots.sparkSession.createDataFrame(features).coalesce(1).write.parquet(
            f"{path}/features"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode the features. Null or unseen categories get a null slot; null or constant numerics scale to 0."""
        for name in self.categories:
            slots = (
                self.slots.filter(col("feature") == name)
                .select("value", "slot")
                .toDF(name, f"{name}_slot")
            )
            df = df.join(slots, name, "left")
        return df.withColumns(
            {
                f"{name}_z": coalesce(
                    try_divide(col(name) - mean, lit(stddev)), lit(0.0)
                )
                for name, (mean, stddev) in self.scalers.items()
            }
        )


@dataclass
class FeatureEncoders:
    """User and item encoders fitted on the same training set; each can be used independently."""

    user: Encoder
    item: Encoder

    COLUMNS = (
        *(f"{name}_slot" for name in USER_CATEGORIES + ITEM_CATEGORIES),
        *(f"{name}_z" for name in USER_NUMBERS + ITEM_NUMBERS),
    )

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FeatureEncoders":
        """Fit both encoders on all rows, so customers and products are weighted by their rating count."""
        user_encoder, item_encoder = run_concurrently(
            train_df.sparkSession,
            lambda: Encoder.fit(train_df, USER_CATEGORIES, USER_NUMBERS),
            lambda: Encoder.fit(train_df, ITEM_CATEGORIES, ITEM_NUMBERS),
        )
        return cls(user_encoder, item_encoder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoders":
        return cls(
            Encoder.load(spark, f"{path}/user"), Encoder.load(spark, f"{path}/item")
        )

    def save(self, path: str) -> None:
        self.user.save(f"{path}/user")
        self.item.save(f"{path}/item")

    def transform(self, df: DataFrame) -> DataFrame:
        return self.item.transform(self.user.transform(df))
