"""Cold-start embeddings for new customers, estimated from customers with similar profiles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log10,
    posexplode,
    to_json,
    trim,
    when,
    zip_with,
)

from shoplens.functions.vectors import is_nonzero_vector, l2_normalize, vector_sum
from shoplens.operators.frames import with_columns_evaluated_once
from shoplens.schemas import EMBEDDING_DIM
from shoplens.workspace import materialize

# Grouping levels, from coarsest (all customers) to finest, mapped to their prior weight: the group size at
# which a group's own mean and the estimate from coarser levels are weighted equally.
GROUPINGS = {
    (): 0,
    ("country",): 2,
    ("country", "credit_band"): 20,
    ("country", "city"): 20,
    ("country", "city", "postal_code"): 20,
}

_GROUPS_SCHEMA = "level int, group_key string, members bigint, total array<double>"


@dataclass
class ProfileModel:
    """Mean normalized embeddings per customer group, each shrunk toward the estimate from coarser levels.

    The model is a table with one row per group, so it is fitted by one aggregation and applied by joins.
    """

    groups: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, dimension: int = EMBEDDING_DIM) -> "ProfileModel":
        """Fit the model on customer rows that have a valid, nonzero ``embedding``."""
        normalized = with_columns_evaluated_once(
            train_df, direction=l2_normalize(col("embedding"))
        )
        group_keys = array(*map(_group_key, GROUPINGS))
        memberships = normalized.select(
            "direction", posexplode(group_keys).alias("level", "group_key")
        )
        groups = memberships.groupBy("level", "group_key").agg(
            count("*").alias("members"),
            vector_sum(col("direction"), dimension).alias("total"),
        )
        return cls(materialize(groups))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileModel":
        return cls(spark.read.schema(_GROUPS_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        self.groups.write.parquet(path)

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add a unit-length ``embedding``. Null or unseen features fall back to the coarser estimate."""
        fallback = lit(self._common_guess())
        estimates = customers.withColumn("guess", fallback)
        for level, (features, prior_weight) in list(enumerate(GROUPINGS.items()))[1:]:
            groups = self.groups.filter(col("level") == level).drop("level")
            joined = estimates.withColumn("group_key", _group_key(features)).join(
                groups, "group_key", "left"
            )
            estimates = joined.select(
                *customers.columns,
                coalesce(_smoothed_mean(prior_weight), "guess").alias("guess")
            )
        estimates = estimates.withColumn(
            "guess", when(is_nonzero_vector("guess"), col("guess")).otherwise(fallback)
        )
        return estimates.select(
            *customers.columns,
            l2_normalize(col("guess")).cast("array<float>").alias("embedding")
        )

    def _common_guess(self) -> list[float]:
        """Return the global mean of the normalized embeddings, or a constant vector if it is missing or zero."""
        global_row = self.groups.filter(col("level") == 0).first()
        mean = (
            [0.0] * EMBEDDING_DIM
            if global_row is None
            else [value / global_row.members for value in global_row.total]
        )
        return mean if any(mean) else [1 / len(mean)] * len(mean)


def _smoothed_mean(prior_weight: float) -> Column:
    return zip_with(
        "total",
        "guess",
        lambda total, prior: (total + prior_weight * prior)
        / (col("members") + prior_weight),
    )


def _group_key(features: tuple[str, ...]) -> Column:
    credit_band = floor(
        log10(greatest(col("credit_limit").cast("double"), lit(1.0)))
    ).cast("string")
    parts = [credit_band if name == "credit_band" else trim(name) for name in features]
    return to_json(array(*parts).cast("array<string>"))
