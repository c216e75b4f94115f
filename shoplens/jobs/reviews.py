"""Ingest review files and serve the labelled reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when

from shoplens import schemas
from shoplens.operators import reviews
from shoplens.operators.frames import with_columns_evaluated_once
from shoplens.sources.commits import CommitLog, UpsertTable
from shoplens.workspace import materialize

LOOKUP_SCHEMA = """
    lookup_by string, lookup_value string, review_id string, product_code string, sentiment string,
    main_topic string, urgency string, summary string
"""


class ReviewLake:
    """Three tables under one folder: the ``raw`` JSON lines, the ``quarantine`` and the ``merged`` reviews."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw = CommitLog(spark, f"{folder}/raw", "record string", "text")
        self.quarantine = CommitLog(
            spark, f"{folder}/quarantine", "record string", "text"
        )
        self.merged = UpsertTable(
            spark, f"{folder}/merged", schemas.REVIEWS, ["review_id"]
        )

    def ingest(self, source_path: str) -> None:
        """Ingest a batch of JSON Lines files and upsert its reviews. Batches may be replayed or arrive out of order.

        Records that are malformed or have no id are quarantined verbatim.
        """
        version = self.raw.write(self.spark.read.text(source_path).toDF("record"))
        parsed = with_columns_evaluated_once(
            self.raw.read(version), review=from_json("record", schemas.REVIEWS)
        )
        parsed = parsed.select("record", "review.*").withColumn(
            "record", when(~reviews.has_id(), col("record"))
        )
        parsed = materialize(parsed)
        self.quarantine.write(parsed.filter(~reviews.has_id()), version)
        incoming = parsed.filter(reviews.has_id()).drop("record")
        existing = self.merged.read(matching=incoming.select("review_id"))
        self.merged.upsert(reviews.get_latest_versions(existing.unionByName(incoming)))

    def current(self) -> DataFrame:
        """Return the current reviews with normalized labels and their ``status``."""
        return reviews.with_status(reviews.normalize_labels(self.merged.read()))


class ReviewIndex:
    """Labelled reviews, sorted by lookup key to enable data skipping."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = CommitLog(spark, folder, LOOKUP_SCHEMA)

    def publish(self, current_reviews: DataFrame) -> None:
        entries = materialize(reviews.build_lookup_entries(current_reviews))
        # Include the id in the sort key to spread skewed values such as "positive" across many tasks.
        self.versions.write(entries.orderBy("lookup_by", "lookup_value", "review_id"))

    def entries(self) -> DataFrame:
        return self.versions.read_latest()

    def lookup(self, by: str, value: str) -> DataFrame:
        """Return the reviews matching a ``review`` id, ``sentiment`` or ``product`` code."""
        if by not in reviews.LOOKUP_COLUMNS:
            raise ValueError(
                f"reviews are looked up by one of {sorted(reviews.LOOKUP_COLUMNS)}, not by {by!r}"
            )
        return self.entries().filter(
            (col("lookup_by") == by) & (col("lookup_value") == value)
        )
