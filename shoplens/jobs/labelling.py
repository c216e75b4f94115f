"""Label pending reviews through an external service, keeping an audit log of the calls."""

import logging
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.functions.hashing import hash_bucket
from shoplens.operators.reviews import (
    LABELS,
    SENTIMENTS,
    URGENCIES,
    is_labelled,
    normalize_labels,
)
from shoplens.sources.commits import CommitLog
from shoplens.sources.files import partitioned_writer
from shoplens.sources.label_service import LabelService, RetryPolicy, request_labels
from shoplens.workspace import (
    materialize,
    materialize_with_aggregates,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

DEFAULT_RETRY_POLICY = RetryPolicy()
EXPECTED_LABELS = {
    "sentiment": SENTIMENTS,
    "main_topic": [],
    "summary": [],
    "urgency": URGENCIES,
}
AUDIT_SCHEMA = "text_sha256 string, service string, attempt int, requested_at timestamp, response string, error string"


class Labeller:
    """Labels reviews, recording each call and response in ``audit``, which also serves as the label store.

    Texts are deduplicated before sending, and reruns send only those without a successful response.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.audit = CommitLog(spark, f"{folder}/audit", AUDIT_SCHEMA)

    def request(
        self,
        reviews: DataFrame,
        service: LabelService,
        service_name: str,
        concurrency: int = 8,
        retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
        texts_per_commit: int = 10_000,
    ) -> int:
        """Request labels for pending texts, at most ``concurrency`` at a time, and return the number of calls.

        Responses are committed in batches of about ``texts_per_commit``, so a failure loses at most one batch.
        """
        successful_calls = self.audit.read_all().where(col("error").isNull())
        texts = (
            _get_pending_reviews(reviews)
            .select("text_sha256", "review_text")
            .distinct()
        )
        texts = texts.join(successful_calls, "text_sha256", "left_anti")
        schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

        def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                calls = [
                    {"text_sha256": row["text_sha256"], "service": service_name, **call}
                    for row in batch.to_pylist()
                    for call in request_labels(
                        service, row["review_text"], EXPECTED_LABELS, retry_policy
                    )
                ]
                yield pa.RecordBatch.from_pylist(calls, schema)

        commits = [
            self.audit.write(
                text_batch.repartition(concurrency, "text_sha256").mapInArrow(
                    call_service, AUDIT_SCHEMA
                )
            )
            for text_batch in _iter_hash_batches(texts, texts_per_commit)
        ]
        call_count, error_count = (
            self.audit.scan(commits).agg(F.count("*"), F.count("error")).first()
        )
        log.info(
            "made %d calls to %s, of which %d failed",
            call_count,
            service_name,
            error_count,
        )
        return call_count

    def labels(self, reviews: DataFrame) -> DataFrame:
        """Return each pending review with the service's labels, its ``attempts`` count and a ``status``."""
        successful_response = when(
            col("error").isNull(), struct("requested_at", "service", "response")
        )
        calls = self.audit.read_all().groupBy("text_sha256")
        calls = calls.agg(
            F.count("*").alias("attempts"), F.max(successful_response).alias("answer")
        )
        parsed = from_json(
            "answer.response", ", ".join(f"{label} string" for label in LABELS)
        )
        responses = calls.select(
            "text_sha256", "attempts", "answer.service", parsed.alias("labels")
        )
        joined = _get_pending_reviews(reviews).join(
            materialize(responses), "text_sha256", "left"
        )
        labelled = normalize_labels(
            joined.select(
                "review_id", "product_code", "labels.*", "service", "attempts"
            )
        )
        status = when(is_labelled(), "labelled").otherwise("waiting")
        return labelled.fillna({"attempts": 0}).withColumn("status", status)

    def complete(self, reviews: DataFrame) -> DataFrame:
        """Return the union of the reviews' existing labels and those provided by the service."""
        columns = ["review_id", "product_code", *LABELS]
        return (
            reviews.select(*columns)
            .unionByName(self.labels(reviews).select(*columns))
            .where(is_labelled())
        )


def _iter_hash_batches(texts: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield all texts in hash-bucketed batches, partitioned on disk so each can be read independently."""
    texts, (count,) = materialize_with_aggregates(texts, F.count("*"))
    if count:
        spark = texts.sparkSession
        num_batches = math.ceil(count / batch_size)
        staging_path = f"{create_scratch_folder(spark, 'texts')}/slices"
        bucketed = texts.withColumn("slice", hash_bucket("text_sha256", num_batches))
        partitioned_writer(bucketed, ["slice"]).parquet(staging_path)
        staged = spark.read.schema(bucketed.schema).parquet(staging_path)
        yield from (
            staged.where(col("slice") == batch_id) for batch_id in range(num_batches)
        )


def _get_pending_reviews(reviews: DataFrame) -> DataFrame:
    pending = reviews.where(~is_labelled() & (col("review_text") != ""))
    return pending.withColumn("text_sha256", sha2("review_text", 256))
