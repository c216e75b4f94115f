"""Basic topic consumers, each tracking its own offsets."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, when

from shoplens import schemas
from shoplens.operators.events import decode_messages
from shoplens.sources.commits import CommitLog
from shoplens.streaming.job import StreamJob


class LandingJob(StreamJob):
    """Writes raw messages unchanged to a landing table, exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.subscription = CommitLog(
            spark, f"{folder}/subscription", "partition_id bigint, last_skipped bigint"
        )
        self.landed = CommitLog(spark, f"{folder}/messages", schemas.MESSAGES)

    def subscribe_after(self, backlog: DataFrame) -> None:
        """Start consuming after the latest offsets in ``backlog``, as a new Kafka consumer does by default.

        Only the first call takes effect, so a restart resumes instead of skipping ahead again.
        """
        self.subscription.write(
            backlog.groupBy("partition_id").agg(
                F.max("msg_offset").alias("last_skipped")
            ),
            0,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        joined = stream.join(self.subscription.read_latest(), "partition_id", "left")
        return joined.filter(
            col("last_skipped").isNull() | (col("msg_offset") > col("last_skipped"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landed.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.landed.read_all()


class Consumer(StreamJob):
    """Records every consumed message, keeping the payload only for those that match ``predicate``."""

    def __init__(self, spark: SparkSession, folder: str, predicate: Column):
        super().__init__(spark, folder)
        self.accepts = predicate
        self.receipts = CommitLog(
            spark, f"{folder}/receipts", f"{schemas.MESSAGES}, is_accepted boolean"
        )

    @classmethod
    def for_metrics(cls, spark: SparkSession, folder: str) -> Self:
        """Create a consumer that accepts every valid event."""
        return cls(spark, folder, col("problem").isNull())

    @classmethod
    def for_recommendations(cls, spark: SparkSession, folder: str) -> Self:
        """Create a consumer that accepts valid events with a non-empty browsing history."""
        return cls(spark, folder, col("problem").isNull() & (size("history") > 0))

    def transform(self, stream: DataFrame) -> DataFrame:
        flagged = decode_messages(stream).withColumn("is_accepted", self.accepts)
        masked = flagged.withColumn("payload", when(col("is_accepted"), col("payload")))
        return masked.select(*self.receipts.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.receipts.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the accepted messages."""
        return self.receipts.read_all().filter("is_accepted").drop("is_accepted")

    def progress(self) -> DataFrame:
        """Return each partition's consumed and accepted message counts and offset range, across all runs."""
        by_partition = self.receipts.read_all().groupBy("partition_id")
        return by_partition.agg(
            count("*").alias("messages"),
            count_if("is_accepted").alias("accepted"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
