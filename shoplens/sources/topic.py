"""Topics of keyed messages: Kafka, a file-based substitute and replayable archives.

All topic types use the ``schemas.MESSAGES`` schema. *Arrival order* is defined by
``arrived_at``, then ``partition_id``, then ``msg_offset``.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, lit, size

from shoplens import schemas
from shoplens.functions.arrays import literal_array_get
from shoplens.functions.hashing import hash_bucket
from shoplens.operators.ranking import with_row_number
from shoplens.sources import filesystem
from shoplens.workspace import materialize, create_scratch_folder

REPLAY_BYTES_PER_CORE = 128 * 2**20
KAFKA_MESSAGES_PER_CORE = 500_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    from_start: bool = False

    def stream(self) -> DataFrame:
        """Subscribe to the topic. Without a checkpoint, start at the latest offsets unless ``from_start`` is set."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest" if self.from_start else "latest",
            # Allow a Kafka partition with a hot key to be split across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(
                KAFKA_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
            ),
            **self.options,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> int:
        """Publish ``(msg_key, payload)`` rows with at-least-once delivery and return the row count."""
        records = materialize(
            messages.select(col("msg_key").alias("key"), col("payload").alias("value"))
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format("kafka").options(**options).save()
        return records.count()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """An append-only Parquet folder that emulates a message broker. Supports one publisher at a time."""

    spark: SparkSession
    path: str
    partitions: int = 3

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(schemas.MESSAGES)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, bounded: bool = True) -> DataFrame:
        """Stream the topic from the start, oldest files first. ``bounded`` limits the micro-batch size."""
        reader = self.spark.readStream.schema(schemas.MESSAGES).option(
            "recursiveFileLookup", True
        )
        return (
            reader.option("maxBytesPerTrigger", _batch_bytes(self.spark))
            if bounded
            else reader
        ).parquet(self.path)

    def publish(self, messages: DataFrame) -> int:
        """Append ``(msg_key, payload)`` rows, assigning topic partitions by key hash, and return the row count."""
        filesystem.make_folder(self.spark, self.path)
        max_offsets = dict(
            self.read().groupBy("partition_id").agg(F.max("msg_offset")).collect()
        )
        last_offset = literal_array_get(
            (max_offsets.get(i, -1) for i in range(self.partitions)), "partition_id"
        )
        partitioned = messages.withColumn(
            "partition_id", hash_bucket("msg_key", self.partitions)
        )
        numbered = with_row_number(partitioned, ["payload"], within=["partition_id"])
        numbered.select(
            col("partition_id").cast("bigint"),
            (last_offset + col("position")).alias("msg_offset"),
            current_timestamp().alias("arrived_at"),
            "msg_key",
            "payload",
        ).write.mode("append").parquet(self.path)
        return numbered.count()


@dataclass(frozen=True)
class TopicArchive:
    """A topic's archived messages, stored in any row order as a single Parquet file or dataset."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self._spread(self._scan())

    def stream(self) -> DataFrame:
        """Stream the whole archive in a single micro-batch, without copying it."""
        parent, _, name = self.path.rpartition("/")
        # The file stream source rejects a single file path but accepts a glob that matches it.
        return self._spread(
            self.spark.readStream.schema(schemas.MESSAGES).parquet(
                f"{parent}/{{{name}}}"
            )
        )

    def replay(self, cutoffs: Sequence[datetime] = ()) -> Iterator[DataFrame]:
        """Replay the archive incrementally, adding the next arrival-time segment to the stream on each yield.

        Run a job to completion on each yielded stream: it receives the messages in arrival order and
        restarts at every cutoff. Extra cutoffs are added as needed to keep each micro-batch within
        ``REPLAY_BYTES_PER_CORE``. If there are no cutoffs at all, the archive is streamed in place.
        """
        return (stream for _, stream in self.stages(cutoffs))

    def stages(
        self, requested_cutoffs: Sequence[datetime]
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(stage, stream)`` for each ``replay`` stream; ``stage`` counts the requested cutoffs passed."""
        flagged = sorted(
            [(ts.astimezone(UTC), 1) for ts in requested_cutoffs]
            + [(ts, 0) for ts in self._even_pauses()]
        )
        cutoffs = [ts for ts, _ in flagged]
        stage_ids = accumulate((is_requested for _, is_requested in flagged), initial=0)
        if not cutoffs:
            yield 0, self.stream()
            return
        folder = create_scratch_folder(self.spark, "replay")
        cutoff_array = array(*map(lit, cutoffs))
        segment_col = size(
            F.filter(cutoff_array, lambda cutoff: cutoff <= col("arrived_at"))
        )
        self._scan().withColumn("stretch", segment_col).write.partitionBy(
            "stretch"
        ).parquet(f"{folder}/waiting")
        topic = FolderTopic(self.spark, f"{folder}/delivered")
        filesystem.make_folder(self.spark, topic.path)
        for segment_id, stage in enumerate(stage_ids):
            pending_path = f"{folder}/waiting/stretch={segment_id}"
            if filesystem.exists(self.spark, pending_path):
                filesystem.rename(
                    self.spark, pending_path, f"{topic.path}/{segment_id}"
                )
            yield stage, self._spread(topic.stream(bounded=False))

    def arrival_quantiles(self, num_segments: int) -> list[datetime]:
        """Return timestamps that split the archive into segments of similar row count, or none if it is empty."""
        seconds = self._scan().select(col("arrived_at").cast("double").alias("seconds"))
        quantiles = seconds.approxQuantile(
            "seconds",
            [i / num_segments for i in range(1, num_segments)],
            0.01 / num_segments,
        )
        return [datetime.fromtimestamp(quantile, UTC) for quantile in quantiles]

    def _even_pauses(self) -> list[datetime]:
        num_segments = math.ceil(
            filesystem.size_in_bytes(self.spark, self.path) / _batch_bytes(self.spark)
        )
        return self.arrival_quantiles(num_segments) if num_segments > 1 else []

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGES).parquet(self.path)

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition if the archive has too few input splits to keep the cores busy, since decoding is CPU-bound."""
        cores = self.spark.sparkContext.defaultParallelism
        if 2 * self._scan().rdd.getNumPartitions() > cores:
            return messages
        return messages.repartition(cores, "partition_id", "msg_offset")


def _batch_bytes(spark: SparkSession) -> int:
    return REPLAY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
