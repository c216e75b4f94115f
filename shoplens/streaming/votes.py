"""Running vote totals from the files that arrive during election day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoplens.functions.text import coalesce_unknown
from shoplens.operators.votes import clean_votes
from shoplens.sources.commits import CommitLog
from shoplens.streaming.job import StreamJob, batch_time


class VoteTallyJob(StreamJob):
    """Maintains vote totals per region and candidate, dropping duplicates however late they arrive.

    Deduplication keeps one state store entry per vote indefinitely, so each election needs its own folder.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "region string, candidate string, total_votes bigint, last_vote_at timestamp"
        self.totals = CommitLog(spark, f"{folder}/totals", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines large numbers of duplicates before the shuffle.
        grouped_votes = (
            clean_votes(stream_df)
            .withColumn("seen_in", batch_time())
            .groupBy(*stream_df.columns)
        )
        new_votes = grouped_votes.agg(F.min("seen_in").alias("seen_in")).filter(
            col("seen_in") == batch_time()
        )
        return new_votes.select(
            coalesce_unknown("region").alias("region"),
            "candidate",
            lit(1).alias("total_votes"),
            col("event_time").alias("last_vote_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped_counts = (
            self.totals.read_latest(before=batch_id)
            .unionByName(batch_df)
            .groupBy("region", "candidate")
        )
        totals = grouped_counts.agg(
            F.sum("total_votes").alias("total_votes"),
            F.max("last_vote_at").alias("last_vote_at"),
        )
        self.totals.write(totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read_latest()
