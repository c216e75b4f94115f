"""Access to the shop's tables, stored in a folder as one ``<name>.parquet`` dataset per table."""

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.session import configure
from shoplens.sources.topic import TopicArchive


class Shop:
    """Reads tables by name with their declared schemas: ``Shop(spark, folder)["products"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[table]).parquet(self.path(table))

    def topic(self) -> TopicArchive:
        """Return the archived activity topic, for replay into a streaming job."""
        return TopicArchive(self.spark, self.path("user_activity"))

    def messages(self) -> DataFrame:
        """Read all archived messages from the activity topic."""
        return self.topic().read()
