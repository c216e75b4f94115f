"""Streaming recommendations: per-cart recommendations and similar items across model releases."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from shoplens.functions.arrays import collect_in_order
from shoplens.operators import events
from shoplens.operators.enrichment import with_similar_codes
from shoplens.operators.events import ARRIVAL_ORDER, ARRIVAL_TYPE, CART_ADD, PURCHASE
from shoplens.operators.frames import union_all
from shoplens.operators.recommend import recommend_from_seeds
from shoplens.operators.search import DEFAULT_TOP_K, validate_top_k
from shoplens.sources.commits import CommitLog, UpsertTable
from shoplens.sources.vector_store import VectorStore
from shoplens.streaming.job import StreamJob
from shoplens.streaming.search import RememberingSearch
from shoplens.workspace import materialize

CART_SCHEMA = f"customer bigint, product_code string, last_action struct<arrival: {ARRIVAL_TYPE}, is_add: boolean>"
CART_RECOMMENDATIONS_SCHEMA = "customer bigint, cart_size bigint, items array<struct<rank: int, product_code: string, score: double>>"
SIMILAR_ITEMS_SCHEMA = """
    partition_id bigint, msg_offset bigint, model string, selected_code string, similar_codes array<string>
"""


class CartJob(StreamJob):
    """Tracks each customer's cart and maintains the top ``k`` recommendations for its contents.

    Carts are unbounded and never expire, so they are stored in a table with one row per customer and product.
    """

    def __init__(self, item_vectors: DataFrame, folder: str, k: int = DEFAULT_TOP_K):
        super().__init__(item_vectors.sparkSession, folder)
        self.k = validate_top_k(k)
        self.search = RememberingSearch(item_vectors)
        self.carts = UpsertTable(
            self.spark, f"{folder}/carts", CART_SCHEMA, ["customer", "product_code"]
        )
        self.served = UpsertTable(
            self.spark,
            f"{folder}/recommendations",
            CART_RECOMMENDATIONS_SCHEMA,
            ["customer"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        action = struct(
            events.arrival_sort_key().alias("arrival"),
            (col("event_type") == CART_ADD).alias("is_add"),
        )
        actions = events.decode_product_actions(stream_df, CART_ADD, PURCHASE)
        return actions.select("customer", "product_code", action.alias("last_action"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        actions = batch_df.filter(col("customer").isNotNull()).withColumn(
            "is_new", lit(True)
        )
        existing_items = self.carts.read(
            before=batch_id, matching=actions.select("customer")
        ).withColumn("is_new", lit(False))
        cart_items = materialize(
            actions.unionByName(existing_items)
            .groupBy("customer", "product_code")
            .agg(
                F.max("last_action").alias("last_action"),
                bool_or("is_new").alias("is_new"),
            )
        )
        self.carts.upsert(cart_items.filter("is_new"), batch_id)

        seeds = cart_items.filter("last_action.is_add").withColumnRenamed(
            "product_code", "seed"
        )
        ranked_items = collect_in_order(struct("rank", "product_code", "score"), "rank")
        recommendations = (
            recommend_from_seeds(seeds, ["customer"], self.search, self.k)
            .groupBy("customer")
            .agg(ranked_items.alias("items"))
        )
        # A cart without seeds gets a null list, so the upsert clears its stored recommendations.
        cart_sizes = cart_items.groupBy("customer").agg(
            count_if("last_action.is_add").alias("cart_size")
        )
        self.served.upsert(
            cart_sizes.join(recommendations, "customer", "left"), batch_id
        )

    def result(self) -> DataFrame:
        return self.served.read().select("customer", "cart_size", inline("items"))


class ReleaseRegistry:
    """Records each deployed version of an item store and the event arrival time at which it takes effect."""

    def __init__(self, store: VectorStore):
        self.store = store
        self.log = CommitLog(
            store.spark,
            f"{store.path}/releases",
            "model string, version bigint, from_micros bigint",
        )

    def deploy(
        self, model: str, vectors: DataFrame, effective_from: datetime | None = None
    ) -> None:
        """Replace the stored vectors, effective now by default. The first release also covers all earlier events."""
        version = self.store.replace(vectors)
        effective_ts = (
            current_timestamp() if effective_from is None else lit(effective_from)
        )
        release = self.store.spark.range(version, version + 1, numPartitions=1).toDF(
            "version"
        )
        self.log.write(
            release.withColumns(
                {"model": lit(model), "from_micros": unix_micros(effective_ts)}
            )
        )

    def history(self) -> list[Row]:
        """Return one row per deployment, oldest first."""
        return sorted(
            self.log.read_all().collect(), key=lambda release: release.version
        )


class SimilarItemsJob(StreamJob):
    """Appends similar items for each browse event's selected product, using the active release.

    The release is chosen by the event's arrival time, so backlogged events are not scored by a later model.
    """

    def __init__(self, releases: ReleaseRegistry, folder: str, k: int = DEFAULT_TOP_K):
        super().__init__(releases.store.spark, folder)
        self.releases = releases
        self.k = validate_top_k(k)
        self.answers = CommitLog(self.spark, f"{folder}/answers", SIMILAR_ITEMS_SCHEMA)
        self._searches: dict[int, RememberingSearch] = {}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return events.with_selected_product(
            events.decode_browse_events(stream_df)
        ).select(*ARRIVAL_ORDER, "selected_code")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self.releases.history()
        if not history:
            raise RuntimeError("deploy a model before starting the job")
        active_version = lit(history[0].version)
        for release in history[1:]:
            active_version = when(
                unix_micros("arrived_at") >= release.from_micros, release.version
            ).otherwise(active_version)
        self._searches = {
            version: self._searches.get(version)
            or RememberingSearch(self.releases.store.read(version))
            for (version,) in batch_df.select(active_version).distinct().collect()
        }
        results = []
        for model, version, _ in history:
            if version in self._searches:
                release_events = batch_df.filter(active_version == version).withColumn(
                    "model", lit(model)
                )
                results.append(
                    with_similar_codes(release_events, self._searches[version], self.k)
                )
        if results:
            self.answers.write(union_all(results), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read_all()
