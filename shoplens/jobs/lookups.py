"""Serve nearest-neighbour product lookups from an item store's persisted index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shoplens.functions.arrays import collect_in_order, array_or_empty
from shoplens.models.cell_index import DEFAULT_CELLS
from shoplens.operators.search import (
    DEFAULT_TOP_K,
    DEFAULT_PROBES,
    ApproximateSearch,
    to_queries,
)
from shoplens.sources.vector_store import VectorStore
from shoplens.workspace import materialize


class ItemLookup:
    """Nearest-neighbour lookups pinned to the store's latest version at construction time.

    Each lookup searches ``probes`` of the index's ``cells``; probing every cell gives exact results.
    The index is saved when the store is loaded and maintained on upsert, so lookups do not refit it.
    """

    def __init__(
        self,
        store: VectorStore,
        cells: int = DEFAULT_CELLS,
        probes: int = DEFAULT_PROBES,
    ):
        version = store.versions.latest()
        self.items = store.read(version)
        self.search = ApproximateSearch(store.index(cells, version=version))
        self.probes = probes

    def by_vector(self, queries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` items for each ``(query_id, embedding)`` row."""
        return self.search.nearest(queries, k, self.probes)

    def by_code(self, codes: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` other items for each product in the single-column DataFrame ``codes``."""
        return self.search.nearest(
            to_queries(self.items, codes), k, self.probes, exclude_self=True
        )

    def answers(self, codes: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return one row per distinct code, with a ``found`` flag and, if it is in the store, its ranked ``items``."""
        query_ids = materialize(codes.toDF("query_id").distinct())
        item = struct("product_code", "distance", "score")
        neighbours = (
            self.by_code(query_ids, k)
            .groupBy("query_id")
            .agg(collect_in_order(item, "rank").alias("items"))
        )
        joined = query_ids.join(to_queries(self.items), "query_id", "left").join(
            neighbours, "query_id", "left"
        )
        found = col("embedding").isNotNull()
        return joined.select(
            "query_id",
            found.alias("found"),
            when(found, array_or_empty("items")).alias("items"),
        )
