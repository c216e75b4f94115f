"""Exact and approximate nearest-neighbour search by cosine distance.

Queries are ``(query_id, embedding)`` rows with distinct ids. Results are ``(query_id, rank,
product_code, distance, score)``, ranked by distance and then by product code. Zero vectors are
excluded from both queries and results.
"""

from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    transform,
    xxhash64,
)

from shoplens.functions.arrays import literal_array_get
from shoplens.functions.vectors import is_nonzero_vector, distance_to_score
from shoplens.models.cell_index import DEFAULT_CELLS, MAX_CELLS, CellIndex
from shoplens.operators.ranking import top_k_per_group
from shoplens.operators.tiles import BLOCK_ROWS, search_cells, search_excluding
from shoplens.workspace import materialize, materialize_with_aggregates

DEFAULT_TOP_K = 5
MAX_TOP_K = 50
MAX_COSINE_DISTANCE = 2.0
# Cells probed out of the default ten. ``recall_report`` shows the recall and cost of other values.
DEFAULT_PROBES = 3

# These tune exact search performance and never affect results. Smaller cells give tighter pruning bounds.
MIN_PRUNING_BLOCKS = 10
CELLS_PER_BLOCK = 32
TRAINING_ROWS_PER_CELL = 64
# Each tile replicates its vectors and emits its own top-k lists, so large searches need large tiles.
TILE_ROWS = 4 * BLOCK_ROWS


def validate_top_k(k: int) -> int:
    if not 1 <= k <= MAX_TOP_K:
        raise ValueError(f"the list length must be from 1 to {MAX_TOP_K}, not {k}")
    return k


def to_queries(vectors: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Convert stored vectors to queries, optionally filtered by the single-column DataFrame ``ids``."""
    queries = vectors.select(col("id").alias("query_id"), "embedding")
    return (
        queries
        if ids is None
        else queries.join(ids.toDF("query_id").distinct(), "query_id", "left_semi")
    )


def rank_candidates(
    candidates: DataFrame, k: int, exclude_self: bool = False
) -> DataFrame:
    """Merge the candidates from all tiles into a ranked top ``k`` for each query."""
    if exclude_self:
        candidates = candidates.filter(col("query_id") != col("product_code"))
    ranked = top_k_per_group(candidates, ["query_id"], ["distance", "product_code"], k)
    return ranked.select(
        "query_id",
        "rank",
        "product_code",
        "distance",
        distance_to_score(col("distance")).alias("score"),
    )


class ExactSearch:
    """Exact nearest-neighbour search over an item store, built once and reused across queries.

    A store of a few blocks is scanned in full. A larger one is clustered into small cells, and neighbouring
    cells are grouped into ten or more bundles that each fit in a tile. Each query searches its home bundle
    first, then uses the ``k``-th distance as a search radius and prunes bundles with no cell within it.

    Centroids are fitted on a sample of about 64 items per cell; all items are then assigned and searchable.
    ``block_rows`` overrides both the block size and the tile size.
    """

    def __init__(self, items: DataFrame, block_rows: int | None = None):
        self.store = items
        self.items = items.filter(is_nonzero_vector("embedding")).select(
            "id", "embedding"
        )
        self.block_rows = block_rows or BLOCK_ROWS
        self.tile_rows = block_rows or TILE_ROWS
        self.findable, self.size = self.items, self.items.count()
        if self.size >= self.block_rows:
            self.findable = _drop_excess_duplicates(self.items)
            self.size = self.findable.count()
        self.index, block_count = None, self.size // self.block_rows
        if block_count >= MIN_PRUNING_BLOCKS:
            cell_count = min(block_count * CELLS_PER_BLOCK, MAX_CELLS)
            sample = self.findable.sample(
                min(1.0, cell_count * TRAINING_ROWS_PER_CELL / self.size), seed=42
            )
            self.index = CellIndex.around(
                CellIndex.build(sample, cell_count, seeding="random").centroids,
                self.findable,
            )
            self.bundles = self.index.bundles(
                min(self.tile_rows, self.size // MIN_PRUNING_BLOCKS)
            )
            self.bundled = self.index.members.withColumn(
                "cell", literal_array_get(self.bundles, "cell").cast("int")
            )

    def nearest(self, queries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the ``k`` nearest items for each query."""
        return rank_candidates(
            self.candidates(
                queries.filter(is_nonzero_vector("embedding")), validate_top_k(k)
            ),
            k,
        )

    def similar(
        self, codes: DataFrame | None = None, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return the ``k`` nearest other items for every item, or only for those in the single-column ``codes``."""
        candidates = self.candidates(
            to_queries(self.items, codes), validate_top_k(k) + 1
        )
        return rank_candidates(candidates, k, exclude_self=True)

    def candidates_excluding(
        self, seeds: DataFrame, excluded: DataFrame, k: int
    ) -> DataFrame:
        """Return unranked candidates for ``(query_id, id)`` seeds, omitting ``excluded`` ``(query_id, id)`` pairs."""
        vectors = (
            seeds.join(self.items, "id").select("query_id", "embedding").distinct()
        )
        return search_excluding(vectors, self.items, excluded, k, self.block_rows)

    def candidates(self, queries: DataFrame, k: int) -> DataFrame:
        """Return unranked ``(query_id, product_code, distance)`` rows that include each valid query's top ``k``."""
        queries, (query_count,) = materialize_with_aggregates(queries, count("*"))
        return self._search(queries, query_count, k)

    def _search(self, queries: DataFrame, query_count: int, k: int) -> DataFrame:
        if self.index is None:
            probes = queries.withColumn("cells", array(lit(0)))
            members = self.findable.withColumn("cell", lit(0))
            return search_cells(
                probes, members, k, self.tile_rows, sizes=[(0, query_count, self.size)]
            )
        home_results, remaining_probes = self._search_at_home(queries, k)
        remaining_results = search_cells(
            remaining_probes, self.bundled, k, self.tile_rows
        )
        return remaining_results.unionByName(
            home_results.select(*remaining_results.columns)
        )

    def share_compared(self, queries: DataFrame, k: int = DEFAULT_TOP_K) -> float:
        """Return the fraction of query-item pairs that must still be compared after pruning."""
        if self.index is None:
            return 1.0
        _, probes = self._search_at_home(
            queries.filter(is_nonzero_vector("embedding")), k
        )
        probed_bundles = probes.select(explode(concat("home", "cells")).alias("cell"))
        pair_count = (
            probed_bundles.join(self.bundled.groupBy("cell").count(), "cell")
            .agg(F.sum("count"))
            .first()[0]
        )
        return (
            pair_count / (probes.count() * sum(self.index.sizes)) if pair_count else 0.0
        )

    def _search_at_home(
        self, queries: DataFrame, k: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``home`` bundle results, and the queries with their remaining unpruned bundles in ``cells``."""
        home_bundle = self._bundles_of(
            self.index.nearest_cells("embedding", 1)["cells"]
        )
        home_probes = materialize(queries.withColumn("cells", home_bundle))
        results = materialize(
            rank_candidates(
                search_cells(home_probes, self.bundled, k, self.tile_rows), k
            )
        )
        kth_distances = results.filter(col("rank") == k).select(
            "query_id", col("distance").alias("reach")
        )
        nearby_cells = self.index.cells_in_reach("embedding", "reach")
        probes = home_probes.withColumnRenamed("cells", "home").join(
            kth_distances, "query_id", "left"
        )
        probes = probes.fillna({"reach": MAX_COSINE_DISTANCE})
        return results, materialize(
            probes.withColumn(
                "cells", array_except(self._bundles_of(nearby_cells), "home")
            )
        )

    def _bundles_of(self, cells: Column) -> Column:
        return transform(
            cells, lambda cell: literal_array_get(self.bundles, cell).cast("int")
        )


class ApproximateSearch:
    """Approximate nearest-neighbour search that reads only the index cells nearest to each query."""

    def __init__(self, index: CellIndex):
        self.index = index

    @classmethod
    def over(
        cls, items: DataFrame, cell_count: int = DEFAULT_CELLS, seed: int = 42
    ) -> "ApproximateSearch":
        """Build an index over an item store. For large stores, use one cell per few thousand items."""
        return cls(CellIndex.build(items, cell_count, seed))

    def nearest(
        self,
        queries: DataFrame,
        k: int = DEFAULT_TOP_K,
        probes: int = DEFAULT_PROBES,
        exclude_self: bool = False,
    ) -> DataFrame:
        """The ``k`` nearest items within each query's ``probes`` nearest cells; all cells is exact.

        More cells are searched only if so many could hold too few items to fill a list.
        """
        fetch_k = validate_top_k(k) + exclude_self
        if probes < 1:
            raise ValueError(f"at least one cell must be searched, not {probes}")
        probes = max(
            probes, 1 + bisect_left(list(accumulate(sorted(self.index.sizes))), fetch_k)
        )
        nearest_cells = self.index.nearest_cells("embedding", probes)["cells"]
        routed = materialize(
            queries.filter(is_nonzero_vector("embedding")).withColumn(
                "cells", nearest_cells
            )
        )
        probed_cells = [
            cell for (cell,) in routed.select(explode("cells")).distinct().collect()
        ]
        members = self.index.members.filter(col("cell").isin(probed_cells))
        if any(self.index.sizes[cell] > BLOCK_ROWS for cell in probed_cells):
            members = _drop_excess_duplicates(members)
        return rank_candidates(search_cells(routed, members, fetch_k), k, exclude_self)

    def similar(
        self, k: int = DEFAULT_TOP_K, probes: int = DEFAULT_PROBES
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of every item, excluding self-matches."""
        return self.nearest(
            to_queries(self.index.members), k, probes, exclude_self=True
        )

    def recall_report(self, queries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Report ``recall`` and the ``scanned_share`` of items for each value of ``cells_searched``.

        A single exact search yields the whole curve, since a true neighbour is found as soon as
        its cell is probed.
        """
        members = self.index.members
        cell_count = self.index.cell_count
        neighbours = ExactSearch(members).nearest(queries, k)
        located = neighbours.join(
            members.select(col("id").alias("product_code"), "cell"), "product_code"
        )
        target_cells = (
            located.groupBy("query_id")
            .agg(collect_list("cell").alias("cells"))
            .join(queries, "query_id")
        )
        probe_stats = self.index.search_effort(target_cells).collect()
        curve = {
            "cells_searched": pa.array(range(1, cell_count + 1), pa.int32()),
            "recall": _cumulative_fractions(
                {step: hits for step, hits, _ in probe_stats}, cell_count
            ),
            "scanned_share": _cumulative_fractions(
                {step: scanned for step, _, scanned in probe_stats}, cell_count
            ),
        }
        return members.sparkSession.createDataFrame(pa.table(curve))


def _drop_excess_duplicates(items: DataFrame) -> DataFrame:
    """Keep the ``MAX_TOP_K + 1`` lowest ids per vector. Ties are broken by id, so the rest can never be returned."""
    # Sorting by the hash first avoids most full vector comparisons.
    hashed = items.withColumn("hash", xxhash64("embedding"))
    return materialize(
        top_k_per_group(hashed, ["hash", "embedding"], ["id"], MAX_TOP_K + 1).drop(
            "hash", "rank"
        )
    )


def _cumulative_fractions(counts: dict[int, int], step_count: int) -> pa.Array:
    total = sum(counts.values())
    running_total = 0
    fractions = []
    for step in range(step_count):
        running_total += counts.get(step, 0)
        fractions.append(running_total / total if total else None)
    return pa.array(fractions, pa.float64())
