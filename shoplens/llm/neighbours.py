"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. Queries visit leaves in best-first
order, and the number of visits is increased until the measured recall reaches a target. Queries are routed to
the vector blocks they visit, so no task holds more than one block and one batch of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shoplens.functions.arrays import literal_array_get
from shoplens.llm.frames import bounded_sample, checkpoint_frame
from shoplens.llm.kmeans_tree import KMeansTree
from shoplens.llm.leaf_scan import NEIGHBOURS_SCHEMA, to_embedding_matrix, scan_leaves
from shoplens.operators.ranking import top_k_per_group

_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class Calibration:
    """The number of leaf ``visits`` per query and the ``recall`` it achieved on the sampled queries."""

    visits: int
    recall: float


class TreeIndex:
    """A vector index over rows with ``vec_id`` and ``embedding``. Queries use the same columns.

    The tree is fitted on at most ``sample_size`` vectors, with up to ``leaf_size`` of them per leaf. Each tile
    has at most roughly ``block_rows`` vectors and as many queries, so a hot leaf is split across many tiles.

    Rows are dropped if their id is null, or their vector is null, is all zeros, contains a null or non-finite
    value, or differs from the most common dimension. Rows are deduplicated by id, keeping the greatest vector.
    An empty index returns no results, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 64,
        sample_size: int = 100_000,
        block_rows: int = 16_384,
    ):
        valid_vectors = checkpoint_frame(_clean_vectors(vectors))
        self.dimension = (
            valid_vectors.agg(mode(size("embedding"), deterministic=True)).first()[0]
            or 1
        )
        valid_vectors = valid_vectors.filter(size("embedding") == self.dimension)
        sample = bounded_sample(valid_vectors, sample_size, "vec_id").toArrow()
        tree = KMeansTree(
            (
                to_embedding_matrix(sample)
                if len(sample)
                else np.zeros((1, self.dimension))
            ),
            branching,
            leaf_size,
        )
        self.tree, self.block_rows = tree, block_rows

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", pa.array(tree.leaves_of(to_embedding_matrix(batch)))
                )

        self.members = checkpoint_frame(
            valid_vectors.mapInArrow(
                assign_leaves, f"{valid_vectors.schema.toDDL()}, leaf int"
            )
        )
        leaf_counts = dict(self.members.groupBy("leaf").count().collect())
        self.leaf_sizes = np.array(
            [leaf_counts.get(leaf, 0) for leaf in range(len(tree.leaf_numbers))]
        )
        # Adjacent leaves are usually visited together, so consecutive leaves are stored and scanned as one bundle.
        start_blocks = (np.cumsum(self.leaf_sizes) - self.leaf_sizes) // block_rows
        self.bundles = np.unique(start_blocks, return_inverse=True)[1]

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 500
    ) -> Calibration:
        """Increase leaf visits until mean recall minus two standard errors reaches ``recall``.

        Recall is measured on at most ``sample_size`` queries.
        """
        sample = bounded_sample(
            self._queries(queries), sample_size, "query_id"
        ).toArrow()
        ground_truth = (
            self._exact(sample, k).groupBy("query_id").agg(collect_list("leaf"))
        )
        true_leaves = dict(ground_truth.collect())
        leaf_ranks = []
        if not true_leaves:
            return Calibration(1, 1.0)
        for query_id, query in zip(
            sample["query_id"].to_pylist(), to_embedding_matrix(sample)
        ):
            if query_id in true_leaves:
                leaf_ranks.append(
                    np.argsort(list(self.tree.best_bins(query)))[true_leaves[query_id]]
                )
        visits = 1
        while True:
            recalls = np.array([np.mean(ranks < visits) for ranks in leaf_ranks])
            if (
                visits >= len(self.leaf_sizes)
                or recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= recall
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = min(math.ceil(1.1 * visits), len(self.leaf_sizes))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's top ``k`` neighbours in its first ``visits`` leaves as ``query_id, rank, vec_id, score``.

        Ties go to the smaller id. A query never matches its own id, and visits additional leaves if it has too
        few candidates to return ``k`` results.
        """
        routed = checkpoint_frame(self._route(self._queries(queries), k, visits))
        query_counts = dict(routed.groupBy("bundle").count().collect())
        vector_counts = np.bincount(self.bundles, self.leaf_sizes)
        num_batches = self._parts(
            [query_counts.get(bundle, 0) for bundle in range(len(vector_counts))]
        )
        num_blocks = self._parts(vector_counts)
        members = self.members.withColumn(
            "bundle", literal_array_get(self.bundles, "leaf")
        )
        tiles = [
            routed.withColumn(
                "batch", _hash_partition("query_id", num_batches)
            ).withColumn("block", _explode_partitions(num_blocks)),
            members.withColumn("batch", _explode_partitions(num_batches)).withColumn(
                "block", _hash_partition("vec_id", num_blocks)
            ),
        ]
        left, right = (side.groupBy("bundle", "batch", "block") for side in tiles)
        candidates = left.cogroup(right).applyInArrow(
            lambda query_batch, block: scan_leaves(query_batch, block, k),
            NEIGHBOURS_SCHEMA,
        )
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        return (
            _clean_vectors(queries)
            .filter(size("embedding") == self.dimension)
            .withColumnRenamed("vec_id", "query_id")
        )

    def _exact(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force search for a small set of queries, which is sent to every partition of the index."""

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from scan_leaves(queries, pa.table(batch), k).to_batches()

        return _top_k_per_query(
            self.members.mapInArrow(scan_partition, NEIGHBOURS_SCHEMA), k
        )

    def _route(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return one row per query and ``bundle``, with the ``leaves`` to visit in that bundle."""
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        bundles = self.bundles.tolist()

        def route_query(query: np.ndarray) -> dict[int, list[int]]:
            ranked_leaves = tree.best_bins(query)
            leaves = list(islice(ranked_leaves, visits))
            while leaf_sizes[leaves].sum() <= k and len(leaves) < len(leaf_sizes):
                leaves.append(next(ranked_leaves))
            leaves_by_bundle: dict[int, list[int]] = {}
            for leaf in leaves:
                leaves_by_bundle.setdefault(bundles[leaf], []).append(leaf)
            return leaves_by_bundle

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                chunk
                for input_batch in batches
                for chunk in pa.table(input_batch).to_batches(_QUERIES_PER_BATCH)
            ):
                routes = enumerate(map(route_query, to_embedding_matrix(batch)))
                row_indices, bundle_ids, leaves = zip(
                    *[
                        (row_index, *entry)
                        for row_index, route in routes
                        for entry in route.items()
                    ]
                )
                routed = batch.take(list(row_indices)).append_column(
                    "bundle", pa.array(bundle_ids)
                )
                yield routed.append_column(
                    "leaves", pa.array(leaves, pa.list_(pa.int32()))
                )

        return queries.mapInArrow(
            route_partition, f"{queries.schema.toDDL()}, bundle long, leaves array<int>"
        )

    def _parts(self, rows_by_bundle) -> Column:
        return literal_array_get(
            [math.ceil(num_rows / self.block_rows) for num_rows in rows_by_bundle],
            col("bundle").cast("int"),
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vectors = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _hash_partition(key: str, num_partitions: Column) -> Column:
    return pmod(xxhash64(key), num_partitions)


def _explode_partitions(num_partitions: Column) -> Column:
    return explode(when(num_partitions > 0, sequence(lit(0), num_partitions - 1)))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
