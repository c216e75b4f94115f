"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs are found with a count-vector R-tree. A corpus does not fit in one tree, so sets are first
partitioned into canopies without separating any similar pair:

1. Prune sets with too many globally unique shingles to match anything. This eliminates most sets.
2. Deduplicate identical sets, keeping one representative.
3. Apply prefix filtering: similar sets must share one of their rarest shingles. Sets connected this way form a canopy.

Each canopy is split into tiles of bounded size, and each tile builds and searches its own tree.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from shoplens.llm.components import connected_components
from shoplens.llm.count_tree import CountTree
from shoplens.llm.frames import AliasedFrame, broadcast_if_small, checkpoint_frame
from shoplens.llm.shingles import build_shingle_sets
from shoplens.operators.ranking import top_k_per_group

# Minimum weight per set, which bounds the number of pairs in a tile of very small sets.
_MIN_WEIGHT = 256
_NUM_ANCHORS = 32


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    ``tile_shingles`` sets the size of each side of a tile, and ``screen_share`` is the fraction of the hash range
    that step 1 scans for unique shingles. Both shift work between steps without affecting results.
    Shingles are compared by their 64-bit hashes.

    Text that is null or has no words produces an empty set and matches nothing. Rows with a null id are ignored.
    Rows with the same id are treated as one document, with the matches of all its texts and the size of the
    largest. Empty input produces empty output. Other columns are not read.
    """

    width: int = 5
    percent: int = 80
    tile_shingles: int = 500_000
    screen_share: float = 1 / 3

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or self.tile_shingles < 1
            or not 0 <= self.screen_share <= 1
        ):
            raise ValueError(
                "needs a positive width and tile size, a percentage from 1 to 100 and a share up to 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id``, labelling each document with the minimum id in its component.

        Small canopies are searched exhaustively. Large ones are first queried with only their anchor sets, which
        connects near-duplicates in linear time. A second pass queries only with sets outside the largest component.
        """
        prepared = self._sort_out(docs)
        members = checkpoint_frame(self._with_anchors(prepared.members))

        def find_edges(assignments: DataFrame) -> DataFrame:
            return self._search(
                assignments, prepared.sets, _spanning_links, "id long, component long"
            )

        labels = connected_components(
            find_edges(_assign_join_roles(members, ("is_anchor", "true")))
        )
        non_anchors = checkpoint_frame(
            _flag_outside_largest_component(members.filter("NOT is_anchor"), labels)
        )
        edges = labels.union(prepared.copies)
        if not non_anchors.filter("is_outside").isEmpty():
            edges = edges.union(
                find_edges(_assign_exhaustive_roles(non_anchors, "is_outside"))
            )
        labelled = prepared.sizes.join(
            broadcast_if_small(connected_components(edges)), "id", "left"
        )
        return labelled.selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(component, id) AS component_id",
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_links``. Unlike ``components``, this compares all pairs of distinct near-duplicates."""
        prepared = self._sort_out(docs)
        assignments = _assign_exhaustive_roles(prepared.members, "true")
        counts = self._search(
            assignments, prepared.sets, _count_tile_edges, "digest binary, n_links long"
        )
        dup_counts = prepared.sets.select(
            "digest", (col("copies") - 1).alias("n_links")
        )
        totals = broadcast_if_small(
            counts.union(dup_counts)
            .groupBy("digest")
            .agg(F.sum("n_links").alias("n_links"))
        )
        doc_counts = prepared.digests.join(totals, "digest").select("id", "n_links")
        all_counts = doc_counts.union(prepared.sizes.select("id", lit(0)))
        return all_counts.groupBy(col("id").alias("doc_id")).agg(
            F.max("n_links").alias("n_links")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the document with the minimum id in each component. Rows with a null id are retained."""
        dup_ids = (
            self.components(docs)
            .filter(col("doc_id") != col("component_id"))
            .select("doc_id")
        )
        aliased = AliasedFrame(docs)
        return aliased.restore(
            aliased.rows.join(
                broadcast_if_small(dup_ids),
                aliased["doc_id"] == col("doc_id"),
                "left_anti",
            )
        )

    def _sort_out(self, docs: DataFrame) -> "_SortedOut":
        docs = docs.select(col("doc_id").cast("long"), "text").filter(
            col("doc_id").isNotNull()
        )
        pruned = checkpoint_frame(self._loners(docs))
        rows_per_id = (
            docs.groupBy(col("doc_id").alias("id")).count().join(pruned, "id", "left")
        )
        candidate_ids = rows_per_id.filter("size IS NULL OR count > 1").select(
            col("id").alias("doc_id")
        )
        hashed = build_shingle_sets(
            docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"),
            self.width,
        )
        candidate_sets = checkpoint_frame(
            hashed.withColumn("set", monotonically_increasing_id())
        )
        digests = checkpoint_frame(candidate_sets.drop("shingles"))
        non_empty = digests.filter(col("size") > 0)
        agg_exprs = [
            *_min_aggregates("set", "id"),
            count_distinct("id").alias("copies"),
        ]
        representatives = broadcast_if_small(
            non_empty.groupBy("digest", "size").agg(*agg_exprs)
        )
        sets = candidate_sets.select("set", "shingles").join(representatives, "set")
        return _SortedOut(
            sizes=pruned.union(digests.select("id", "size"))
            .groupBy("id")
            .agg(F.max("size").alias("size")),
            digests=non_empty.select("id", "digest"),
            copies=non_empty.join(
                representatives.selectExpr("digest", "id AS first"), "digest"
            ).select("id", "first"),
            sets=sets,
            members=self._canopies(sets, representatives.select("set", "id", "size")),
        )

    def _loners(self, docs: DataFrame) -> DataFrame:
        """Return ``id, size`` for sets with too many globally unique shingles to match any other set."""
        postings = build_shingle_sets(docs, self.width, self.screen_share).select(
            "id", "size", _explode_shingles()
        )
        doc_freqs = postings.groupBy("shingle").agg(
            count("*").alias("holders"), *_min_aggregates("id", "size")
        )
        unique_counts = (
            doc_freqs.filter(col("holders") == 1).groupBy("id", "size").count()
        )
        return unique_counts.filter(
            f"100 * (size - count) < {self.percent} * size"
        ).select("id", "size")

    def _canopies(self, sets: DataFrame, sizes: DataFrame) -> DataFrame:
        """Return the sets that have candidate matches, with their ``canopy``, ``weight`` and ``typical`` score.

        The smaller set of a similar pair must share a higher fraction of its shingles than the larger. Only sets
        flagged ``may_be_smaller`` share enough, so two unflagged sets cannot match.
        """
        postings = sets.select("set", "size", _explode_shingles())
        shared_shingles = broadcast_if_small(
            postings.groupBy("shingle").count().filter(col("count") > 1)
        )
        freq_rank = (
            row_number()
            .over(Window.partitionBy("set").orderBy(desc("count"), "shingle"))
            .cast("long")
        )
        # Prefix filter: an overlap of size n must include a shingle outside the set's n - 1 most frequent ones.
        ranked = postings.join(shared_shingles, "shingle").withColumn(
            "place", freq_rank
        )
        may_be_smaller = expr(
            f"{100 + self.percent} * place >= {2 * self.percent} * size"
        ).alias("may_be_smaller")
        prefixes = ranked.filter(f"100 * place >= {self.percent} * size")
        prefixes = checkpoint_frame(
            prefixes.select(
                "set", "shingle", may_be_smaller, expr("count / size AS typical")
            )
        )
        hubs = broadcast_if_small(
            prefixes.filter("may_be_smaller")
            .groupBy("shingle")
            .agg(F.min("set").alias("hub"))
        )
        labels = connected_components(
            prefixes.join(hubs, "shingle").select("set", "hub")
        ).toDF("set", "canopy")
        members = labels.union(
            labels.selectExpr("canopy AS set", "canopy").distinct()
        ).join(sizes, "set")
        set_stats = prefixes.groupBy("set").agg(
            F.max("may_be_smaller"), F.sum("typical")
        )
        members_with_stats = members.join(
            set_stats.toDF("set", "may_be_smaller", "typical"), "set"
        )
        return checkpoint_frame(
            members_with_stats.withColumn("weight", greatest("size", lit(_MIN_WEIGHT)))
        )

    def _with_anchors(self, members: DataFrame) -> DataFrame:
        """Flag the first-pass queries: every set if the canopy fits in one tile, otherwise its most typical sets."""
        is_large = F.sum("weight") > self.tile_shingles
        oversized = broadcast_if_small(
            members.groupBy("canopy").agg(is_large.alias("is_large")).filter("is_large")
        )
        anchors = top_k_per_group(
            members.join(oversized, "canopy"),
            ["canopy"],
            [desc("typical"), "set"],
            _NUM_ANCHORS,
        )
        joined = members.join(oversized, "canopy", "left").join(
            anchors.select("set", "rank"), "set", "left"
        )
        return joined.select(
            *members.columns, expr("is_large IS NULL OR rank IS NOT NULL AS is_anchor")
        )

    def _search(
        self, members: DataFrame, sets: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each tile, which pairs a ``batch`` of query sets with a ``slice`` of indexed sets."""
        group_keys = ["canopy", "pairing"]
        tile_keys = ["canopy", "pairing", "tile_batch", "tile_slice"]
        splits = [
            expr(f"ceil(sum(if({role}, weight, 0)) / {self.tile_shingles})")
            for role in ("asks", "indexed")
        ]
        grid = (
            members.groupBy(*group_keys)
            .agg(*splits)
            .toDF(*group_keys, "batches", "slices")
            .filter("batches * slices > 0")
        )
        bucket_cols = {
            "batch": pmod(xxhash64("set"), "batches"),
            "slice": pmod(xxhash64("set"), "slices"),
        }
        bucketed = members.join(broadcast_if_small(grid), group_keys).withColumns(
            bucket_cols
        )
        tiles_expr = """inline(array_union(
            if(indexed, transform(sequence(0L, batches - 1), n -> (n AS tile_batch, slice AS tile_slice)), array()),
            if(asks, transform(sequence(0L, slices - 1), n -> (batch AS tile_batch, n AS tile_slice)), array())))"""
        roles = [
            "asks AND tile_batch = batch AS asks",
            "indexed AND tile_slice = slice AS indexed",
        ]
        assignments = broadcast_if_small(
            bucketed.selectExpr("*", tiles_expr).selectExpr("set", *tile_keys, *roles)
        )
        percent = self.percent
        return (
            sets.join(assignments, "set")
            .groupBy(*tile_keys)
            .applyInArrow(lambda rows: kernel(rows, percent), schema)
        )


@dataclass(frozen=True)
class _SortedOut:
    """Preprocessing results: sizes of all documents, plus digests, exact-duplicate edges and canopies of candidates."""

    sizes: DataFrame
    digests: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame


def _explode_shingles() -> Column:
    return explode("shingles").alias("shingle")


def _min_aggregates(*names: str) -> list[Column]:
    return [F.min(name).alias(name) for name in names]


def _assign_join_roles(members: DataFrame, *pairings: tuple[str, str]) -> DataFrame:
    """Emit a row per member and ``pairing``: two SQL predicates for the query (``asks``) and ``indexed`` sides."""
    roles = [
        f"({n} AS pairing, {query} AS asks, {indexed} AS indexed)"
        for n, (query, indexed) in enumerate(pairings)
    ]
    return members.selectExpr("*", f"inline(array({', '.join(roles)}))")


def _assign_exhaustive_roles(members: DataFrame, is_query: str) -> DataFrame:
    """Assign join roles so that each query set is compared with every possible match exactly once."""
    return _assign_join_roles(
        members,
        (is_query, "may_be_smaller"),
        (f"{is_query} AND may_be_smaller", "NOT may_be_smaller"),
    )


def _flag_outside_largest_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag sets outside the largest component of their canopy."""
    labelled = members.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    sizes = labelled.groupBy("canopy", "component").count()
    largest = broadcast_if_small(
        sizes.groupBy("canopy").agg(max_by("component", "count").alias("largest"))
    )
    return labelled.join(largest, "canopy").withColumn(
        "is_outside", col("component") != col("largest")
    )


def _build_tile_index(
    tile: pa.Table, percent: int
) -> tuple[CountTree, np.ndarray, np.ndarray]:
    shingles = tile["shingles"].combine_chunks()
    hashes = shingles.values.to_numpy()
    tree = CountTree(
        [hashes[start:stop] for start, stop in pairwise(shingles.offsets.to_pylist())],
        percent,
    )
    return tree, np.flatnonzero(tile["asks"].to_numpy()), tile["indexed"].to_numpy()


def _spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Return at most one edge per set, skipping comparisons between sets that are already connected."""
    tree, queries, is_indexed = _build_tile_index(tile, percent)
    ids = tile["id"].to_numpy()
    labels = ids.copy()
    for query in queries:
        mask = is_indexed & (labels != labels[query])
        if mask.any():
            labels_to_merge = np.append(
                labels[tree.similar(query, mask)], labels[query]
            )
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table({"id": ids, "component": labels}).filter(labels != ids)


def _count_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    tree, queries, is_indexed = _build_tile_index(tile, percent)
    copies = tile["copies"].to_numpy()
    row_indices = np.arange(len(tile))
    counts = [
        copies[tree.similar(query, is_indexed & (row_indices != query))].sum()
        for query in queries
    ]
    return pa.table(
        {
            "digest": tile["digest"].take(queries),
            "n_links": pa.array(counts, pa.int64()),
        }
    )
