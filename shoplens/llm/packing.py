"""Sequence packing using hierarchical best-fit bin packing.

Groups of bounded size are packed with best-fit decreasing. Nearly full bins are finalised. Underfull bins
become the items of the next round, which merges several groups. This repeats until a single group remains.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoplens.llm.frames import (
    AliasedFrame,
    broadcast_if_small,
    checkpoint_frame,
    checkpoint_and_count,
)

_PLACEMENTS_SCHEMA = "group long, item long, bin long, offset long, passed_on long"


@dataclass(frozen=True)
class BinPacker:
    """A distributed bin packer that packs about ``group_size`` items per task and merges ``fan_in`` groups per round.

    Bins filled to at least ``full_share`` of the capacity are final. Best fit leaves at most one bin per group
    half empty, so few underfull bins can ever be merged. Each group carries over at most its emptiest
    ``group_size / fan_in`` bins and finalises the rest, which bounds the group size in every round.
    """

    capacity: int
    group_size: int = 32_768
    fan_in: int = 16
    full_share: float = 0.99

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_size:
            raise ValueError(
                "needs a positive capacity and a fan-in from 2 to the group size"
            )

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

        A piece's ``length`` must be between 0 and the capacity; null is treated as 0. Pieces are hash-partitioned
        into groups so that every group gets the same length distribution. Pieces of equal length are packed in
        stored order, and duplicate rows are placed separately. Empty input returns no rows, and existing
        ``sequence_id`` and ``offset`` columns are overwritten.
        """
        aliased = AliasedFrame(pieces)
        size = coalesce(aliased["length"].cast("long"), lit(0))
        validated_size = when(size.between(0, self.capacity), size).otherwise(
            raise_error("a piece fits no sequence")
        )
        with_item_id = aliased.rows.withColumns(
            {"size": validated_size, "item": monotonically_increasing_id()}
        )
        checkpointed, num_items = checkpoint_and_count(with_item_id)
        num_groups = max(1, math.ceil(num_items / self.group_size))
        items = checkpointed.select(
            pmod(xxhash64("item"), lit(num_groups)).alias("group"), "item", "size"
        )
        packed_pieces = checkpointed.join(self._places(items, num_groups), "item")
        return aliased.restore(
            packed_pieces, sequence_id=col("bin"), offset=col("offset")
        )

    def _places(self, items: DataFrame, num_groups: int) -> DataFrame:
        """Run this and all remaining packing rounds recursively and return the final ``item, bin, offset``."""
        limits = (
            self.capacity,
            self.full_share * self.capacity,
            self.group_size // self.fan_in,
        )
        placements = items.groupBy("group").applyInArrow(
            lambda group: _pack_group(group, *limits), _PLACEMENTS_SCHEMA
        )
        if num_groups == 1:
            return broadcast_if_small(placements.select("item", "bin", "offset"))
        placements = checkpoint_frame(placements)
        underfull_bins = placements.filter(col("passed_on").isNotNull()).selectExpr(
            f"group div {self.fan_in} AS group", "bin AS item", "passed_on AS size"
        )
        bin_mapping = self._places(
            underfull_bins, math.ceil(num_groups / self.fan_in)
        ).toDF("bin", "new_bin", "shift")
        remapped = placements.join(bin_mapping, "bin", "left").selectExpr(
            "item",
            "coalesce(new_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
        return broadcast_if_small(remapped)


def best_fit(
    sizes: Sequence[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits. Return item bins, item offsets and bin loads."""
    bins, offsets, loads = [], [], []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sizes:
        index = bisect_left(bins_by_free_space, (size, 0))
        if index < len(bins_by_free_space):
            bin_id = bins_by_free_space.pop(index)[1]
        else:
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        insort(bins_by_free_space, (capacity - loads[bin_id], bin_id))
    return bins, offsets, loads


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id, ids`` and per-piece ``doc_ids, lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = [
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    ]
    return (
        packed_pieces.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
    )


def _pack_group(
    group: pa.Table, capacity: int, full_threshold: float, max_carryover: int
) -> pa.Table:
    """Pack one group with best-fit decreasing, identifying each bin by the id of its first item.

    If a bin carries over to the next round, that item's row holds the bin's load in ``passed_on``.
    """
    items = group.sort_by([("size", "descending"), ("item", "ascending")])
    bins, offsets, loads = map(np.array, best_fit(items["size"].to_pylist(), capacity))
    first_item_indices = np.unique(bins, return_index=True)[1]
    emptiest_bins = np.argsort(loads, kind="stable")[:max_carryover]
    null_mask = np.ones(len(items), bool)
    null_mask[
        first_item_indices[emptiest_bins[loads[emptiest_bins] < full_threshold]]
    ] = False
    placements = {
        "bin": items["item"].take(first_item_indices[bins]),
        "offset": offsets,
    }
    carryover_loads = pa.array(loads[bins], mask=null_mask)
    return pa.table(
        {
            "group": items["group"],
            "item": items["item"],
            **placements,
            "passed_on": carryover_loads,
        }
    )
