"""Helpers for passing complete texts to Python tasks in size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from shoplens.llm.expressions import text_or_empty

BATCH_BYTES = 4 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose total weight, excluding the last row, is at most ``limit``."""
    sizes = weights.to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, stop in pairwise([*starts, len(sizes)]):
        yield batch.slice(start, stop - start)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size. Spark batches by row count, but memory usage scales with text bytes."""
    for batch in batches:
        yield from split_batch_by_weight(batch, pc.binary_length(batch["text"]), limit)


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = parts.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - np.searchsorted(empty_indices, offsets), parts.values.filter(is_word)
    )


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays)
    )
