"""Shingling: represent each text as a sorted set of 64-bit hashes of its word n-grams."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shoplens.llm.batches import (
    to_list_array,
    select_id_and_text,
    split_on_whitespace,
    rebatch_by_text_bytes,
)

# Any large odd number works, since the word hashes it combines are already uniformly distributed.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    docs: DataFrame, ngram_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return ``id``, the full set's ``size`` and ``digest``, and the sampled ``shingles`` for each document.

    Only shingles in the lowest ``sample_fraction`` of the hash range are kept. Text is ASCII-lowercased and
    split on ASCII whitespace. A text with fewer than ``ngram_size`` words has one shingle, and a text with no
    words has none.
    """
    max_hash = min(round(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingle_sets = list(_iter_shingle_hashes(batch["text"], ngram_size))
            shingles = to_list_array(
                [
                    hashes[: hashes.searchsorted(max_hash, side="right")]
                    for hashes in shingle_sets
                ]
            )
            summary_columns = {
                "size": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            }
            yield pa.record_batch(
                {"id": batch["doc_id"], **summary_columns, "shingles": shingles}
            )

    return select_id_and_text(docs).mapInArrow(
        shingle_partition, "id long, size long, digest binary, shingles array<long>"
    )


def _iter_shingle_hashes(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    word_lists = split_on_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.values.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    for start, stop in pairwise(word_lists.offsets.to_pylist()):
        if stop - start >= ngram_size:
            hashes = np.sort(ngram_hashes[start : stop - ngram_size + 1].view(np.int64))
            yield hashes[np.append(True, hashes[1:] != hashes[:-1])]
        else:
            short_text_hashes = (
                [xxhash.xxh3_64_intdigest(word_hashes[start:stop].tobytes())]
                if stop > start
                else []
            )
            yield np.array(short_text_hashes, np.uint64).view(np.int64)
