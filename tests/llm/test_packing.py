import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm import queries
from shoplens.llm.packing import BinPacker, assemble_sequences, best_fit
from shoplens.llm.token_pieces import tokenize_into_pieces
from shoplens.llm.tokenizing import WordTokenCache, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def compute_expected_chunks(texts, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER_FILE)))
    chunks = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_idx, start, len(chunk), chunk.tobytes()))
    return chunks


def validate_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert all(
        sequence_length <= capacity for sequence_length in sequence_lengths.values()
    )
    return list(sequence_lengths.values())


def lengths(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], "length long"
    ).coalesce(2)


def test_chunk_token_ids_match_reference_tokenizer(spark):
    rng = random.Random(3)
    fragments = [*"aBeÉßİ \n.,!:'s1<|>", "́", " ", " ", "<|endoftext|>", "🚂", "Σ"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=40)) for _ in range(500)],
        make_random_text(60_000),
        "x" * 20_000,
    ]
    chunks = tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, texts), "ids", "length"),
        resolve_vocabulary_path(TOKENIZER_FILE),
        16,
        1,
    )
    assert collect_sorted_rows(chunks) == compute_expected_chunks(enumerate(texts), 16)


def test_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            make_documents_df(spark, []),
            resolve_vocabulary_path("byte_bpe_50k.json"),
            16,
            1,
        )


def test_cache_eviction_does_not_change_results():
    cache = WordTokenCache(
        lambda words: pa.array(
            [[len(w)] * len(w) for w in words.to_pylist()], pa.list_(pa.int32())
        ),
        2,
    )
    for _ in range(3):
        assert cache(pa.array([["a", "bb", "a"], [], ["ccc"]])).to_pylist() == [
            [1, 2, 2, 1],
            [],
            [3, 3, 3],
        ]
        assert cache(pa.array([["bb"]])).to_pylist() == [[2, 2]]


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([6, 8, 2, 4, 1], 10) == (
        [0, 1, 1, 0, 2],
        [0, 0, 8, 6, 0],
        [10, 10, 1],
    )


def test_packing_rounds_merge_underfilled_bins_across_groups(spark):
    sizes = random.Random(4).choices(range(1, 60), k=3000)
    packed_df = BinPacker(1000, group_size=40, fan_in=5).pack(lengths(spark, sizes))
    assert collect_sorted_rows(packed_df, "length") == [
        (size,) for size in sorted(sizes)
    ]
    unmerged_df = BinPacker(1000, group_size=40, fan_in=40, full_share=0).pack(
        lengths(spark, sizes)
    )
    min_bins = math.ceil(sum(sizes) / 1000)
    assert (
        len(validate_sequence_lengths(packed_df, 1000))
        <= 1.05 * min_bins
        < 0.8 * len(validate_sequence_lengths(unmerged_df, 1000))
    )


def test_preserves_bins_that_cannot_be_merged(spark):
    assert (
        validate_sequence_lengths(
            BinPacker(10, group_size=32, fan_in=16).pack(lengths(spark, [6] * 300)), 10
        )
        == [6] * 300
    )


def test_handles_nulls_column_conflicts_empty_input_and_oversized_chunks(spark):
    packed_df = BinPacker(10).pack(
        with_conflicting_columns(
            lengths(spark, [None, 0, 10, 5, 5]), "offset", "item", "bin", "row"
        )
    )
    assert validate_sequence_lengths(packed_df, 10) == [10, 10]
    assert collect_sorted_rows(packed_df, "item", "bin", "row") == [("theirs",) * 3] * 5
    assert (
        BinPacker(10)
        .pack(queries.document_pieces(make_documents_df(spark, [])))
        .count()
        == 0
    )
    with pytest.raises(Exception, match="fits no sequence"):
        BinPacker(10).pack(lengths(spark, [11]))


def test_assemble_sequences_concatenates_chunks(spark):
    docs = make_documents_df(
        spark,
        [make_random_text(30), None, make_random_text(3), make_random_text(3)],
        [1, None, 2, 2],
    )
    packed_df = BinPacker(16).pack(
        tokenize_into_pieces(docs, resolve_vocabulary_path(TOKENIZER_FILE), 16, 1)
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    chunks = collect_sorted_rows(packed_df, "sequence_id", "offset", "ids")
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for sequence_id, offset, ids in chunks
    )
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, _, ids in chunks)


def test_packing_plan_includes_all_chunks_with_near_optimal_sequence_count(
    spark, data_dir
):
    plan = queries.packing_plan(spark, data_dir)
    chunks = compute_expected_chunks(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        ),
        4096,
    )
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert (
        collect_sorted_rows(plan, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = validate_sequence_lengths(plan, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
