import base64
import hashlib
import random

import pytest
import tiktoken

from shoplens.llm import byte_bpe, queries
from shoplens.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> byte_bpe.BpeVocabulary:
    return byte_bpe.BpeVocabulary(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(2)
    tied_merge_texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "ab", "-=", "é漢")
        for size in range(1, 140)
    ]
    mixed_texts = ["".join(rng.choices("ab 's\n\t1.é 🚂", k=60)) for _ in range(200)]
    long_texts = [
        "a" * 100_001,
        " " * 5000 + "x",
        make_random_text(1000).replace(" ", ""),
        make_random_text(200_000),
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, *tied_merge_texts, *mixed_texts]
    encoded = byte_bpe.encode(
        make_documents_df(spark, texts),
        byte_bpe.BpeVocabulary(resolve_vocabulary_path(name)),
        with_decoded=True,
    )
    encode = build_tiktoken_encoding(name).encode_ordinary
    assert collect_sorted_rows(encoded) == [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_decode_handles_valid_empty_null_and_invalid_ids(spark, ranks):
    id_lists = [[15496, 995], [], None, [15496, None], [15496, 50256], [-1], [127]]
    decoded = byte_bpe.decode(
        spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>"),
        ranks,
    )
    assert [text for _, text in collect_sorted_rows(decoded)] == [
        b"Hello world",
        b"",
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_handles_duplicates_nulls_column_conflicts_and_empty_input(spark, ranks):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["Hello"] * 3, [None, 1, 1]), "ids", "decoded"
    )
    assert collect_sorted_rows(byte_bpe.encode(docs, ranks)) == [
        (None, [15496]),
        (1, [15496]),
        (1, [15496]),
    ]
    assert collect_sorted_rows(
        byte_bpe.encode(make_documents_df(spark, [None]), ranks, with_decoded=True)
    ) == [(0, [], b"")]
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents_df(spark, []), ranks), ranks
        ).count()
        == 0
    )


def test_round_trip_query_hashes_every_document(spark, small_data_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = build_tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary
    texts = collect_sorted_rows(
        queries.read_table(spark, small_data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256_hex(" ".join(map(str, encode(text)))),
            sha256_hex(text),
        )
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, small_data_dir)) == expected
    )
