"""Tokenize documents and split long ones into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoplens.llm.batches import (
    select_id_and_text,
    split_on_whitespace,
    rebatch_by_text_bytes,
)
from shoplens.llm.tokenizing import WordTokenCache, group_tokens_by_word

_WORDS_PER_CALL = 64
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return ``doc_id, piece, start, length, ids`` per piece.

    Only documents longer than ``max_length`` tokens are split. ``ids`` holds little-endian 32-bit integers.
    The file must define a ``tokenizers`` tokenizer that drops whitespace, ignores case and splits letters
    from punctuation. Words are then independent, so each distinct word is tokenized only once.

    A null or empty text yields one piece containing only ``eos_id``. Duplicate rows each yield their own
    pieces, and other columns are not read.
    """
    if max_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_independent_words(Tokenizer.from_str(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized_word_cache = WordTokenCache(
            partial(_tokenize, Tokenizer.from_str(tokenizer_json))
        )
        raw_word_cache = WordTokenCache(
            lambda words: normalized_word_cache(_pre_tokenize(words))
        )
        for batch in rebatch_by_text_bytes(batches):
            yield _split_into_pieces(
                batch["doc_id"],
                raw_word_cache(split_on_whitespace(batch["text"])),
                max_length,
                eos_id,
            )

    return select_id_and_text(docs).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _require_independent_words(tokenizer: Tokenizer) -> None:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if encode("One  more,\nLine.") != [
        token for word in ("one", "more", ",", "line", ".") for token in encode(word)
    ]:
        raise ValueError(
            "the tokenizer must drop white space, ignore case and part letters from punctuation"
        )


def _pre_tokenize(words: pa.Array) -> pa.ListArray:
    """Normalize ``Word,`` to ``word`` and ``,`` so that variants share a cache entry. Irregular words are unchanged."""
    stripped = pc.ascii_rtrim(words, ".,:;!?")
    is_alphabetic = pc.match_substring_regex(stripped, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$")
    punctuation = pc.replace_substring_regex(words, "^[^.,:;!?]+", "")
    return split_on_whitespace(
        pc.if_else(
            is_alphabetic,
            pc.binary_join_element_wise(pc.ascii_lower(stripped), punctuation, " "),
            words,
        )
    )


def _tokenize(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Tokenize words in batches, which is far cheaper than one call each, and map tokens back to words by offset."""
    word_list = words.to_pylist()
    word_starts = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy() + 1)])
    ids, token_ends = [], []
    for batch_start in range(0, len(word_list), _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            " ".join(word_list[batch_start : batch_start + _WORDS_PER_CALL]),
            add_special_tokens=False,
        )
        ids += encoding.ids
        token_ends.append(
            word_starts[batch_start]
            + np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[1::2]
        )
    return group_tokens_by_word(
        np.searchsorted(word_starts, np.concatenate(token_ends), side="right") - 1,
        np.array(ids),
        len(word_list),
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    flat_tokens = np.insert(tokens.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (
        np.concatenate([[0], np.cumsum(piece_lengths)]) * flat_tokens.itemsize
    ).astype(np.int32)
    ids = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_tokens)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_length,
        piece_lengths,
        ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
