"""Shared tokenizer utilities: vocabulary file lookup and per-word token caching."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of ``filename`` in ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs access to it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(folder, filename)


class WordTokenCache:
    """Convert word lists to token lists, calling ``tokenize`` only on cache misses.

    The cache is cleared once it holds ``capacity`` words, which bounds memory use without affecting results.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], capacity: int = 1_000_000
    ):
        self.tokenize, self.capacity = tokenize, capacity
        self._forget()

    def __call__(self, word_lists: pa.ListArray) -> pa.ListArray:
        if len(self.words) >= self.capacity:
            self._forget()
        encoded = word_lists.values.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.string())
        cache_indices = (
            pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        if is_new.any():
            new_words = distinct_words.filter(is_new)
            cache_indices[is_new] = len(self.words) + np.arange(len(new_words))
            self.words = pa.concat_arrays([self.words, new_words])
            self.tokens = pa.concat_arrays([self.tokens, self.tokenize(new_words)])
        tokens_by_word = self.tokens.take(cache_indices).take(encoded.indices)
        return pa.ListArray.from_arrays(
            tokens_by_word.offsets.take(word_lists.offsets), tokens_by_word.values
        )

    def _forget(self) -> None:
        self.words, self.tokens = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def group_tokens_by_word(
    word_indices: np.ndarray, tokens: np.ndarray, word_count: int
) -> pa.ListArray:
    """Group tokens into one list per word. ``word_indices`` maps each token to its word and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(word_indices, np.arange(word_count + 1)),
        tokens.astype(np.int32),
    )
