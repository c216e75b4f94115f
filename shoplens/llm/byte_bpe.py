"""Byte-level BPE implemented in recursive SQL and run by an in-process DuckDB in each partition.

Each word has one row per token, holding its byte range and the next token. Each iteration joins the rows to the
merge table and merges each word's leftmost lowest-rank pair; a word is finished when no mergeable pair remains.
Decoding joins token ids to their bytes and concatenates them in order. No shuffle is required.
"""

import base64
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplens.functions.arrays import array_or_empty
from shoplens.llm.batches import (
    split_batch_by_weight,
    select_id_and_text,
    rebatch_by_text_bytes,
)
from shoplens.llm.tokenizing import WordTokenCache, group_tokens_by_word

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LONG_WORD_BYTES = 64
_BATCH_BYTES = 1 << 20
_BATCH_TOKENS = 1 << 19

_BYTE_ROWS_SQL = "SELECT word, start, start + 1 AS stop, token, next_token, false AS finished FROM word_bytes"
_RANKED_PAIRS_SQL = "SELECT chain.*, rank FROM chain LEFT JOIN merges USING (token, next_token) WHERE NOT finished"

# Drop the pair's left row, store the merged token in its right row, and update the preceding row's next_token.
MERGE_LEFTMOST_PAIR_SQL = f"""
WITH RECURSIVE chain AS (
    {_BYTE_ROWS_SQL}
    UNION ALL (
        WITH ranked AS MATERIALIZED ({_RANKED_PAIRS_SQL}),
        least AS (SELECT word, min(rank::BIGINT << 32 | (start << 16) | stop) AS pair FROM ranked GROUP BY word),
        best AS (
            SELECT word, (pair >> 32)::INT AS merged, (pair >> 16 & 65535)::INT AS pair_start,
                   (pair & 65535)::INT AS seam
            FROM least
        )
        SELECT word, if(start = seam, pair_start, start), stop, if(start = seam, merged, token),
               if(stop = pair_start, merged, next_token), merged IS NULL
        FROM ranked JOIN best USING (word)
        WHERE start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM chain WHERE finished ORDER BY word, start
"""

# One merge per iteration would be quadratic in word length. A merge only creates pairs of higher rank, so later
# occurrences of the leftmost pair would be merged next anyway. For long words, merge them all in one iteration.
MERGE_ALL_OCCURRENCES_SQL = f"""
WITH RECURSIVE chain AS (
    {_BYTE_ROWS_SQL}
    UNION ALL (
        WITH ranked AS MATERIALIZED ({_RANKED_PAIRS_SQL}),
        best AS MATERIALIZED (SELECT word, min(rank) AS merged FROM ranked GROUP BY word),
        occurrences AS (
            SELECT word, start, stop, lag(stop) OVER (PARTITION BY word ORDER BY start) AS previous_stop
            FROM ranked JOIN best USING (word) WHERE rank = merged
        ),
        pairs AS MATERIALIZED (
            SELECT word, start AS pair_start, stop AS seam FROM occurrences
            QUALIFY (start - max(if(previous_stop = start, 0, start)) OVER (PARTITION BY word ORDER BY start))
                    // (stop - start) % 2 = 0
        )
        SELECT ranked.word, coalesce(own.pair_start, start), stop, if(own.seam IS NULL, token, merged),
               if(ahead.seam IS NULL, next_token, merged), merged IS NULL
        FROM ranked JOIN best USING (word)
        ANTI JOIN pairs AS gone ON gone.word = ranked.word AND gone.pair_start = start
        LEFT JOIN pairs AS own ON own.word = ranked.word AND own.seam = start
        LEFT JOIN pairs AS ahead ON ahead.word = ranked.word AND ahead.pair_start = stop
    )
)
SELECT word, token FROM chain WHERE finished ORDER BY word, start
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, if(count(spelling) = count(*), unhex(string_agg(spelling, '' ORDER BY place)), NULL) AS decoded
FROM text_tokens LEFT JOIN spellings USING (token)
GROUP BY text
"""


class BpeVocabulary:
    """Vocabulary loaded from a ranks file with one base64 token and its rank per line. Has no special tokens."""

    def __init__(self, ranks_file: str | Path, pattern: str = SPLIT_PATTERN):
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self.pattern = pattern
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "rank"],
        )
        self.spellings = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "spelling": map(bytes.hex, ranks),
            }
        )

    @contextmanager
    def database(self) -> Iterator:
        # Use a single thread because Spark allocates one core to the task.
        with duckdb.connect(config={"threads": "1"}) as conn:
            for name, table in (("merges", self.merges), ("spellings", self.spellings)):
                conn.register("given", table)
                conn.execute(f"CREATE TABLE {name} AS FROM given")
            yield conn

    def encode_words(self, conn, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        ends = np.cumsum(lengths)
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        token = self.byte_tokens[
            np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        ]
        next_token = np.roll(token, -1)
        next_token[ends - 1] = -1
        start = (np.arange(len(word_idx)) - (ends - lengths)[word_idx]).astype(np.int32)
        byte_rows = pa.table(
            {"word": word_idx, "start": start, "token": token, "next_token": next_token}
        )
        is_long = lengths[word_idx] > LONG_WORD_BYTES
        results = []
        for mask, statement in (
            (~is_long, MERGE_LEFTMOST_PAIR_SQL),
            (is_long, MERGE_ALL_OCCURRENCES_SQL),
        ):
            if mask.any():
                conn.register("word_bytes", byte_rows.filter(mask))
                results.append(conn.sql(statement).to_arrow_table())
        merged = pa.concat_tables(results).sort_by("word")
        return group_tokens_by_word(
            merged["word"].to_numpy(), merged["token"].to_numpy(), len(words)
        )


def encode(
    docs: DataFrame, vocab: BpeVocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id, ids``. ``with_decoded`` adds the ``decoded`` bytes in the same pass.

    Null and empty texts produce empty arrays. Texts and words are never truncated. Each input row produces
    one output row regardless of its id. Other columns are not read.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenize = regex.compile(vocab.pattern).findall
        with vocab.database() as conn:
            token_cache = WordTokenCache(partial(vocab.encode_words, conn))
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                words = [
                    pretokenize(text, concurrent=False)
                    for text in batch["text"].to_pylist()
                ]
                ids = token_cache(pa.array(words, pa.list_(pa.string())))
                decoded = {"decoded": _decode(conn, ids)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, vocab: BpeVocabulary) -> DataFrame:
    """Decode ``ids`` into ``doc_id, decoded``. A null array gives empty bytes; a null or unknown id gives null."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with vocab.database() as conn:
            for batch in batches:
                for chunk in split_batch_by_weight(
                    batch, pc.list_value_length(batch["ids"]), _BATCH_TOKENS
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            "decoded": _decode(conn, chunk["ids"]),
                        }
                    )

    ids_df = encoded.select(
        col("doc_id").cast("long"),
        array_or_empty("ids").cast("array<int>").alias("ids"),
    )
    return ids_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


def _decode(conn, ids: pa.ListArray) -> pa.Array:
    tokens = ids.flatten()
    text_idx = np.repeat(np.arange(len(ids), dtype=np.int32), pc.list_value_length(ids))
    positions = np.arange(len(tokens), dtype=np.int32)
    conn.register(
        "text_tokens", pa.table({"text": text_idx, "place": positions, "token": tokens})
    )
    decoded = dict(conn.execute(CONCATENATE_TOKENS_SQL).fetchall())
    return pa.array([decoded.get(i, b"") for i in range(len(ids))], pa.binary())
