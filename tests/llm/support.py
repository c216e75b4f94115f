"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "Ünï İ ß ΟΔΟΣ é 漢字 🚂🚂 no break line\x1cfield\x00nul\x85next",
    "It's 12,345.6 -- we'll see... <|endoftext|> <|ENDOFTEXT|>  \n\n  x  ",
]


def make_random_text(num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns, plus one that needs quoting."""
    return df.withColumns({name: lit("theirs") for name in (*column_names, "odd.name")})
