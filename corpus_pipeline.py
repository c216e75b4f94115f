"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, pack.

    spark-submit corpus_pipeline.py /data/corpus /data/packed

Each stage's output is written as Parquet to the shared folder and read back as the next stage's input, so losing
an executor never recomputes an earlier stage. Every stage returns an empty DataFrame for empty input. All but the
last preserve their input columns, whatever those are, and pass null values through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shoplens import build_session, configure
from shoplens.llm.frames import AliasedFrame
from shoplens.llm.jaccard_join import JaccardJoin
from shoplens.llm.packing import BinPacker
from shoplens.llm.quality import Cascade
from shoplens.llm.queries import SEQUENCE_TOKENS, document_pieces, read_table
from shoplens.llm.secret_examples import generate_synthetic_findings
from shoplens.llm.secret_forest import SecretForest
from shoplens.llm.secret_scan import redact_secrets
from shoplens.workspace import create_scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped as too short."""
    configure(spark)
    return Cascade().tuned(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    configure(spark)
    return JaccardJoin().deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for modified texts. No documents are dropped."""
    forest = SecretForest.fit(generate_synthetic_findings(configure(spark)))
    aliased = AliasedFrame(docs)
    df = aliased.rows.withColumns(
        {"text": aliased["text"], "source": aliased["source"]}
    )
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(aliased["n_chars"])
    return aliased.restore(
        redact_secrets(df, forest, path="source"), text=col("text"), n_chars=n_chars
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    configure(spark)
    return BinPacker(SEQUENCE_TOKENS).pack(document_pieces(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.target
    )
