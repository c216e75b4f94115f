"""Queries that apply each operator, with its production settings, to a full table in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from shoplens.llm import byte_bpe
from shoplens.llm.expressions import text_or_empty
from shoplens.llm.frames import checkpoint_frame
from shoplens.llm.jaccard_join import JaccardJoin
from shoplens.llm.license_templates import BASE_PHRASES
from shoplens.llm.licenses import find_license_spans
from shoplens.llm.neighbours import TreeIndex
from shoplens.llm.packing import BinPacker
from shoplens.llm.pseudonyms import pseudonymise
from shoplens.llm.quality import BASE_RULES, Cascade
from shoplens.llm.secret_examples import generate_synthetic_findings
from shoplens.llm.secret_forest import SecretForest
from shoplens.llm.secret_scan import redact_secrets
from shoplens.llm.sharding import assign_shards
from shoplens.llm.token_pieces import tokenize_into_pieces
from shoplens.llm.tokenizing import resolve_vocabulary_path
from shoplens.session import configure

NUM_SHARDS = 8
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
MIN_LICENSE_COVERAGE = 0.6
PSEUDONYM_KEY_CONF = "spark.shoplens.pseudonyms.secret"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document an equal-count shard and a slot along a Hilbert curve over language, source and size."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    sharded = assign_shards(
        checkpoint_frame(doc_metadata), ["lang", "source", "size"], NUM_SHARDS
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def tree_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    index = TreeIndex(vectors)
    calibration = index.calibrate(queries, NUM_NEIGHBOURS)
    neighbours = index.search(queries, NUM_NEIGHBOURS, calibration.visits)
    return neighbours.withColumns(
        {
            "leaf_visits": lit(calibration.visits),
            "measured_recall": lit(calibration.recall),
        }
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails either base rule, and whether it passes the cascade."""
    docs = read_table(spark, data_dir, "documents")
    report_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = expr(" OR ".join(rule.rejects for rule in BASE_RULES)).alias(
        "base_failed"
    )
    return (
        Cascade()
        .tuned(docs, free=report_metrics)
        .judge(docs, report_metrics)
        .select("doc_id", *report_metrics, base_failed, "kept")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.BpeVocabulary(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key from the Spark session config."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        _log.warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key or "public demonstration key").select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_pseudonyms"),
        _join_sorted(array_distinct("pii_kinds")).alias("kinds"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets in each document, counting its candidates and how many were classified as secrets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return redact_secrets(
        docs, SecretForest.fit(generate_synthetic_findings(spark)), path="source"
    ).drop("source")


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add a CRC32 checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document piece when packed into 4,096-token sequences."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return BinPacker(SEQUENCE_TOKENS).pack(pieces.drop("ids"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, licence labels and ``score``, its highest template coverage."""
    spans = find_license_spans(read_table(spark, data_dir, "documents"))
    is_base = col("template") < len(BASE_PHRASES)
    label = col("label")
    report = spans.groupBy("scan", "doc_id", "n_words").agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("start"))).alias("first_word"),
        F.max(when(is_base, col("start"))).alias("last_word"),
        _join_sorted(collect_set(when(is_base, label))).alias("base_labels"),
        _join_sorted(
            collect_set(when(col("coverage") >= MIN_LICENSE_COVERAGE, label))
        ).alias("labels"),
        coalesce(F.max("coverage"), lit(0.0)).alias("score"),
    )
    return report.drop("scan")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at a Jaccard threshold of 0.8."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def _join_sorted(names: Column) -> Column:
    return array_join(sort_array(names), ",")
