"""Queries that run each operator with its production settings on the full corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.llm.embedding_dedup import RotationQuantizer, near_duplicate_vectors
from curate.llm.minhash import MinHash, find_near_duplicates
from curate.llm.mixing import plan_mix
from curate.llm.packing import pack_documents
from curate.llm.pii import pseudonym_report
from curate.llm.quality import classify_quality
from curate.llm.recompression import remove_repeated_words
from curate.llm.suffix_dedup import remove_repeated_bytes
from curate.llm.token_counts import TokenCache, count_tokens
from curate.llm.tokenizer import Tokenizer
from curate.sources.tables import Tables
from curate.storage.location import Location
from curate.storage.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

# Spark config keys for the persistent token count cache directory and the pseudonymisation key.
TOKEN_CACHE_CONF = "spark.curate.tokenCache"
PSEUDONYM_KEY_CONF = "spark.curate.pseudonymSecret"

# This key is public, so anyone can reverse its pseudonyms. It lets queries run on synthetic data without configuration.
_DEMO_KEY = "public demonstration key"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(Tables(spark, data_dir).location(name).path)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation key from the session config, falling back to the public demo key."""
    return spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY).encode()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over 1,024 tokens."""
    cache_dir = spark.conf.get(TOKEN_CACHE_CONF, None)
    cache = TokenCache(
        Location(spark, cache_dir)
        if cache_dir
        else create_scratch_folder(spark, "token-cache")
    )
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir), Tokenizer.load(TOKENIZER_FILE), cache
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, returning each document's removed word count and a hash of the remaining text."""
    deduped_df = remove_repeated_words(read_corpus_table(spark, data_dir), window=20)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte spans, returning each document's removed byte count and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_corpus_table(spark, data_dir),
        Tokenizer.load(TOKENIZER_FILE),
        SEQUENCE_TOKENS,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 Jaccard similarity over five-word shingles, and flag the one kept per cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), MinHash(threshold=0.85)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the positively labelled documents, and flag the rows kept by resampling."""
    return classify_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII and secrets in each document, and count the replacements by type."""
    return pseudonym_report(
        read_corpus_table(spark, data_dir), get_pseudonym_key(spark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    return plan_mix(
        read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors at 0.93 cosine similarity, returning each one's edge count, cluster and kept flag."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        RotationQuantizer(threshold=0.93),
    )
