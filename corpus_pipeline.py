"""From raw documents to training sequences: filter, de-duplicate, pseudonymise, mix and pack.

Each stage consumes the previous stage's output and is materialized before the next one starts, so losing an
executor recomputes at most part of one stage. Every stage except the last preserves its input columns.

Rows with a null id, text or source are processed normally, with null text treated as empty. Duplicate rows pass or
fail the quality filter together and are collapsed to one row by deduplication. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curate.llm import queries
from curate.llm.minhash import MinHash, drop_near_duplicates
from curate.llm.mixing import mix_sources
from curate.llm.packing import assemble_sequences, pack_documents
from curate.llm.pii import pseudonymise
from curate.llm.quality import filter_by_quality
from curate.llm.tokenizer import Tokenizer
from curate.session import build_session
from curate.storage.scratch import materialize

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, with those labelled good as the target distribution."""
    return filter_by_quality(docs, queries.read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% shingle similarity, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with pseudonyms of the same length."""
    return pseudonymise(docs, queries.get_pseudonym_key(spark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated rows, into training-length sequences."""
    return pack_documents(
        docs, Tokenizer.load(queries.TOKENIZER_FILE), queries.SEQUENCE_TOKENS
    )


STAGES: list[Stage] = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed document segments."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but include the token ids and return one row per sequence."""
    docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    tokenizer = Tokenizer.load(queries.TOKENIZER_FILE)
    return assemble_sequences(
        pack_documents(docs, tokenizer, queries.SEQUENCE_TOKENS, with_ids=True)
    )


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    options = parser.parse_args()
    training_sequences(build_session(), options.data_dir).write.parquet(options.output)
