"""Tests that token IDs match the tokenizer libraries and that cached texts are not re-encoded."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curate.llm import queries
from curate.llm.token_counts import TokenCache, count_tokens
from curate.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_multiset, parquet_files

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c \u0085 　aZ1.,'é日\U0001f600",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load("byte_bpe_50k.json")


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=20,
        max_size=60,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)


def test_word_splitting_matches_library_across_code_points(tokenizer):
    texts = [
        f"x a{char}b 1{char}2 .{char}. {char}{char}z" for char in map(chr, range(0x900))
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)


def test_other_tokenizer_types_encode_full_texts():
    texts = [*EDGE_CASE_TEXTS, "Two  Words </s>", generate_text(1, 50)]
    processor = sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    expected = {
        "word_bpe_49k.json": reference_token_ids(texts, "word_bpe_49k.json"),
        "piece_bpe_32k.model": processor.encode([text or "" for text in texts]),
    }
    assert {
        name: Tokenizer.load(name).encode(pa.array(texts)).to_pylist()
        for name in expected
    } == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_counts_every_row_and_caches_each_text_once(
    spark, folder, tokenizer, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("curate.llm.token_counts.MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000), "x" * 50_000]),
        (None, "one"),
        (3, "one"),
        (3, "another"),
    ]
    counts_df = count_tokens(documents(spark, rows), tokenizer, TokenCache(folder))

    expected_ids = reference_token_ids(text for _, text in rows)
    assert collect_multiset(counts_df) == Counter(
        (row[0], len((row[1] or "").encode()), len(ids))
        for row, ids in zip(rows, expected_ids)
    )
    assert TokenCache(folder).read(tokenizer).count() == len(
        {text or "" for _, text in rows}
    )


def test_encodes_only_cache_misses_per_tokenizer(spark, folder, tokenizer):
    cache = TokenCache(folder)
    docs_df = documents(spark, [(1, "known"), (2, "new")])
    cache.append(
        tokenizer,
        spark.sql(
            "SELECT unhex(sha2('known', 256)) AS digest, 77L AS n_tokens FROM range(2)"
        ),
    )
    assert collect_multiset(
        count_tokens(docs_df, tokenizer, cache), "doc_id", "n_tokens"
    ) == {(1, 77): 1, (2, 1): 1}

    cache_files = parquet_files(folder)
    assert collect_multiset(
        count_tokens(documents(spark, [(3, " known ")]), tokenizer, cache, F.trim),
        "n_tokens",
    ) == {77: 1}
    assert parquet_files(folder) == cache_files
    assert collect_multiset(
        count_tokens(docs_df, Tokenizer.load("word_bpe_49k.json"), cache), "n_tokens"
    ) == {1: 2}


def test_empty_input_returns_no_counts(spark, folder, tokenizer):
    assert (
        count_tokens(documents(spark, []), tokenizer, TokenCache(folder)).collect()
        == []
    )


def test_token_counts_query_matches_library(spark, generated_tables):
    docs = queries.read_corpus_table(spark, generated_tables).collect()
    expected_ids = reference_token_ids(doc.text for doc in docs)
    assert collect_by_id(queries.token_counts(spark, generated_tables)) == {
        doc.doc_id: (doc.doc_id, len(doc.text.encode()), len(ids), len(ids) > 1024)
        for doc, ids in zip(docs, expected_ids)
    }


@pytest.mark.parametrize("texts", [[None], ["", ""], [" "], ["word"], [" a b"]])
def test_encodes_batches_with_few_or_no_words(tokenizer, texts):
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(texts)


def test_invalid_utf8_is_encoded_as_replacement_characters(tokenizer):
    # The invalid UTF-8 is synthetic test data.
    assert tokenizer.encode(
        pa.array([b"a b\x80c d"])
    ).to_pylist() == reference_token_ids(["a b�c d"])
