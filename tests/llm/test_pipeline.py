"""Test that each corpus pipeline stage processes the output of the previous stage."""

import struct
from collections import Counter

import pytest

import corpus_pipeline
from curate.llm import queries
from curate.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_token_ids,
    generate_text,
    table,
)

SCHEMA = "doc_id long, text string, source string"


def write_data_folder(spark, folder, rows: list, labels: list) -> str:
    documents(spark, rows, SCHEMA).write.parquet((folder / "documents.parquet").path)
    table(spark, labels, "doc_id long, quality int").write.parquet(
        (folder / "labels.parquet").path
    )
    return folder.path


def test_each_stage_applies_its_transformation(spark, folder):
    # The low-quality documents and the email address are synthetic.
    low_quality = [
        (doc_id, generate_text(doc_id, 100).replace(" ", " ### "), "web")
        for doc_id in range(100, 140)
    ]
    clean = [
        (doc_id, generate_text(doc_id, 200), "web" if doc_id > 5 else "books")
        for doc_id in range(1, 49)
    ]
    clean += [
        (0, f"{generate_text(0, 200)} jo@example.com", "books"),
        (None, generate_text(99, 50), "books"),
    ]
    clean += [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 60)]
    duplicates = [
        clean[0],
        (50, clean[1][1], "web"),
        (51, apply_random_edits(clean[2][1], 1, 1), "web"),
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(2, 32)),
        *((doc_id, 0) for doc_id in range(100, 120)),
    ]
    data_dir = write_data_folder(
        spark, folder, low_quality + clean + duplicates, labels
    )

    docs_df = queries.read_corpus_table(spark, data_dir)
    columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs[name] = Counter(row[:3] for row in docs_df.collect())

    assert stage_outputs["quality"] == Counter(clean + duplicates)
    assert stage_outputs["near_dedup"] == Counter(clean)
    assert [
        (doc_id, "jo@example" in text)
        for doc_id, text, _ in stage_outputs["pii"] - Counter(clean)
    ] == [(0, False)]
    assert {
        count
        for (_, _, source), count in stage_outputs["mixing"].items()
        if source == "books"
    } == {3}
    assert set(stage_outputs["mixing"]) < set(stage_outputs["pii"])
    expected_token_count = sum(
        len(token_ids) + 1
        for token_ids in reference_token_ids(
            text for _, text, _ in stage_outputs["mixing"].elements()
        )
    )
    assert sum(chunk.length for chunk in docs_df.collect()) == expected_token_count


@pytest.mark.usefixtures("large_table_plans")
def test_empty_input_produces_no_sequences(spark, folder):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, folder, [], [])).collect()
        == []
    )


def test_training_sequences_contain_token_ids_of_retained_documents(spark, folder):
    data_dir = write_data_folder(
        spark, folder, [(1, "a short text", "web"), (2, "A short text", "web")], []
    )
    (sequence,) = corpus_pipeline.training_sequences(spark, data_dir).collect()
    assert [token for (token,) in struct.iter_unpack("<I", sequence.ids)] == [
        *reference_token_ids(["a short text"])[0],
        0,
    ]
    assert sequence.doc_ids == [1]
