"""Test that importance resampling separates high- and low-quality documents and samples proportionally to weight."""

import numpy as np
import pytest

from curate.llm import queries
from curate.llm.quality import (
    ImportanceModel,
    classify_quality,
    filter_by_quality,
    resample,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tests.support import collect_multiset, final_plan

LABEL_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark, generated_tables):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, generated_tables, name)
        for name in ("documents", "labels")
    )
    predictions = collect_by_id(
        classify_quality(docs_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out = labels_df.filter("doc_id % 3 = 0").collect()
    assert (
        np.mean([predictions[label.doc_id].kept == label.quality for label in held_out])
        > 0.93
    )


def test_query_retention_rate_matches_positive_label_rate(spark, generated_tables):
    (positive_rate,) = (
        queries.read_corpus_table(spark, generated_tables, "labels")
        .selectExpr("avg(quality)")
        .first()
    )
    prediction_counts = collect_multiset(
        queries.document_quality(spark, generated_tables), "kept"
    )
    assert prediction_counts[True] == round(positive_rate * prediction_counts.total())


def test_samples_exactly_k_rows_by_weight_regardless_of_partitioning(spark):
    # Each word contributes two features, each of which doubles the weight.
    model = ImportanceModel(np.full(8, np.log(2)))
    docs_df = documents(
        spark, [(doc_id, "word" if doc_id % 2 else "") for doc_id in range(20_000)]
    )

    def sample_ids(df, seed: int) -> set[int]:
        return set(
            collect_multiset(resample(df, model, 0.02, seed).filter("kept"), "doc_id")
        )

    sample = sample_ids(docs_df, seed=1)
    assert len(sample) == 400
    assert np.mean([doc_id % 2 for doc_id in sample]) == pytest.approx(0.8, abs=0.06)
    assert (
        sample_ids(docs_df.repartition(3), seed=1)
        == sample
        != sample_ids(docs_df, seed=2)
    )


def test_drops_low_quality_documents_and_preserves_edge_case_rows(spark):
    # The low-quality documents are synthetic.
    low_quality = [
        (doc_id, generate_text(doc_id, 100).replace(" ", " ### "))
        for doc_id in range(100, 140)
    ]
    clean = [
        *((doc_id, generate_text(doc_id, 200)) for doc_id in range(49)),
        (50, generate_text(50, 100_000)),
    ]
    clean += [
        *enumerate(EDGE_CASE_TEXTS, 60),
        clean[0],
        clean[0],
        (None, generate_text(1, 50)),
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(1, 31)),
        *((doc_id, 0) for doc_id in range(100, 120)),
    ]
    labels += [(100, 1), (31, None), (None, 1), (999, 0)]
    filtered_df = filter_by_quality(
        documents(spark, low_quality + clean), table(spark, labels, LABEL_SCHEMA)
    )
    assert collect_multiset(filtered_df) == collect_multiset(documents(spark, clean))
    assert "Exchange" not in final_plan(filtered_df)


def test_max_labels_limits_target_sample_but_not_output_rows(spark):
    docs_df = documents(
        spark, [(doc_id, f"own{doc_id} " * 100) for doc_id in range(40)]
    )
    labels_df = table(spark, [(doc_id, 1) for doc_id in range(1000)], LABEL_SCHEMA)
    predictions_df = classify_quality(docs_df, labels_df, max_labels=7).selectExpr(
        "log_weight > 0", "kept"
    )
    assert collect_multiset(predictions_df) == {(True, True): 7, (False, True): 33}


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], list(enumerate(EDGE_CASE_TEXTS))],
    ids=["no rows", "no words", "odd"],
)
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    predictions_df = classify_quality(
        documents(spark, rows), table(spark, [], LABEL_SCHEMA)
    )
    assert collect_multiset(predictions_df) == {
        (doc_id, 0.0, True): 1 for doc_id, _ in rows
    }
