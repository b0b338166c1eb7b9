"""Test that source targets match iterative water-filling and samples are within half a document of the target."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from curate.llm import queries
from curate.llm.mixing import mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_workers,
    split_words,
)
from tests.support import collect_multiset, largest_task_share

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *(
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), "large")
        for doc_id in range(600)
    ),
    *(
        (doc_id, generate_text(doc_id, 30), source)
        for doc_id, source in enumerate(["", "B", "ｚ", "\U0001f600", None] * 9, 600)
    ),
    *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 700)),
    *[(800, "the same row", "repeats")] * 500,
    (None, "no id", "B"),
    (801, None, "wordless"),
]


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    remaining = budget * sum(sizes.values())
    while uncapped:
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: cap
            for source in uncapped
            if targets[source] > (cap := max_epochs * sizes[source])
        }
        if not capped:
            break
        targets, uncapped, remaining = (
            targets | capped,
            uncapped - capped.keys(),
            remaining - sum(capped.values()),
        )
    return targets


def assert_valid_mixture(
    plan_df, rows: list, weights, budget: float = 1.0, max_epochs: float = 3
) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    expected_rows = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    assert collect_multiset(plan_df, "doc_id", "size", "source") == expected_rows

    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    if not isinstance(weights, dict):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    for source, target in water_fill(sizes, weights, budget, max_epochs).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size <= max_epochs * row.size
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


@pytest.mark.parametrize(
    ("weights", "budget"),
    [
        ((5, 2, 1), 1.0),
        ((5, 2, 1), 0.2),
        ((1,), 10.0),
        ({"large": 1, None: 3, "absent": 9}, 1.0),
    ],
)
def test_allocates_budget_by_weight_up_to_epoch_cap(spark, weights, budget):
    assert_valid_mixture(
        plan_mix(documents(spark, ROWS, SCHEMA), weights, budget), ROWS, weights, budget
    )


def test_mix_replicates_complete_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [*ROWS, (802, generate_text(1, 50_000), "large")], SCHEMA
    )
    planned_counts = Counter()
    for row in plan_mix(docs_df, (5, 2, 1), budget=0.2).collect():
        planned_counts[row.doc_id] += row.copies

    mixed_df = mix_sources(docs_df.repartition(3), (5, 2, 1), budget=0.2)
    assert (
        collect_multiset(mixed_df, "doc_id")
        == +planned_counts
        != collect_multiset(
            mix_sources(docs_df, (5, 2, 1), budget=0.2, seed=1), "doc_id"
        )
    )
    assert set(collect_multiset(mixed_df)) <= set(
        collect_multiset(docs_df)
    ) and not uses_python_workers(mixed_df)


def test_heavily_duplicated_row_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("curate.llm.mixing._REPEATS_PER_PART", 30)
    mixed_df = mix_sources(
        documents(spark, [(1, "the same row", "any")] * 1000, SCHEMA), (1,), budget=2.5
    )
    assert mixed_df.count() == 2500 and largest_task_share(mixed_df) < 0.35


@pytest.mark.parametrize("operator", [plan_mix, mix_sources])
def test_empty_input_returns_empty_mix(spark, operator):
    assert operator(documents(spark, [], SCHEMA), (5, 2, 1)).collect() == []


def test_query_mixes_all_documents_without_python_workers(spark, generated_tables):
    plan_df = queries.source_mix(spark, generated_tables)
    rows = (
        queries.read_corpus_table(spark, generated_tables)
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_valid_mixture(plan_df, rows, (5, 2, 1))
    assert not uses_python_workers(plan_df)
