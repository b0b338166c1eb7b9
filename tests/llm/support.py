"""Small test corpora and brute-force reference implementations of the operators. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curate.sources.local import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\x00b\x0bc\x1cd e",
    "日本語 \U0001f600 é",
    "<|endoftext|>",
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row place text_hash digest size kept copies node start source_key is_target set_0 a.b".split()

_VOCABULARY = ["the", "of", "and"] * 100 + [f"w{i}x" for i in range(500)]
_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, adding extra columns to expose name collisions in the operators."""
    return table(spark, rows, schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(_VOCABULARY, k=num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_file: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_repeat_masks(
    sequences: Iterable[Sequence], width: int
) -> list[list[bool]]:
    """Return a mask per sequence marking the elements covered by a repeat of an earlier window."""
    seen, masks = set(), []
    for sequence in sequences:
        masks.append([False] * len(sequence))
        for start in range(len(sequence) - width + 1):
            window = sequence[start : start + width]
            if window in seen:
                masks[-1][start : start + width] = [True] * width
            seen.add(window)
    return masks


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_TO_LOWER_CASE))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicate_rows(
    texts: dict[int, str | None], threshold_percent: int
) -> dict[int, tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    component_ids = expected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return {
        doc_id: (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in component_ids.items()
    }


def expected_embedding_duplicate_rows(
    rows: Sequence[Sequence], threshold: float = 0.93
) -> dict[int, tuple]:
    """Compute the expected duplicates for (id, label, vector) rows. Assumes every vector is valid."""
    ids, labels, vectors = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = expected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    return {
        vec_id: (vec_id, degrees[vec_id], component_id, component_id == vec_id)
        for vec_id, component_id in component_ids.items()
    }


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
