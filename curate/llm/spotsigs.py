"""Near-duplicate detection with spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a stopword (the anchor) plus a short chain of the content words that follow it. Stopwords are frequent
in prose and rare in menus and tables, so the signature set captures a document's main content rather than its
boilerplate. Sets are compared by Jaccard similarity, which cannot exceed the ratio of their sizes. Sets are
therefore partitioned by size, and only those in the same or adjacent partitions are intersected.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curate.llm.documents import doc_id
from curate.operators.joins import salted_join
from curate.storage.scratch import materialize

# Stopwords: articles, forms of "to be" and the most frequent particles in English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an and are as at be by for from in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se una y
    """.split())

# Signatures are 48 bits with the top bit set, so each formats as exactly twelve hex digits.
_SIGNATURE_BITS = 48

# Floating-point tolerance, so that rounding does not exclude a pair that lies exactly on a bound.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor that takes every ``distance``-th content word after an anchor, up to ``chain`` words.

    The start of a text is also an anchor, as is any word that follows ``max_gap`` consecutive content words.
    This ensures that short texts, lists and other languages also get signatures.
    """

    common_words: Sequence[str] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    max_gap: int = 8

    def signatures(self, text: Column) -> Column:
        """Return a text's sorted, distinct signatures as longs. The array is empty only for null or empty text.

        Words are lowercased runs of letters, marks and digits. A text with no such runs is treated as a single word.
        """
        words = F.regexp_extract_all(
            F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)
        )
        hashes = _evaluate_once(
            words, lambda tokens: F.when(F.size(tokens) > 0, self._chains(tokens))
        )
        truncated = F.transform(
            F.coalesce(hashes, F.array(F.xxhash64(text))), _truncate_hash
        )
        empty_array = F.array().cast("array<long>")
        return F.when(text != "", F.sort_array(F.array_distinct(truncated))).otherwise(
            empty_array
        )

    def _chains(self, words: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(words) - 1)

        def build_chains(content_positions: Column) -> Column:
            def hash_chain(anchor: Column, start: Column) -> Column:
                steps = range(
                    self.distance - 1, self.distance * self.chain, self.distance
                )
                return F.xxhash64(
                    anchor,
                    *(
                        F.get(words, F.get(content_positions, start + step))
                        for step in steps
                    ),
                )

            def hash_chain_after_gap(pos: Column, i: Column) -> Column:
                is_anchor = (
                    pos - F.get(content_positions, i - self.max_gap) == self.max_gap
                )
                return F.when(is_anchor, hash_chain(words[pos], i + 1))

            # The i-th stopword has "pos - i" content words before it, which is also the index of the next content word.
            stopword_positions = F.array_except(positions, content_positions)
            return F.concat(
                F.array(hash_chain(words[0], F.lit(0))),
                F.transform(
                    stopword_positions, lambda pos, i: hash_chain(words[pos], pos - i)
                ),
                F.array_compact(F.transform(content_positions, hash_chain_after_gap)),
            )

        return _evaluate_once(
            F.filter(positions, lambda pos: ~words[pos].isin(*self.common_words)),
            build_chains,
        )


class Matches(NamedTuple):
    """``members`` maps each row to its ``class_id``; ``links`` has ``class_id``, ``other_class_id`` and ``likeness``."""

    members: DataFrame
    links: DataFrame


def fingerprint(signatures: Column) -> Column:
    """Serialise a signature set to a string for storage and equality checks."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def size_partition(size: Column, threshold: float) -> Column:
    """Return the partition index for a set of the given size.

    Partition bounds grow by a factor of ``1 / threshold``, so sets two partitions apart cannot meet the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (_EPSILON - math.log(threshold)))


def likeness(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``. Equal sets score 1."""
    sizes = F.size(left), F.size(right)
    partitions = [size_partition(size, threshold) for size in sizes]
    is_candidate = (F.abs(partitions[0] - partitions[1]) <= 1) & (
        F.least(*sizes) / F.greatest(*sizes) >= threshold
    )
    jaccard = _evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    score = _evaluate_once(
        jaccard, lambda value: F.when(value >= threshold, value).otherwise(0.0)
    )
    return F.when(left == right, 1.0).when(is_candidate, score).otherwise(0.0)


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    threshold: float,
    extractor: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text`` and compare it with the text columns in ``other_cols``.

    For each such column ``x``, adds ``x_fingerprint`` and ``near_x`` (its :func:`likeness`). Null is treated as empty.
    """
    text_cols = ["text", *other_cols]
    text_set, *other_sets = (F.col(f"set_{i}") for i in range(len(text_cols)))
    with_signatures = df.select(
        F.struct("*").alias("row"),
        *(
            extractor.signatures(F.col(name)).alias(f"set_{i}")
            for i, name in enumerate(text_cols)
        ),
    )
    new_cols = {"fingerprint": fingerprint(text_set)}
    for name, other_set in zip(other_cols, other_sets):
        new_cols |= {
            f"{name}_fingerprint": fingerprint(other_set),
            f"near_{name}": likeness(text_set, other_set, threshold),
        }
    scored = with_signatures.select(
        "row", *(column.alias(name) for name, column in new_cols.items())
    )
    passthrough_cols = (
        scored["row"][name].alias(name) for name in df.columns if name not in new_cols
    )
    return scored.select(*passthrough_cols, *new_cols)


def match_documents(
    docs: DataFrame, threshold: float = 0.8, extractor: SpotSigs = SpotSigs()
) -> Matches:
    """Find all document pairs with a Jaccard similarity of at least ``threshold``, without approximation.

    Documents with equal signature sets, such as all empty documents, form an equivalence class identified by its
    smallest id, and links are reported between classes. ``class_id`` is null if every id in the class is null.
    """
    signatures = docs.select(doc_id(), extractor.signatures(F.col("text")).alias("set"))
    signatures = materialize(
        signatures.withColumn("digest", F.unhex(F.md5(fingerprint(F.col("set"))))),
        "signatures",
    )
    classes = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.first("set").alias("set")
    )
    classes = materialize(classes, "classes")

    pairs = materialize(_candidate_pairs(classes, threshold), "pairs")
    pairs = salted_join(pairs, classes, "digest")
    pairs = salted_join(
        pairs,
        classes.toDF("other_digest", "other_class_id", "other_set"),
        "other_digest",
    )
    ids = F.array_sort(F.array("class_id", "other_class_id"))
    links = pairs.select(
        ids[0].alias("class_id"),
        ids[1].alias("other_class_id"),
        likeness(F.col("set"), F.col("other_set"), threshold).alias("likeness"),
    )
    members = salted_join(
        signatures.select("doc_id", "digest"), classes.drop("set"), "digest"
    ).drop("digest")
    return Matches(members, links.filter(F.col("likeness") > 0))


def _candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs from an inverted index partitioned by set size.

    Uses prefix filtering: with signatures ordered rarest first, a set must share one of its first few with any
    similar set, so only that prefix is indexed. Very frequent signatures, such as one shared by a third of all
    documents, fall outside the prefix.
    """
    postings = classes.select(
        "digest", F.size("set").alias("size"), F.explode("set").alias("signature")
    )
    postings = salted_join(postings, postings.groupBy("signature").count(), "signature")
    rank = (
        F.row_number().over(Window.partitionBy("digest").orderBy("count", "signature"))
        - 1
    )
    index = postings.withColumn("remaining", F.col("size") - rank)
    index = index.filter(
        (F.col("count") > 1)
        & (F.col("remaining") >= threshold * F.col("size") - _EPSILON)
    )
    index = materialize(
        index.drop("count").withColumn(
            "partition", size_partition(F.col("size"), threshold)
        ),
        "index",
    )

    # The smaller set of a pair probes its own partition and the next.
    probes = index.withColumn(
        "partition", F.explode(F.array("partition", F.col("partition") + 1))
    )
    other_index = index.withColumnsRenamed(
        {name: f"other_{name}" for name in ("digest", "size", "remaining")}
    )
    pairs = salted_join(probes, other_index, ["signature", "partition"])
    is_smaller = F.struct("size", "digest") < F.struct("other_size", "other_digest")
    min_overlap = threshold / (1 + threshold) * (F.col("size") + F.col("other_size"))
    is_candidate = F.least("remaining", "other_remaining") >= min_overlap - _EPSILON
    return (
        pairs.filter(is_smaller & is_candidate)
        .select("digest", "other_digest")
        .distinct()
    )


def _truncate_hash(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - _SIGNATURE_BITS).bitwiseOR(
        2 ** (_SIGNATURE_BITS - 1)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it for each element."""
    return F.transform(F.array(value), func)[0]
