"""Document selection by importance resampling (Xie et al., "Data selection for language models via importance
resampling", 2023).

Two generative models are fitted on hashed unigrams and bigrams: one on the target documents, one on the whole raw
corpus. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.

Document text is only scanned and never shuffled, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curate.llm.arrays import GOLDEN_GAMMA, mix64
from curate.llm.documents import doc_id, document_key, text, row_struct
from curate.llm.tasks import Columns, map_partitions, map_texts, split_by_text_size
from curate.llm.texts import Texts
from curate.storage.scratch import materialize, store, workspace

# Cap on the labelled documents used to fit the target model. Their ids are broadcast, at tens of bytes each.
MAX_LABELS = 1_000_000

_DIGIT_BITS = 16
_PRIORITY_UPPER_BOUND = 2**63 - 1


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratios, one per n-gram hash bucket.

    Likelihoods are only comparable at equal length; otherwise a small bias summed over a long document outweighs the
    signal from low-quality text. Longer texts are therefore scored as ``example_words`` times their per-word mean.
    """

    log_ratios: np.ndarray
    example_words: int = 32

    @classmethod
    def fit(
        cls, docs: DataFrame, buckets: int = 2**18, smoothing: float = 10.0
    ) -> ImportanceModel:
        """Fit the raw model on the n-grams of every ``text``, and the target model on those of ``is_target`` rows.

        Raw counts are scaled to the target size, then both models get ``smoothing`` pseudocounts per bucket, so
        n-grams too rare to be expected in the target are neutral. With no target text, all weights are 1.
        """

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(2 * buckets, np.int64)
            for rows in split_by_text_size(batches):
                features, row_indices = _hashed_ngrams(rows["text"], buckets)
                np.add.at(
                    counts,
                    (
                        features + buckets * rows["is_target"].to_numpy()[row_indices]
                    ).ravel(),
                    1,
                )
            non_target, target = counts.reshape(2, buckets)
            nonempty = np.flatnonzero(non_target + target)
            yield {
                "bucket": nonempty,
                "raw": (non_target + target)[nonempty],
                "target": target[nonempty],
            }

        training_df = docs.select(
            text(), F.zeroifnull(F.col("is_target").cast("int")).alias("is_target")
        )
        partial_counts_df = map_partitions(
            training_df, count_ngrams, "bucket int, raw long, target long"
        )
        totals = (
            partial_counts_df.groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )
        raw, target = (
            np.bincount(totals["bucket"], totals[column], buckets)
            for column in ("raw", "target")
        )
        expected = raw * target.sum() / max(raw.sum(), 1)
        return cls(
            np.log((target + smoothing) / (expected + smoothing)).astype(np.float32)
        )

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        """Return the log importance weight of each text, or 0 for a text with no words."""
        features, row_indices = _hashed_ngrams(texts, len(self.log_ratios))
        totals = np.bincount(
            row_indices, self.log_ratios[features].sum(axis=0), len(texts)
        )
        return totals / np.maximum(
            np.bincount(row_indices, minlength=len(texts)) / self.example_words, 1
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    seed: int = 0,
    *,
    widen: bool = False,
) -> DataFrame:
    """Sample a fraction ``share`` of the rows, returning ``doc_id``, ``log_weight`` and a ``kept`` flag for every row.

    The noise is a hash of the seed, id and text, so it is deterministic across reruns and task retries. Duplicate
    rows therefore tie, and all ties at the cutoff are kept. With ``widen``, the sample size is at least the number of
    rows that are more likely under the target model than under the raw model.
    """
    scored_df, cutoff = _compute_priorities_and_cutoff(docs, model, share, seed, widen)
    return scored_df.select(
        "doc_id", "log_weight", (F.col("priority") >= cutoff).alias("kept")
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight`` and ``kept`` per row, using documents labelled ``quality`` 1 as the target.

    By default, ``share`` is the positive rate among labelled documents, and the sample grows if more rows than that
    have a positive log weight. Null labels are ignored and conflicting labels count as negative. With no labels,
    all rows are kept.

    The target model is fitted on a seeded sample of at most ``max_labels`` labelled documents. The positive rate uses
    all labels; the raw model and the resampling use all documents.
    """
    model, positive_rate = _fit_to_labels(docs, labels, seed, max_labels)
    return resample(
        docs,
        model,
        positive_rate if share is None else share,
        seed,
        widen=share is None,
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_quality` keeps, unchanged.

    Priorities are recomputed within each partition, since joining to the stored results would shuffle the whole corpus.
    """
    model, positive_rate = _fit_to_labels(docs, labels, seed, max_labels)
    _, cutoff = _compute_priorities_and_cutoff(
        docs,
        model,
        positive_rate if share is None else share,
        seed,
        widen=share is None,
    )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in split_by_text_size(
            batch.append_column("text", batch["row"].field("text")) for batch in batches
        ):
            yield {
                "row": rows["row"].filter(
                    _compute_priorities(model, rows)["priority"] >= cutoff
                )
            }

    hashed_df = docs.select(row_struct(), _sampling_hash(seed))
    return map_partitions(
        hashed_df, filter_partition, hashed_df.select("row").schema
    ).select("row.*")


def _fit_to_labels(
    docs: DataFrame, labels: DataFrame, seed: int, max_labels: int
) -> tuple[ImportanceModel, float]:
    """Return the fitted model and the positive rate among labelled rows."""
    if max_labels < 1:
        raise ValueError("max_labels must be at least 1")
    doc_labels_df = labels.select(
        doc_id(), (F.col("quality") == 1).alias("is_good")
    ).dropna()
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(
        F.every("is_good").alias("is_target")
    )
    labelled_df = (
        docs.groupBy(doc_id()).count().join(doc_labels_df.hint("merge"), "doc_id")
    )
    with workspace(docs.sparkSession, "labels") as scratch_dir:
        labelled_df = store(
            labelled_df.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id")),
            scratch_dir / "rows",
        )
        positive_count = F.sum(F.col("count") * F.col("is_target").cast("int"))
        total, positive_rate = labelled_df.agg(
            F.count("*"), F.coalesce(positive_count / F.sum("count"), F.lit(1.0))
        ).first()
        if total > max_labels:
            labelled_df = labelled_df.filter(
                F.col("lot") >= _kth_largest(labelled_df, "lot", max_labels)
            )
        target_df = F.broadcast(
            labelled_df.filter("is_target").select("doc_id", "is_target")
        )
        return (
            ImportanceModel.fit(
                docs.select(doc_id(), text()).join(target_df, "doc_id", "left")
            ),
            positive_rate,
        )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *document_key()).alias("lot")


def _compute_priorities(model: ImportanceModel, rows: pa.RecordBatch) -> Columns:
    """Compute each row's ``log_weight`` and ``priority``, an int64 sort key for the log weight plus Gumbel noise."""
    log_weights = model.log_weights(rows["text"])
    uniform = ((rows["lot"].to_numpy().view(np.uint64) >> 12) + 0.5) / 2**52
    bits = (log_weights - np.log(-np.log(uniform))).view(np.int64)
    # Flip the magnitude bits of negative doubles so that their bit patterns sort in numeric order.
    return {"log_weight": log_weights, "priority": bits ^ (bits >> 63 & 2**63 - 1)}


def _compute_priorities_and_cutoff(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int, widen: bool
) -> tuple[DataFrame, int]:
    """Return the materialized priorities of all rows and the minimum priority needed to be sampled."""
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    hashed_df = docs.select(doc_id(), text(), _sampling_hash(seed))
    scored_df = materialize(
        map_texts(
            hashed_df,
            partial(_compute_priorities, model),
            "log_weight double, priority long",
            ["doc_id"],
        ),
        "draws",
    )
    total, n_target_like = scored_df.agg(
        F.count("*"), F.count_if(F.col("log_weight") > 0)
    ).first()
    sample_size = max(round(share * total), n_target_like if widen else 0)
    return scored_df, (
        _kth_largest(scored_df, "priority", sample_size)
        if sample_size
        else _PRIORITY_UPPER_BOUND
    )


def _hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's unigram and bigram (with the previous word) hash buckets, and the row index of its text."""
    words = Texts.of(texts).words()
    unigrams = words.symbols()
    previous = np.concatenate((np.zeros(1, np.uint64), unigrams))
    previous[words.offsets] = 0
    hashes = np.stack((unigrams, mix64(previous[:-1] * GOLDEN_GAMMA + unigrams)))
    return ((hashes >> 32) * buckets >> 32).view(np.int64), np.repeat(
        np.arange(len(texts)), np.diff(words.offsets)
    )


def _kth_largest(rows: DataFrame, column: str, k: int) -> int:
    """Return an inclusive threshold that selects exactly the top ``k`` values of a long column, plus ties.

    Uses radix select: each pass counts rows by the next 16 bits, which avoids a global sort and bounds the result size.
    """
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix_col = F.shiftright(column, shift)
        for prefix, count in sorted(
            rows.groupBy(prefix_col).count().collect(), reverse=True
        ):
            if count >= k:
                break
            k -= count
        if count == k:
            break
        rows = rows.filter(prefix_col == prefix)
    return prefix << shift
