"""Mix data sources according to target weights, with a cap on the number of epochs per source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curate.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    doc_id,
    select_with_key,
    text,
    row_struct,
)
from curate.operators.joins import lookup_join
from curate.session import shuffle_partitions
from curate.storage.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Each source's documents are hashed into this many slots and sorted per slot, so no task sorts an entire source.
_NUM_SLOTS = 4096

_REPEATS_PER_PART = 2**16
_SAMPLING_KEY = ("source_key", *DOCUMENT_KEY)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's word count (``size``), number of sampled ``copies`` and total sampled words (``taken``).

    ``budget`` times the total word count is allocated across sources by ``weights``. Weights are either a mapping by
    source, where unlisted sources get 0, or a sequence cycled over the sources in code point order. Null counts as a
    source and sorts last. Each source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the
    excess is redistributed to the other sources by weight.

    Every row is sampled once per full epoch of its source. The remainder of the target is filled in a seeded random
    order, leaving the source within half a document of its target. Duplicate rows are counted separately, rows
    without words have size 0, and the result is deterministic for a given input and seed.
    """
    rows = _replicate_rows(
        _sample_documents(docs, weights, budget, max_epochs, seed), F.col("repeats")
    )
    copies = F.col("epochs") + (F.col("repeat") <= F.col("extras")).cast("long")
    sampled_words = (copies * F.col("size")).alias("taken")
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the unmodified rows of ``docs``, each repeated as many times as :func:`plan_mix` specifies.

    Rows with the same id, text and source are treated as interchangeable.
    """
    samples = _sample_documents(docs, weights, budget, max_epochs, seed)
    copy_counts = samples.select(
        *_SAMPLING_KEY,
        (F.col("epochs") * F.col("repeats") + F.col("extras")).alias("copies"),
    )
    unique_docs = select_with_key(docs, _source_key(), row_struct()).dropDuplicates(
        list(_SAMPLING_KEY)
    )
    return _replicate_rows(
        unique_docs.join(copy_counts, list(_SAMPLING_KEY)), F.col("copies")
    ).select("row.*")


def source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: repeatedly capping targets and redistributing the excess gives ``min(cap, level * weight)``.
    Sources reach their caps in order of ``cap / weight``. For each source, assuming all preceding sources are capped
    gives a candidate level for the rest. No candidate exceeds the true level, so the true level is their maximum.
    """
    weighted = sources.withColumns(
        {
            "weight": _source_weight(weights),
            "cap": F.col("source_size") * float(max_epochs),
        }
    )
    weighted = weighted.withColumn(
        "cap", F.when(F.col("weight") > 0, F.col("cap")).otherwise(0.0)
    )
    sort_keys = [F.try_divide("cap", "weight"), F.col("source")]
    preceding_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = Window.orderBy(*map(F.desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    global_window = Window.partitionBy()

    remaining_budget = F.sum("source_size").over(global_window) * float(
        budget
    ) - F.zeroifnull(F.sum("cap").over(preceding_window))
    levels = weighted.withColumn(
        "level", F.try_divide(remaining_budget, F.sum("weight").over(remaining_window))
    )
    target = F.least("cap", F.max("level").over(global_window) * F.col("weight"))
    return levels.select(*sources.columns, target.alias("target"))


def _sample_documents(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return distinct rows with their input count (``repeats``), full ``epochs`` and partial-epoch ``extras``."""
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    word_count = F.regexp_count(text(), F.lit(f"[^{WHITE_SPACE}]+")).cast("long")
    doc_sizes = materialize(
        select_with_key(
            docs, doc_id(), "source", _source_key(), word_count.alias("size")
        ),
        "sizes",
    )
    doc_sizes = doc_sizes.withColumn("turn", F.xxhash64(F.lit(seed), *DOCUMENT_KEY))
    doc_sizes = doc_sizes.withColumn("slot", F.pmod("turn", F.lit(_NUM_SLOTS)))

    slots = doc_sizes.groupBy("source", "source_key", "slot").agg(
        F.sum("size").alias("size")
    )
    sources = slots.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    plans = materialize(
        _find_cutoff_slots(slots, source_targets(sources, weights, budget, max_epochs)),
        "targets",
    )

    rows = lookup_join(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats")),
        plans,
        "source_key",
    )
    slot_window = Window.partitionBy("source_key", "slot").orderBy(
        "turn", *DOCUMENT_KEY
    )
    remaining_words = F.col("wanted_of_slot") - _exclusive_running_sum(
        F.col("size") * F.col("repeats"), slot_window
    )
    copies_needed = F.greatest(
        F.lit(0), F.round(F.try_divide(remaining_words, "size")).cast("long")
    )
    extra_copies = (
        F.when(F.col("slot") < F.col("last_slot"), F.col("repeats"))
        .when(F.col("slot") == F.col("last_slot"), F.least("repeats", copies_needed))
        .otherwise(0)
    )
    return materialize(rows.withColumn("extras", extra_copies), "draws")


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate rows with a 1-based ``repeat`` index, splitting large copy counts across tasks to avoid skew."""
    regular_rows = df.filter(num_copies.between(1, _REPEATS_PER_PART)).withColumn(
        "first", F.lit(1)
    )
    part_starts = F.explode(F.sequence(F.lit(1), num_copies, F.lit(_REPEATS_PER_PART)))
    skewed_rows = df.filter(num_copies > _REPEATS_PER_PART).withColumn(
        "first", part_starts
    )
    parts = regular_rows.union(
        skewed_rows.repartition(shuffle_partitions(df.sparkSession), "first")
    )
    part_end = F.least(F.col("first") + _REPEATS_PER_PART - 1, num_copies)
    return parts.withColumn("repeat", F.explode(F.sequence("first", part_end)))


def _find_cutoff_slots(slots: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full epoch count, the slot where its partial epoch ends, and that slot's word quota."""
    preceding_words = _exclusive_running_sum(
        F.col("size"), Window.partitionBy("source_key").orderBy("slot")
    )
    epochs = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
    plans = targets.drop("source").withColumn("epochs", epochs)
    slot_offsets = slots.select(
        "source_key", "slot", preceding_words.alias("before")
    ).join(plans, "source_key")
    remaining_words = (
        F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before")
    )
    return slot_offsets.groupBy(*plans.columns).agg(
        F.max(F.when(remaining_words > 0, F.col("slot"))).alias("last_slot"),
        F.min(F.when(remaining_words > 0, remaining_words)).alias("wanted_of_slot"),
    )


def _exclusive_running_sum(values: Column, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _source_key() -> Column:
    """Return a non-null join key for the source."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in values])[rank % len(values)]
