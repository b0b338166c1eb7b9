"""Finding the keys that hold too many rows for one task.

Keys are hashed into a fixed number of slots and the rows of each slot are counted. That takes one pass over
the key columns, and its result has the same size for any amount of data. A slot with many times the mean
holds a hot key. The ordinary keys that share its slot are treated as hot too, which does them no harm.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curate.session import shuffle_partitions

# With these values a slot is hot from half a shuffle partition's worth of rows, on a cluster of any size.
_SLOTS_PER_PARTITION = 16
_HOT_SLOT_SKEW_FACTOR = 8
_MIN_SLOTS, _MAX_SLOTS = 2**10, 2**20

# A smaller group is no burden to a task, whatever its share.
MIN_HOT_ROWS = 1000


@dataclass(frozen=True)
class SkewStats:
    """The result of :func:`measure_skew`. ``hot_slots`` gives the size of each in average shuffle partitions."""

    total_rows: int
    slots: int
    hot_slots: Mapping[int, float]

    def is_hot(self, keys: Sequence[str]) -> Column:
        """Whether the key in the given columns falls into a hot slot."""
        return _hash_slot(keys, self.slots).isin(list(self.hot_slots))

    def salts(self, keys: Sequence[str], min_salts: int) -> Column:
        """Into how many parts to divide the key: 1 if it is not hot, else ``min_salts`` doubled as needed."""
        slots_by_salts = defaultdict(list)
        for slot, partitions in self.hot_slots.items():
            doublings = max(0, math.ceil(math.log2(partitions / min_salts)))
            slots_by_salts[min_salts * 2**doublings].append(slot)
        choices = (
            F.when(_hash_slot(keys, self.slots).isin(slots), salts)
            for salts, slots in slots_by_salts.items()
        )
        return F.coalesce(*choices, F.lit(1))


def measure_skew(
    df: DataFrame, keys: Sequence[str], slots: int | None = None
) -> SkewStats:
    """Count how the rows of ``df`` are spread over ``keys``. Null is a key like any other.

    This runs a job, so ``df`` should be stored data or cheap to compute. Only the hot slots are collected.
    """
    partitions = shuffle_partitions(df.sparkSession)
    slots = slots or min(max(_SLOTS_PER_PARTITION * partitions, _MIN_SLOTS), _MAX_SLOTS)
    counted = df.groupBy(_hash_slot(keys, slots).alias("slot")).count()
    large = F.collect_list(
        F.when(F.col("count") >= MIN_HOT_ROWS, F.struct("slot", "count"))
    )
    summary = counted.agg(
        F.zeroifnull(F.sum("count")).alias("total"), large.alias("large")
    )
    hot = F.filter(
        "large",
        lambda slot: slot["count"] >= _HOT_SLOT_SKEW_FACTOR * F.col("total") / slots,
    )
    ((total, hot_slots),) = summary.select("total", hot).collect()
    return SkewStats(
        total,
        slots,
        {slot: partitions * rows / total for slot, rows in sorted(hot_slots)},
    )


def _hash_slot(keys: Sequence[str], slots: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots))
