"""Deduplicate records to the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curate.functions.compare import version
from curate.operators.joins import salted_join
from curate.operators.skew import SkewStats, measure_skew
from curate.schema import KEY, VERSION_ORDER

TieStrategy = Literal["keep", "distinct", "one"]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    order_by: Sequence[str] = VERSION_ORDER,
    ties: TieStrategy = "distinct",
    skew: SkewStats | None = None,
) -> DataFrame:
    """Return the latest rows per key by ``order_by``. Nulls sort lowest, and null keys form one group.

    ``ties`` controls how rows tied for latest are handled:

    * ``"keep"``: keep all tied rows, including exact duplicates;
    * ``"distinct"``: keep all distinct tied rows;
    * ``"one"``: keep one row, breaking ties on the remaining columns so the result is deterministic.

    A hot key only adds cost when many of its rows tie. Detecting this requires a scan of the key and ordering
    columns, which is skipped if ``skew`` is provided for those columns.
    """
    if ties not in get_args(TieStrategy):
        raise ValueError(f"ties must be one of {get_args(TieStrategy)}, not {ties!r}")
    if ties == "one":
        return _latest_by_row_number(df, keys, order_by)
    skew = skew or measure_skew(df, [*keys, *order_by])
    if skew.hot_slots:
        latest = _latest_by_join(df, keys, order_by, skew)
        return latest.distinct() if ties == "distinct" else latest
    latest = latest_by_rank(df, keys, order_by)
    return deduplicate_latest(latest, keys) if ties == "distinct" else latest


def detect_tie_skew(
    records: DataFrame, known_skew: SkewStats | None = None
) -> SkewStats:
    """Return skew statistics for party keys with many tied rows in ``records``, merged with ``known_skew``."""
    version_columns = [KEY, *VERSION_ORDER]
    detected_skew = measure_skew(records, version_columns)
    known_skew = (
        known_skew
        if known_skew and known_skew.hot_slots
        else SkewStats(0, detected_skew.slots, {})
    )
    if detected_skew.hot_slots:
        detected_skew = measure_skew(
            records.filter(detected_skew.is_hot(version_columns)),
            [KEY],
            known_skew.slots,
        )
    return SkewStats(
        detected_skew.total_rows,
        known_skew.slots,
        {**detected_skew.hot_slots, **known_skew.hot_slots},
    )


def split_latest_by_skew(
    records: DataFrame, tie_skew: SkewStats
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct latest records as (unskewed, skewed), reusing the :func:`detect_tie_skew` result."""
    is_skewed = tie_skew.is_hot([KEY])
    unskewed_latest = deduplicate_latest(
        latest_by_rank(records.filter(~is_skewed), [KEY], VERSION_ORDER), [KEY]
    )
    if not tie_skew.hot_slots:
        return unskewed_latest, records.limit(0)
    skewed = records.filter(is_skewed)
    latest_versions = skewed.groupBy(KEY).agg(F.max(version()).alias("_newest"))
    joined = salted_join(skewed, latest_versions, KEY, nulls_match=True, skew=tie_skew)
    return (
        unskewed_latest,
        joined.filter(version() == F.col("_newest")).drop("_newest").distinct(),
    )


def latest_by_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all latest rows per key in a single shuffle. Assumes no key has a large number of tied rows.

    Spark also applies the rank filter before the shuffle (``WindowGroupLimit`` in the plan), so only the
    top-ranked rows of a hot key in each input partition are shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_rank", F.rank().over(window)).filter("_rank = 1").drop("_rank")
    )


def deduplicate_latest(latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the output of :func:`latest_by_rank`. It is already sorted by key, so no hash table is needed."""
    window = Window.partitionBy(*keys).orderBy(*latest.drop(*keys).columns)
    is_first_copy = F.rank().over(window) == F.row_number().over(window)
    return (
        latest.withColumn("_is_first_copy", is_first_copy)
        .filter("_is_first_copy")
        .drop("_is_first_copy")
    )


def _latest_by_join(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], skew: SkewStats
) -> DataFrame:
    """Return all latest rows per key, using a salted semi join to avoid shuffling a hot key to one partition."""
    latest_versions = (
        df.groupBy(*keys)
        .agg(F.max(version(order_by)).alias("_version"))
        .select(*keys, "_version.*")
    )
    return salted_join(
        df,
        latest_versions,
        [*keys, *order_by],
        "left_semi",
        nulls_match=True,
        skew=skew,
    )


def _latest_by_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, (*order_by, *tie_breakers)))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )
