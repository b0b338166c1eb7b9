"""Find soft-deleted parties and erase their personal data (PII)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.defaults import MAX_BROADCAST_KEY_BYTES
from curate.functions.compare import any_of
from curate.operators.joins import lookup_join
from curate.schema import KEY, PERSONAL_COLUMNS, VERSION_ORDER


def find_erasable_parties(records: DataFrame) -> DataFrame:
    """Return keys whose latest records are all deletions. A tie with a false or null flag prevents erasure."""
    # On a version tie, a non-deleted record sorts highest.
    latest = F.max(
        F.struct(*VERSION_ORDER, (~F.col("is_deleted").eqNullSafe(True)).alias("stays"))
    )
    parties = (
        records.filter(F.isnotnull(KEY))
        .groupBy(KEY)
        .agg(latest["stays"].alias("stays"))
    )
    return parties.filter(~F.col("stays")).select(KEY)


def find_unerased_rows(
    rows: DataFrame, parties: DataFrame, columns: Sequence[str] = PERSONAL_COLUMNS
) -> DataFrame:
    """Return rows for ``parties`` where any of ``columns`` is non-null, with those columns dropped."""
    unerased = rows.filter(
        any_of(F.isnotnull(name) for name in columns if name in rows.columns)
    ).drop(*columns)
    return lookup_join(unerased, parties, KEY, "left_semi", MAX_BROADCAST_KEY_BYTES)


def erased(
    rows: DataFrame, parties: DataFrame, columns: Sequence[str] = PERSONAL_COLUMNS
) -> DataFrame:
    """Return all rows, nulling ``columns`` for ``parties``, which must be distinct. Missing columns are skipped."""
    flagged = lookup_join(
        rows,
        parties.withColumn("_is_erased", F.lit(True)),
        KEY,
        "left",
        MAX_BROADCAST_KEY_BYTES,
    )
    masked_columns = {
        name: F.when(F.isnull("_is_erased"), F.col(name))
        for name in columns
        if name in rows.columns
    }
    return flagged.withColumns(masked_columns).drop("_is_erased")
