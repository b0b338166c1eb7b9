"""Party-level plans: deduplication, current state, version history and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curate.operators.history import build_version_history
from curate.operators.latest import latest_per_key
from curate.operators.linking import find_linked_groups, find_unnormalized_keys
from curate.operators.merge import active, combine, to_merge_records
from curate.operators.parties import (
    find_deleted_parties,
    get_latest_lineage,
    count_country_changes,
    classify_deltas,
    find_tie_conflicts,
)
from curate.schema import RECORD_COLUMNS
from curate.sources.tables import Tables


def latest_keep_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw rows for each party, including ties."""
    return latest_per_key(Tables(spark, data_dir).deltas, ties="keep")


def latest_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each party, breaking ties deterministically."""
    return latest_per_key(
        Tables(spark, data_dir).deltas.select(*RECORD_COLUMNS), ties="one"
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest records for each party, excluding soft deletes."""
    return active(latest_per_key(_load_all_versions(spark, data_dir)))


def soft_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently soft-deleted parties so that deletes can be propagated downstream."""
    return find_deleted_parties(_load_all_versions(spark, data_dir))


def tied_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parties with conflicting latest versions, which cause duplicate keys in the curated table."""
    return find_tie_conflicts(_load_all_versions(spark, data_dir))


def latest_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each party's latest delta to the batch and file that first delivered it."""
    return get_latest_lineage(Tables(spark, data_dir).deltas)


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each party's SCD Type 2 history, with version numbers and valid-to timestamps."""
    return build_version_history(_load_all_versions(spark, data_dir))


def country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated parties whose country would change if all deltas were merged, by old and new country."""
    tables = Tables(spark, data_dir)
    return count_country_changes(tables.curated, to_merge_records(tables.deltas))


def deltas_against_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge by classifying each delta as a new party or comparing it with the curated version."""
    tables = Tables(spark, data_dir)
    return classify_deltas(tables.deltas, tables.curated)


def linked_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate parties by grouping keys linked by a shared name and date of birth in any version."""
    return find_linked_groups(_load_all_versions(spark, data_dir))


def misspelt_party_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find padded or lowercase keys that split a party's history, and flag those that hold its latest update."""
    return find_unnormalized_keys(_load_all_versions(spark, data_dir))


def _load_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return combine(tables.curated, to_merge_records(tables.deltas))
