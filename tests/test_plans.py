"""Check each predefined query against its DuckDB reference SQL on all four test datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curate.plans import (
    audits,
    audits_sql,
    daily,
    daily_sql,
    deliveries,
    deliveries_sql,
    erasure,
    erasure_sql,
    joins,
    joins_sql,
    merging,
    merging_sql,
    parties,
    parties_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    validation,
    validation_sql,
)
from tests.support import TABLE_FIXTURES, assert_matches_sql

REFERENCE_SQL = {
    daily.daily_ingestion_run: daily_sql.CURATED_AFTER_DAILY_RUNS,
    daily.daily_run_line_quarantine: daily_sql.CURATED_AND_MALFORMED_LINES,
    daily.daily_stage_and_merge: daily_sql.CURATED_AFTER_UNMARKED_BATCHES,
    daily.daily_run_ledger: daily_sql.STEP_OUTCOMES,
    deliveries.csv_permissive_scan: deliveries_sql.SCANNED_RECORDS,
    deliveries.csv_corrupt_quarantine: deliveries_sql.MALFORMED_LINES,
    deliveries.csv_header_check: deliveries_sql.HEADER_VALIDATION_RESULTS,
    deliveries.csv_scan_by_header: deliveries_sql.RECORDS_BY_HEADER,
    deliveries.reshaped_csv_scan: deliveries_sql.RESHAPED_RECORDS,
    deliveries.detect_batch_files: deliveries_sql.ARRIVAL_STATUS,
    deliveries.late_files_after_marker: deliveries_sql.FILES_AFTER_MARKER,
    deliveries.batch_volume_sizing: deliveries_sql.VOLUME_SIZING,
    deliveries.stage_large_csv: deliveries_sql.STAGED_ROWS,
    deliveries.stage_with_checkpoint: deliveries_sql.STAGING_STATUS,
    validation.hard_validation: validation_sql.CLEAN_ROWS,
    validation.soft_validation: validation_sql.FLAGGED_ROWS,
    validation.validate_and_quarantine: validation_sql.REJECTS_AND_FLAGGED_ROWS,
    validation.quarantine_append_rerun: validation_sql.QUARANTINE_AFTER_RETRY,
    validation.quarantine_rejects: validation_sql.ALL_REJECTS,
    validation.hard_gate_metrics: validation_sql.GATE_METRICS,
    validation.clean_rows_row_scope: validation_sql.VALID_ROWS,
    validation.rows_lost_with_rejected_key: validation_sql.ROWS_DROPPED_BY_KEY,
    validation.soft_alerts: validation_sql.ALERTS,
    validation.rule_suite_results: validation_sql.RULE_RESULTS,
    merging.idempotent_csv_merge: merging_sql.CURATED_AFTER_DELIVERIES,
    merging.merge_first_run: merging_sql.CURATED_WITHOUT_HISTORY,
    merging.merge_late_batch: merging_sql.CURATED_AFTER_ALL_DELTAS,
    merging.merge_bucketed_history: merging_sql.CURATED_AFTER_ALL_DELTAS,
    merging.merge_schema_drift: merging_sql.CURATED_AFTER_DRIFT,
    merging.merge_change_feed: merging_sql.MERGE_CHANGES,
    merging.backfill_validated_history: merging_sql.CURATED_AFTER_BACKFILL,
    merging.retract_merged_batches: merging_sql.RETRACTION_CORRECTIONS,
    erasure.erase_deleted_parties: erasure_sql.LAYERS_AFTER_ERASURE,
    parties.latest_keep_ties: parties_sql.LATEST_ROWS_WITH_TIES,
    parties.latest_one_per_key: parties_sql.ONE_LATEST_RECORD,
    parties.active_customers: parties_sql.ACTIVE_CUSTOMERS,
    parties.soft_deleted_customers: parties_sql.DELETED_PARTIES,
    parties.tied_version_conflicts: parties_sql.TIE_CONFLICTS,
    parties.latest_record_lineage: parties_sql.LATEST_LINEAGE,
    parties.customer_version_history: parties_sql.VERSION_HISTORY,
    parties.country_moves: parties_sql.COUNTRY_CHANGES,
    parties.deltas_against_curated: parties_sql.DELTA_CLASSIFICATION,
    parties.linked_party_groups: parties_sql.LINKED_GROUPS,
    parties.misspelt_party_keys: parties_sql.UNNORMALIZED_KEYS,
    audits.batch_audit_reports: audits_sql.AUDIT_SUMMARY,
    audits.load_and_query_lake: audits_sql.PARTY_TRACES,
    audits.duplicate_party_keys: audits_sql.DUPLICATE_KEYS,
    audits.top_duplicate_keys: audits_sql.TOP_DUPLICATES,
    audits.raw_vs_curated_counts: audits_sql.COUNT_RECONCILIATION,
    audits.new_and_updated_keys: audits_sql.NEW_AND_KNOWN_KEY_COUNTS,
    audits.replay_batches_reconciled: audits_sql.COUNTS_AFTER_EACH_MERGE,
    audits.batch_row_accounting: audits_sql.ROW_COUNT_RECONCILIATION,
    audits.stale_deltas_by_batch: audits_sql.STALENESS,
    audits.redelivered_records: audits_sql.REDELIVERIES,
    audits.rejected_records_lookup: audits_sql.REJECTED_RECORDS,
    audits.reject_reason_summary: audits_sql.REJECT_REASONS,
    audits.reject_recovery: audits_sql.RECOVERIES,
    audits.rejects_as_of_version: audits_sql.REJECTS_WITH_VERSIONS,
    audits.quarantine_release: audits_sql.RELEASED_RECORDS,
    joins.country_lookup_join: joins_sql.DELTAS_WITH_MARKET,
    joins.hot_key_join: joins_sql.DELTAS_WITH_SEGMENTS,
    profiling.curated_health_by_country: profiling_sql.CURATED_HEALTH,
    profiling.unknown_country_values: profiling_sql.UNKNOWN_COUNTRIES,
    profiling.source_file_quality: profiling_sql.FILE_QUALITY,
    profiling.batch_column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.key_skew_profile: profiling_sql.SKEW_PROFILE,
    profiling.schema_drift_report: profiling_sql.SCHEMA_CHANGES,
    profiling.values_erased_by_drift: profiling_sql.VALUE_CHANGES,
    profiling.learned_expectations: profiling_sql.EXPECTATION_RESULTS,
    streams.stream_file_pickup: streams_sql.INGESTED_ROWS,
    streams.stream_pickup_and_merge: streams_sql.CURATED_AFTER_VALID_LINES,
    streams.stream_merge_curated: streams_sql.CURATED_AFTER_VALID_ROWS,
    streams.stream_validate_and_route: streams_sql.ROUTED_ROWS,
    streams.stream_hourly_quality: streams_sql.HOURLY_QUALITY,
    streams.stream_drop_redeliveries: streams_sql.DISTINCT_CHANGES,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected test cases concurrently, since each mostly waits on small Spark jobs.

    Streaming queries run serially, as do cases that register the same names in the catalog.
    """

    def compare(query, session, data_dir):
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    parallel_pool = ThreadPoolExecutor(5)
    serial_pool = ThreadPoolExecutor(1)
    futures = {}
    for params in (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ):
        query, tables = params["query"], params["tables"]
        run_serially = (
            query.__module__ == streams.__name__ or query is audits.load_and_query_lake
        )
        pool = serial_pool if run_serially else parallel_pool
        futures[query, tables] = pool.submit(
            compare, query, spark.newSession(), request.getfixturevalue(tables)
        )
    yield futures
    for pool in (parallel_pool, serial_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
