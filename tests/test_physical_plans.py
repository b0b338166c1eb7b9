"""Physical plan properties that drive cost at scale: scans, shuffles and column pruning."""

import re

import pytest

from curate.plans import audits, joins, parties, profiling, validation
from tests.support import final_plan

pytestmark = pytest.mark.usefixtures("large_table_plans")

SCANS_AND_SHUFFLES = {
    validation.clean_rows_row_scope: (1, 0),
    validation.soft_validation: (1, 0),
    validation.quarantine_rejects: (1, 1),
    validation.rule_suite_results: (1, 1),
    validation.hard_gate_metrics: (1, 2),
    parties.latest_keep_ties: (1, 1),
    parties.latest_one_per_key: (1, 1),
    parties.latest_record_lineage: (1, 1),
    parties.active_customers: (2, 1),
    parties.tied_version_conflicts: (2, 1),
    parties.soft_deleted_customers: (2, 1),
    audits.redelivered_records: (1, 1),
    joins.country_lookup_join: (2, 0),
    profiling.batch_column_profile: (1, 2),
}


@pytest.mark.parametrize("query", SCANS_AND_SHUFFLES, ids=lambda query: query.__name__)
def test_scan_and_shuffle_counts(spark, generated_tables, query):
    plan = final_plan(query(spark, generated_tables))
    shuffles = re.findall(r"\bExchange \w+", plan)
    assert (plan.count("FileScan"), len(shuffles)) == SCANS_AND_SHUFFLES[query]


@pytest.mark.parametrize(
    "query",
    [parties.latest_keep_ties, audits.top_duplicate_keys, profiling.key_skew_profile],
    ids=lambda q: q.__name__,
)
def test_ranking_applies_window_group_limit_before_shuffle(
    spark, generated_tables, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(query(spark, generated_tables))
    )


def test_batch_audit_adds_global_metrics_without_cross_join(spark, generated_tables):
    assert not re.search(
        "NestedLoop|Cartesian",
        final_plan(audits.batch_audit_reports(spark, generated_tables)),
    )


def test_scan_prunes_unused_columns(spark, generated_tables):
    assert "ReadSchema: struct<party_key:string>" in final_plan(
        profiling.approx_hot_keys(spark, generated_tables)
    )
