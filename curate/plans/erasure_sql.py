"""DuckDB reference query for :mod:`curate.plans.erasure`."""

from curate.plans.shared_sql import RECORD_COLUMNS_SQL, merged

LAYERS_AFTER_ERASURE = f"""
WITH deleted AS (
    SELECT party_key, true AS is_erased FROM {merged("customer_deltas")}
    GROUP BY party_key HAVING bool_and(is_deleted IS TRUE)
), layers AS (
    SELECT 'RAW' AS layer, {RECORD_COLUMNS_SQL}, batch_date, source_file FROM customer_deltas
    UNION ALL BY NAME SELECT 'CURATED' AS layer, {RECORD_COLUMNS_SQL} FROM curated_customer
    UNION ALL BY NAME SELECT 'QUARANTINE' AS layer, {RECORD_COLUMNS_SQL}, batch_date, reject_reason FROM customer_rejects
)
SELECT layers.* REPLACE (if(is_erased, NULL, name) AS name, if(is_erased, NULL, dob) AS dob)
FROM layers LEFT JOIN deleted ON layers.party_key = deleted.party_key
"""
