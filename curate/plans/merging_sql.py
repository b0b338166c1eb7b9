"""DuckDB SQL equivalents of the plans in :mod:`curate.plans.merging`."""

from curate.plans.shared_sql import (
    DELIVERED,
    RECORD_COLUMNS_SQL,
    clean,
    latest,
    merged,
    with_ingested_at,
)

CURATED_AFTER_DELIVERIES = f"""
SELECT *, CASE is_deleted WHEN true THEN 'SOFT_DELETED' WHEN false THEN 'ACTIVE' END AS status
FROM {merged(DELIVERED)}
"""

CURATED_WITHOUT_HISTORY = f"""
WITH records AS (SELECT {RECORD_COLUMNS_SQL} FROM {with_ingested_at("customer_deltas")})
SELECT * FROM {latest("records")}
"""

CURATED_AFTER_ALL_DELTAS = f"SELECT * FROM {merged('customer_deltas')}"

CURATED_AFTER_DRIFT = f"""
WITH records AS (
    SELECT {RECORD_COLUMNS_SQL} FROM curated_customer
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_date) FROM {with_ingested_at("drifted_deltas")}
)
SELECT * FROM {latest("records")}
"""

MERGE_CHANGES = f"""
WITH earlier AS (SELECT {RECORD_COLUMNS_SQL} FROM curated_customer), later AS {merged("customer_deltas")}
SELECT *, if(
    EXISTS (SELECT 1 FROM earlier WHERE earlier.party_key IS NOT DISTINCT FROM added.party_key),
    'UPDATED', 'INSERTED'
) AS change_type
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) added
UNION ALL
SELECT *, 'REPLACED' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
"""

CURATED_AFTER_BACKFILL = f"SELECT * FROM {merged(clean('customer_deltas'))}"

RETRACTION_CORRECTIONS = f"""
WITH remaining AS (SELECT * FROM customer_deltas WHERE batch_date NOT IN ('2024-03-06', '2024-03-12')),
earlier AS {merged("customer_deltas")}, repaired AS {merged("remaining")}
SELECT *, 'REMOVED' AS correction FROM (FROM earlier EXCEPT FROM repaired)
UNION ALL SELECT *, 'RESTORED' FROM (FROM repaired EXCEPT FROM earlier)
"""
