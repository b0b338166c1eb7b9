"""DuckDB SQL equivalents of the plans in :mod:`curate.plans.validation`."""

from curate.plans.shared_sql import (
    VIOLATES_HARD_RULE,
    INVALID_TIME,
    QUALITY_FLAG,
    RECORD_COLUMNS_SQL,
    UNKNOWN_COUNTRY,
    blocked_batches,
    clean,
    rejects,
)

_UNBLOCKED_BATCH_REJECTS = f"""(
    SELECT * FROM {rejects("customer_deltas")} WHERE batch_date NOT IN {blocked_batches("customer_deltas")}
)"""

CLEAN_ROWS = f"SELECT * FROM {clean('customer_deltas')}"

FLAGGED_ROWS = f"SELECT *, {QUALITY_FLAG} AS quality_flag FROM customer_deltas"

REJECTS_AND_FLAGGED_ROWS = f"""
SELECT *, NULL::VARCHAR AS quality_flag FROM {_UNBLOCKED_BATCH_REJECTS}
UNION ALL
SELECT {RECORD_COLUMNS_SQL}, batch_date, NULL, {QUALITY_FLAG} FROM {clean("customer_deltas")}
"""

QUARANTINE_AFTER_RETRY = f"""
SELECT {RECORD_COLUMNS_SQL}, reject_reason, batch_date FROM customer_rejects
UNION ALL (
    SELECT {RECORD_COLUMNS_SQL}, reject_reason, batch_date FROM {_UNBLOCKED_BATCH_REJECTS}
    EXCEPT SELECT {RECORD_COLUMNS_SQL}, reject_reason, batch_date FROM customer_rejects
)
"""

ALL_REJECTS = f"SELECT * FROM {rejects('customer_deltas')}"

GATE_METRICS = f"""
SELECT batches.*, coalesce(pairs, 0) AS reject_count, reject_count / total_rows AS reject_ratio,
       100 * reject_count > 5 * total_rows AS blocked
FROM (
    SELECT batch_date, count(*) AS total_rows,
           count(*) FILTER (party_key IS NULL) AS null_key_rows,
           count(*) FILTER ({INVALID_TIME}) AS invalid_time_rows,
           count(*) FILTER (is_deleted IS NULL) AS null_deleted_rows,
           count(*) FILTER ({VIOLATES_HARD_RULE}) AS bad_rows
    FROM customer_deltas GROUP BY batch_date
) batches
LEFT JOIN (SELECT batch_date, count(*) AS pairs FROM ({ALL_REJECTS}) GROUP BY ALL) USING (batch_date)
"""

VALID_ROWS = f"SELECT * FROM customer_deltas WHERE NOT {VIOLATES_HARD_RULE}"

ROWS_DROPPED_BY_KEY = f"""
SELECT batch_date, party_key, count(*) FILTER (bad) AS bad_rows, count(*) FILTER (NOT bad) AS lost_rows,
       max(source_updated_at) FILTER (NOT bad) AS latest_lost_update
FROM (SELECT *, {VIOLATES_HARD_RULE} AS bad FROM customer_deltas)
GROUP BY ALL
HAVING bad_rows > 0 AND lost_rows > 0
"""

RULE_RESULTS = f"""
WITH judged (batch_date, rule_name, severity, percent, failed) AS (
    SELECT batch_date, 'NULL_PARTY_KEY', 'HARD', 5, party_key IS NULL FROM customer_deltas
    UNION ALL SELECT batch_date, 'INVALID_SOURCE_UPDATED_AT', 'HARD', 5, {INVALID_TIME} FROM customer_deltas
    UNION ALL SELECT batch_date, 'NULL_IS_DELETED', 'HARD', 5, is_deleted IS NULL FROM customer_deltas
    UNION ALL SELECT batch_date, 'UNKNOWN_COUNTRY', 'SOFT', 1, {UNKNOWN_COUNTRY} FROM customer_deltas
    UNION ALL SELECT batch_date, 'MISSING_NAME', 'SOFT', 10, name IS NULL FROM customer_deltas
)
SELECT batch_date, rule_name, severity, judged.percent / 100 AS threshold, count(*) AS total_rows,
       count(*) FILTER (failed) AS failed_rows, failed_rows / total_rows AS failed_ratio,
       100 * failed_rows <= judged.percent * total_rows AS passed
FROM judged
GROUP BY batch_date, rule_name, severity, judged.percent
"""

ALERTS = f"""
SELECT batch_date,
       if(rule_name = 'MISSING_NAME', 'SOFT_NAME_NULL_HIGH', 'SOFT_COUNTRY_ANOMALY') AS alert_code,
       failed_rows AS affected_rows, total_rows, failed_ratio AS ratio, threshold,
       printf('%s in %.2f%% of rows (%d of %d); the threshold is %.2f%%', rule_name,
              (20000 * failed_rows + total_rows) // (2 * total_rows) / 100,
              failed_rows, total_rows, 100 * threshold) AS message
FROM ({RULE_RESULTS})
WHERE severity = 'SOFT' AND NOT passed
"""
