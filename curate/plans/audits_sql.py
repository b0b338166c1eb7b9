"""DuckDB reference queries for :mod:`curate.plans.audits`."""

from curate.plans.shared_sql import (
    VIOLATES_HARD_RULE,
    CHANGE_COLUMNS_SQL,
    NEWEST_FIRST,
    RECORD_COLUMNS_SQL,
    RUN_TIME,
    blocked_batches,
    clean,
    merged,
    rejects,
    with_ingested_at,
    with_history,
)

# All rows received up to and including each batch date ("day"). Curated rows are treated as the earliest batch.
_CUMULATIVE_RECORDS_BY_DAY = f"""(
    SELECT day, everything.*
    FROM (SELECT DISTINCT batch_date AS day FROM customer_deltas)
    JOIN (
        SELECT {RECORD_COLUMNS_SQL}, DATE '-infinity' AS batch_date FROM curated_customer
        UNION ALL SELECT {RECORD_COLUMNS_SQL}, batch_date FROM {with_ingested_at("customer_deltas")}
    ) everything ON batch_date <= day
)"""

DUPLICATE_KEYS = """
SELECT batch_date, party_key, count(*) AS record_count, min(source_updated_at) AS earliest_update,
       max(source_updated_at) AS latest_update, count(DISTINCT ingested_at) AS distinct_ingested_at_values
FROM customer_deltas GROUP BY ALL HAVING record_count > 1
"""

TOP_DUPLICATES = f"""
SELECT batch_date,
       row_number() OVER (PARTITION BY batch_date ORDER BY record_count DESC, party_key NULLS FIRST) AS place,
       * EXCLUDE (batch_date)
FROM ({DUPLICATE_KEYS}) QUALIFY place <= 20
"""

COUNT_RECONCILIATION = """
SELECT *, raw_total - raw_unique_keys AS raw_duplicates_eliminated,
       curated_total - curated_unique_keys AS curated_anomalies,
       raw_unique_keys - curated_unique_keys AS net_new_or_updated_keys
FROM (
    SELECT batch_date, count(*) AS raw_total, count(DISTINCT party_key) AS raw_unique_keys,
           count(*) FILTER (is_deleted) AS raw_soft_deletes,
           (SELECT count(*) FROM curated_customer) AS curated_total,
           (SELECT count(DISTINCT party_key) FROM curated_customer) AS curated_unique_keys,
           (SELECT count(*) FROM curated_customer WHERE is_deleted) AS curated_soft_deletes
    FROM customer_deltas GROUP BY batch_date
)
"""

NEW_AND_KNOWN_KEY_COUNTS = f"""
SELECT day AS batch_date, count(party_key) FILTER (last_seen = day) AS batch_keys,
       count(party_key) FILTER (first_seen = day) AS new_keys,
       count(party_key) FILTER (first_seen < day AND last_seen = day) AS updated_keys,
       count(party_key) FILTER (last_seen < day) AS untouched_keys, count(party_key) AS known_keys_after
FROM (
    SELECT day, party_key, min(batch_date) AS first_seen, max(batch_date) AS last_seen
    FROM {_CUMULATIVE_RECORDS_BY_DAY} GROUP BY ALL
)
GROUP BY day
"""

COUNTS_AFTER_EACH_MERGE = f"""
SELECT day AS batch_date, count(*) AS curated_total, count(DISTINCT party_key) AS curated_unique_keys,
       curated_total - curated_unique_keys AS curated_anomalies,
       count(*) FILTER (NOT is_deleted) AS active_records, count(*) FILTER (is_deleted) AS soft_deleted_records,
       count(*) FILTER (is_deleted IS NULL) AS undecided_records
FROM (
    SELECT DISTINCT day, {RECORD_COLUMNS_SQL} FROM {_CUMULATIVE_RECORDS_BY_DAY}
    QUALIFY rank() OVER (PARTITION BY day, party_key ORDER BY {NEWEST_FIRST}) = 1
)
GROUP BY day
"""

ROW_COUNT_RECONCILIATION = f"""
WITH competing AS (
    SELECT batch_date, rank() OVER (PARTITION BY party_key ORDER BY {NEWEST_FIRST}) AS place
    FROM (SELECT * FROM curated_customer UNION ALL BY NAME SELECT * FROM {with_ingested_at(clean("customer_deltas"))})
), judged AS (
    SELECT batch_date, CASE
        WHEN batch_date IN {blocked_batches("customer_deltas")} THEN 'blocked'
        WHEN {VIOLATES_HARD_RULE} THEN 'rejected'
        WHEN bool_or({VIOLATES_HARD_RULE}) OVER (PARTITION BY batch_date, party_key) THEN 'dropped'
    END AS fate
    FROM customer_deltas
    UNION ALL
    SELECT batch_date, if(place = 1, 'current', 'superseded') FROM competing WHERE batch_date IS NOT NULL
)
SELECT batch_date, count(fate) AS raw_total, count(*) FILTER (fate = 'blocked') AS blocked_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'dropped') AS dropped_with_key_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'current') AS current_rows
FROM judged GROUP BY ALL
"""

STALENESS = f"""
SELECT batch_date, count(*) AS compared_rows, count(*) FILTER (known IS NULL) AS first_seen_rows,
       count(*) FILTER (source_updated_at > known) AS newer_rows,
       count(*) FILTER (source_updated_at = known) AS same_rows,
       count(*) FILTER (source_updated_at < known) AS stale_rows,
       count(DISTINCT party_key) FILTER (source_updated_at < known) AS stale_keys
FROM customer_deltas
LEFT JOIN (
    SELECT day AS batch_date, party_key, max(source_updated_at) AS known
    FROM {_CUMULATIVE_RECORDS_BY_DAY} seen WHERE seen.batch_date < day GROUP BY day, party_key
) USING (batch_date, party_key)
WHERE party_key IS NOT NULL AND source_updated_at IS NOT NULL
GROUP BY ALL
"""

REDELIVERIES = f"""
SELECT {CHANGE_COLUMNS_SQL}, count(*) AS delivery_count, count(DISTINCT batch_date) AS batch_count,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM customer_deltas GROUP BY ALL HAVING batch_count > 1
"""

REJECTED_RECORDS = """
SELECT party_key, source_updated_at, reject_reason, ingested_at, batch_date,
       if(party_key IN (SELECT party_key FROM curated_customer), 'YES', 'NO') AS exists_in_curated
FROM customer_rejects
"""

REJECT_REASONS = """
SELECT batch_date, reject_reason, rejected_count,
       (100000 * rejected_count // sum(rejected_count) OVER (PARTITION BY batch_date) + 5) // 10 / 100
           AS pct_of_total_rejections
FROM (SELECT batch_date, reject_reason, count(*) AS rejected_count FROM customer_rejects GROUP BY ALL)
"""

AUDIT_SUMMARY = f"""
SELECT day AS batch_date,
       (SELECT count(*) FROM customer_deltas WHERE batch_date = day) AS raw_total,
       (SELECT count(DISTINCT party_key) FROM customer_deltas WHERE batch_date = day) AS raw_unique_keys,
       (SELECT count(*) FROM ({DUPLICATE_KEYS}) WHERE batch_date = day) AS duplicate_keys,
       (SELECT count(*) FROM curated_customer) AS curated_total,
       (SELECT count(*) - count(DISTINCT party_key) FROM curated_customer) AS curated_anomalies,
       (SELECT count(*) FROM customer_rejects WHERE batch_date = day) AS rejected_count,
       (SELECT count(*) FROM ({REJECTED_RECORDS}) WHERE batch_date = day AND exists_in_curated = 'YES')
           AS rejects_in_curated,
       (SELECT count(DISTINCT reject_reason) FROM customer_rejects WHERE batch_date = day) AS reason_count
FROM (SELECT batch_date AS day FROM customer_deltas UNION SELECT batch_date FROM customer_rejects)
"""

RECOVERIES = f"""
SELECT *, recovered_on - batch_date AS days_to_recover
FROM (
    SELECT r.*, (
        SELECT min(d.batch_date) FROM (SELECT * FROM customer_deltas WHERE NOT {VIOLATES_HARD_RULE}) d
        WHERE d.party_key = r.party_key AND d.batch_date > r.batch_date
    ) AS recovered_on
    FROM (SELECT batch_date, party_key, count(*) AS reject_rows FROM customer_rejects GROUP BY ALL) r
    WHERE party_key IS NOT NULL
)
"""

RELEASED_RECORDS = f"""
SELECT *, NOT EXISTS (
    SELECT 1 FROM curated_customer c
    WHERE c.party_key = released.party_key AND c.source_updated_at >= released.source_updated_at
) AS newer_than_curated
FROM (
    SELECT {RECORD_COLUMNS_SQL}, min(batch_date) AS first_batch_date FROM customer_rejects
    WHERE party_key IS NOT NULL AND is_deleted IS NOT NULL
      AND source_updated_at BETWEEN TIMESTAMP '2000-01-01' AND (SELECT max({RUN_TIME}) FROM customer_rejects)
    GROUP BY ALL
) released
"""

PARTY_TRACES = f"""
SELECT party_key, count(*) FILTER (layer = 1) AS raw_rows, count(*) FILTER (layer = 2) AS reject_rows,
       count(*) FILTER (layer = 3) AS curated_rows, max(updated) AS curated_updated_at
FROM (
    SELECT party_key, 3 AS layer, source_updated_at AS updated FROM {merged(clean("customer_deltas"))}
    UNION ALL SELECT party_key, 1, NULL FROM customer_deltas
    UNION ALL SELECT party_key, 2, NULL FROM {rejects("customer_deltas")}
    WHERE batch_date NOT IN {blocked_batches("customer_deltas")}
)
GROUP BY party_key
"""

REJECTS_WITH_VERSIONS = f"""
WITH matches AS (
    SELECT DISTINCT * FROM {with_history("customer_deltas")}
    JOIN (SELECT DISTINCT party_key, batch_date FROM customer_rejects) USING (party_key)
    WHERE source_updated_at <= {RUN_TIME}
    QUALIFY rank() OVER (PARTITION BY party_key, batch_date ORDER BY {NEWEST_FIRST}) = 1
)
SELECT party_key, reject.source_updated_at, reject_reason, batch_date,
       matches.source_updated_at AS version_updated_at, matches.name AS version_name, matches.dob AS version_dob,
       matches.country AS version_country, matches.is_deleted AS version_is_deleted
FROM customer_rejects reject LEFT JOIN matches USING (party_key, batch_date)
"""
