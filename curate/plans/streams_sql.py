"""DuckDB SQL equivalents of the final outputs of the plans in :mod:`curate.plans.streams`."""

from curate.plans.deliveries_sql import STAGED_ROWS
from curate.plans.shared_sql import (
    VIOLATES_HARD_RULE,
    CHANGE_COLUMNS_SQL,
    DELIVERED,
    INVALID_TIME,
    QUALITY_FLAG,
    UNKNOWN_COUNTRY,
    merged,
    with_ingested_at,
)

INGESTED_ROWS = STAGED_ROWS

CURATED_AFTER_VALID_LINES = f"""
WITH valid_rows AS (SELECT * FROM {DELIVERED} WHERE NOT {VIOLATES_HARD_RULE})
SELECT * FROM {merged("valid_rows")}
"""

CURATED_AFTER_VALID_ROWS = f"""
WITH valid_rows AS (SELECT * FROM customer_deltas WHERE NOT {VIOLATES_HARD_RULE})
SELECT * FROM {merged("valid_rows")}
"""

ROUTED_ROWS = f"""
SELECT *,
       nullif(concat_ws(
           ',',
           if(party_key IS NULL, 'NULL_PARTY_KEY', NULL),
           if({INVALID_TIME}, 'INVALID_SOURCE_UPDATED_AT', NULL),
           if(is_deleted IS NULL, 'NULL_IS_DELETED', NULL)
       ), '') AS reject_reasons,
       if({VIOLATES_HARD_RULE}, NULL, {QUALITY_FLAG}) AS quality_flag
FROM customer_deltas
"""

HOURLY_QUALITY = f"""
SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS total_rows,
       count(*) FILTER ({UNKNOWN_COUNTRY}) AS unknown_country_rows,
       count(*) FILTER (name IS NULL) AS null_name_rows,
       100 * unknown_country_rows > total_rows AS country_alert, 10 * null_name_rows > total_rows AS name_alert
FROM {with_ingested_at("customer_deltas")}
GROUP BY hour_start
"""

DISTINCT_CHANGES = f"SELECT DISTINCT {CHANGE_COLUMNS_SQL} FROM customer_deltas"
