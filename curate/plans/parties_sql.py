"""DuckDB SQL equivalents of the plans in :mod:`curate.plans.parties`."""

from curate.plans.shared_sql import (
    NEWEST_FIRST,
    RECORD_COLUMNS_SQL,
    merged,
    with_history,
)

_VERSIONS = with_history("customer_deltas")
_MERGED = merged("customer_deltas")

LATEST_ROWS_WITH_TIES = f"""
SELECT * FROM customer_deltas QUALIFY rank() OVER (PARTITION BY party_key ORDER BY {NEWEST_FIRST}) = 1
"""

ONE_LATEST_RECORD = f"""
SELECT {RECORD_COLUMNS_SQL} FROM customer_deltas
QUALIFY row_number() OVER (
    PARTITION BY party_key
    ORDER BY {NEWEST_FIRST},
             name DESC NULLS LAST, dob DESC NULLS LAST, country DESC NULLS LAST, is_deleted DESC NULLS LAST
) = 1
"""

ACTIVE_CUSTOMERS = f"SELECT * FROM {_MERGED} WHERE NOT is_deleted"

DELETED_PARTIES = f"""
SELECT party_key, deleted_at, last_active_at, contested
FROM (
    SELECT party_key, max(source_updated_at) AS deleted_at, bool_or(NOT is_deleted) AS contested
    FROM {_MERGED} GROUP BY ALL HAVING bool_or(is_deleted)
)
JOIN (
    SELECT party_key, max(source_updated_at) FILTER (NOT is_deleted) AS last_active_at
    FROM {_VERSIONS} GROUP BY ALL
) USING (party_key)
"""

TIE_CONFLICTS = f"""
SELECT party_key, source_updated_at, ingested_at, count(*) AS variants,
       count(DISTINCT [name]) > 1 AS name_differs, count(DISTINCT [dob]) > 1 AS dob_differs,
       count(DISTINCT [country]) > 1 AS country_differs, count(DISTINCT [is_deleted]) > 1 AS is_deleted_differs
FROM {_MERGED} WHERE party_key IS NOT NULL
GROUP BY ALL HAVING variants > 1
"""

LATEST_LINEAGE = """
SELECT party_key, source_updated_at, min(batch_date) AS first_batch_date,
       first(source_file ORDER BY batch_date, source_file) AS first_source_file,
       max(batch_date) AS last_batch_date, count(*) AS delivery_count,
       count(DISTINCT (batch_date, source_file)) AS file_count
FROM (
    SELECT * FROM customer_deltas WHERE party_key IS NOT NULL
    QUALIFY source_updated_at = max(source_updated_at) OVER (PARTITION BY party_key)
)
GROUP BY ALL
"""

VERSION_HISTORY = f"""
WITH kept AS (
    SELECT DISTINCT * FROM {_VERSIONS} WHERE party_key IS NOT NULL AND source_updated_at IS NOT NULL
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY party_key, source_updated_at)
), times AS (
    SELECT *, row_number() OVER in_order AS version_no, lead(source_updated_at) OVER in_order AS valid_to
    FROM (SELECT DISTINCT party_key, source_updated_at FROM kept)
    WINDOW in_order AS (PARTITION BY party_key ORDER BY source_updated_at)
)
SELECT kept.*, version_no, valid_to, valid_to IS NULL AS is_current
FROM kept JOIN times USING (party_key, source_updated_at)
"""

COUNTRY_CHANGES = f"""
WITH later AS {_MERGED}
SELECT earlier.country AS old_country, later.country AS new_country, count(DISTINCT party_key) AS parties
FROM curated_customer earlier JOIN later USING (party_key)
WHERE NOT EXISTS (
    SELECT 1 FROM later kept
    WHERE kept.party_key = earlier.party_key AND kept.country IS NOT DISTINCT FROM earlier.country
)
GROUP BY ALL
"""

DELTA_CLASSIFICATION = """
SELECT d.party_key, source_updated_at, batch_date, source_file, curated_updated_at,
       CASE WHEN d.party_key IS NULL THEN 'NO_KEY'
            WHEN c.party_key IS NULL THEN 'NEW_KEY'
            WHEN source_updated_at IS NOT DISTINCT FROM curated_updated_at THEN 'SAME'
            WHEN source_updated_at IS NULL OR source_updated_at < curated_updated_at THEN 'OLDER'
            ELSE 'NEWER' END AS standing
FROM customer_deltas d
LEFT JOIN (
    SELECT party_key, max(source_updated_at) AS curated_updated_at FROM curated_customer GROUP BY ALL
) c ON c.party_key = d.party_key
"""

LINKED_GROUPS = f"""
WITH RECURSIVE people AS (
    SELECT DISTINCT party_key, name, dob FROM {_VERSIONS}
    WHERE trim(party_key, ' ') <> '' AND trim(name, ' ') <> ''
), links AS (
    SELECT DISTINCT a.party_key, b.party_key AS other
    FROM people a JOIN people b USING (name, dob) WHERE a.party_key <> b.party_key
), reached AS (
    SELECT party_key, other FROM links
    UNION
    SELECT reached.party_key, links.other FROM reached JOIN links ON links.party_key = reached.other
)
SELECT party_key, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY ALL
"""

UNNORMALIZED_KEYS = f"""
WITH versions AS {_VERSIONS}, misspelt AS (
    SELECT party_key, upper(trim(party_key, ' ')) AS proper_key, count(*) AS row_count,
           max(source_updated_at) AS updated
    FROM versions GROUP BY party_key HAVING proper_key NOT IN (party_key, '')
)
SELECT party_key, proper_key, row_count,
       (SELECT count(*) FROM versions v WHERE v.party_key = proper_key) AS proper_key_rows,
       (updated > (
           SELECT max(coalesce(source_updated_at, '-infinity')) FROM versions v WHERE v.party_key = proper_key
       )) IS TRUE AS hides_update
FROM misspelt
"""
