"""DuckDB reference queries for :mod:`curate.plans.daily`."""

from curate.plans.shared_sql import (
    VIOLATES_HARD_RULE,
    DELIVERED,
    blocked_batches,
    clean,
    merged,
    read_by_header,
    rejects,
)

CURATED_AFTER_DAILY_RUNS = (
    f"WITH delivered AS {DELIVERED} SELECT * FROM {merged(clean('delivered'))}"
)

CURATED_AFTER_UNMARKED_BATCHES = f"""
WITH unmarked AS (SELECT * FROM {DELIVERED} WHERE batch_date NOT IN (SELECT batch_date FROM batch_markers))
SELECT * FROM {merged("unmarked")}
"""

STEP_OUTCOMES = f"""
WITH delivered AS {DELIVERED}, batches AS (
    SELECT batch_date, files, coalesce(records, 0) AS records, coalesce(staged, 0) AS staged,
           batch_date IN {blocked_batches("delivered")} AS blocked
    FROM (
        SELECT batch_date, count(DISTINCT file_name) FILTER (file_name LIKE 'part-%.csv') AS files
        FROM landing_lines GROUP BY ALL
    )
    LEFT JOIN (SELECT batch_date, count(*) AS records FROM delivered GROUP BY ALL) USING (batch_date)
    LEFT JOIN (SELECT batch_date, count(*) AS staged FROM {clean("delivered")} GROUP BY ALL) USING (batch_date)
)
SELECT batch_date, 'detect' AS step, if(files = 0, 'FAILED', 'SUCCEEDED') AS status, files AS item_count
FROM batches
UNION ALL
SELECT batch_date, 'validate', CASE WHEN files = 0 THEN 'SKIPPED' WHEN blocked THEN 'FAILED' ELSE 'SUCCEEDED' END,
       if(files = 0, NULL, records)
FROM batches
UNION ALL
SELECT batch_date, 'ingest', if(files = 0 OR blocked, 'SKIPPED', 'SUCCEEDED'),
       if(files = 0 OR blocked, NULL, staged)
FROM batches
"""

CURATED_AND_MALFORMED_LINES = f"""
WITH lines AS {read_by_header("landing_lines")},
well_formed AS (SELECT * FROM lines WHERE problem IS NULL), passed AS (
    SELECT batch_date FROM (
        SELECT batch_date, 1 AS line, (problem IS NOT NULL)::INT AS fault FROM lines
        UNION ALL SELECT batch_date, 0, 1 FROM {rejects("well_formed")}
    )
    GROUP BY ALL HAVING 100 * sum(fault) <= 5 * sum(line)
), accepted AS (
    SELECT * FROM well_formed SEMI JOIN passed USING (batch_date)
    QUALIFY NOT bool_or({VIOLATES_HARD_RULE}) OVER (PARTITION BY batch_date, party_key)
)
SELECT * FROM {merged("accepted")}
UNION ALL BY NAME SELECT batch_date, file_name, line_text FROM lines WHERE problem IS NOT NULL
"""
