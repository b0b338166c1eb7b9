"""DuckDB reference queries for :mod:`curate.plans.deliveries`."""

from curate.plans.shared_sql import (
    DATA_FILE_LINES,
    DELIVERED,
    RECORD_COLUMNS_SQL,
    RUN_TIME,
    delivered,
    read_by_header,
    with_ingested_at,
)

_FILES = f"""(
    SELECT batch_date, file_name, max(arrived_at) AS arrived_at,
           arg_min(line_text, line_no) FILTER (trim(line_text, ' ') <> '') AS header_line,
           greatest(count(*) FILTER (trim(line_text, ' ') <> '') - 1, 0) AS record_lines
    FROM {DATA_FILE_LINES} GROUP BY ALL
)"""

SCANNED_RECORDS = f"""
SELECT {RECORD_COLUMNS_SQL}, batch_date, file_name, if(problem IS NULL, NULL, line_text) AS corrupt_record FROM {DELIVERED}
"""

MALFORMED_LINES = f"SELECT batch_date, file_name, line_text, problem FROM {DELIVERED} WHERE problem IS NOT NULL"

HEADER_VALIDATION_RESULTS = f"""
SELECT batch_date, file_name, header_line,
       CASE WHEN header_line IS NULL THEN 'EMPTY'
            WHEN found = wanted THEN 'OK'
            WHEN list_sort(found) = list_sort(wanted) THEN 'WRONG_ORDER'
            ELSE 'MISMATCH' END AS verdict,
       record_lines
FROM (
    SELECT *, string_split(lower(header_line), ',') AS found, string_split('{RECORD_COLUMNS_SQL}', ', ') AS wanted
    FROM {_FILES}
)
"""

_EXPECTED_COLUMNS = f"string_split('{RECORD_COLUMNS_SQL}', ', ')"
_IS_REORDERED = f"(header <> {_EXPECTED_COLUMNS} AND list_sort(header) = list_sort({_EXPECTED_COLUMNS}))"
_BY_HEADER = delivered(
    lambda pos: f"fields[if({_IS_REORDERED}, list_position(header, {_EXPECTED_COLUMNS}[{pos}]), {pos})]"
)

RECORDS_BY_HEADER = f"""
SELECT {RECORD_COLUMNS_SQL}, batch_date, file_name, {_IS_REORDERED} AS read_by_name, problem FROM {_BY_HEADER}
"""

RESHAPED_RECORDS = f"SELECT {RECORD_COLUMNS_SQL}, batch_date, file_name, problem FROM {read_by_header('reshaped_lines')}"

ARRIVAL_STATUS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM landing_lines
)
SELECT batch_date, count(file_name) AS file_count,
       count(*) FILTER (arrived_at <= {RUN_TIME} + INTERVAL 1 HOUR) AS files_in_time,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       CASE WHEN first_arrival <= {RUN_TIME} THEN 'READY'
            WHEN first_arrival <= {RUN_TIME} + INTERVAL 1 HOUR THEN 'WAITED'
            ELSE 'TIMED_OUT' END AS status
FROM calendar LEFT JOIN {_FILES} USING (batch_date)
GROUP BY batch_date
"""

FILES_AFTER_MARKER = f"""
SELECT batch_date, file_name, arrived_at, completed_at, record_lines AS missed_records
FROM {_FILES} JOIN batch_markers USING (batch_date)
WHERE completed_at IS NULL OR arrived_at > completed_at
"""

VOLUME_SIZING = f"""
WITH sizes AS (
    SELECT batch_date, sum(strlen(line_text) + 1)::BIGINT AS csv_bytes FROM {DATA_FILE_LINES} GROUP BY ALL
), countries AS (
    SELECT batch_date, country, count(*) AS records FROM {DELIVERED} GROUP BY ALL
)
SELECT batch_date, csv_bytes, greatest(200, csv_bytes // 268435456) AS shuffle_partitions,
       coalesce(sum(records), 0)::BIGINT AS record_count,
       coalesce(max(records), 0) AS largest_country_rows,
       coalesce(sum((records + 499999) // 500000), 0)::BIGINT AS min_staged_files
FROM sizes LEFT JOIN countries USING (batch_date)
GROUP BY batch_date, csv_bytes
"""

STAGED_ROWS = f"SELECT {RECORD_COLUMNS_SQL}, batch_date, file_name AS source_file FROM {with_ingested_at(DELIVERED)}"

STAGING_STATUS = f"""
WITH batches AS (
    SELECT batch_date,
           CASE WHEN batch_date IN (SELECT batch_date FROM batch_markers) THEN 'SKIPPED'
                WHEN bool_or(file_name LIKE 'part-%.csv') THEN 'STAGED'
                ELSE 'NO_FILES' END AS status
    FROM landing_lines GROUP BY batch_date
)
SELECT b.batch_date, status, if(status = 'NO_FILES', status, 'SKIPPED') AS rerun_status,
       count(d.batch_date) AS staged_rows, count(DISTINCT party_key) AS staged_keys
FROM batches b LEFT JOIN {DELIVERED} d ON d.batch_date = b.batch_date AND status = 'STAGED'
GROUP BY ALL
"""
