"""SQL fragments and builders shared by the DuckDB queries."""

from collections.abc import Callable

RECORD_COLUMNS_SQL = (
    "party_key, source_updated_at, name, dob, country, is_deleted, ingested_at"
)
CHANGE_COLUMNS_SQL = "party_key, source_updated_at, name, dob, country, is_deleted"
RUN_TIME = "(batch_date + INTERVAL 30 HOUR)"
NEWEST_FIRST = "source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST"

INVALID_TIME = f"""
    (source_updated_at IS NULL OR source_updated_at NOT BETWEEN TIMESTAMP '2000-01-01' AND {RUN_TIME})"""
VIOLATES_HARD_RULE = f"(party_key IS NULL OR is_deleted IS NULL OR {INVALID_TIME})"
UNKNOWN_COUNTRY = """
    (country IS NULL OR country NOT IN ('SG', 'MY', 'TH', 'PH', 'ID', 'VN', 'MM', 'KH', 'LA', 'BN'))"""
QUALITY_FLAG = f"CASE WHEN {UNKNOWN_COUNTRY} THEN 'UNKNOWN_COUNTRY' WHEN name IS NULL THEN 'MISSING_NAME' END"

DATA_FILE_LINES = "(SELECT * FROM landing_lines WHERE file_name LIKE 'part-%.csv')"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _strict_cast(field: str, pattern: str, sql_type: str) -> str:
    is_valid_format = (
        f"regexp_full_match({field}, '{pattern}') AND {field} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({field} AS {sql_type}) END"


def split_fields(line: str) -> str:
    """Build an expression that splits a CSV line into a list of fields, converting empty fields to null."""
    return rf"""[
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all({line} || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
    ]"""


def delivered(field_expr: Callable[[int], str]) -> str:
    """Apply :func:`parsed` to each file's data lines, exposing the file's first line as the list ``header``."""
    record_lines = f"""(
        SELECT batch_date, file_name, line_text, string_split(lower(first(line_text) OVER in_file), ',') AS header
        FROM {DATA_FILE_LINES}
        WHERE trim(line_text, ' ') <> ''
        WINDOW in_file AS (PARTITION BY batch_date, file_name ORDER BY line_no)
        QUALIFY row_number() OVER in_file > 1
    )"""
    return parsed(record_lines, field_expr)


def parsed(
    record_lines: str, field_expr: Callable[[int], str], field_count: str = "7"
) -> str:
    """Build a subquery that parses each record line into typed columns, with any parse error in ``problem``.

    ``field_expr`` maps a record column's 1-based position to the SQL expression for its raw text.
    """
    key, updated_at, name, dob, country, is_deleted, ingested_at = map(
        field_expr, range(1, 8)
    )
    return f"""(
        WITH split AS (
            SELECT *, {split_fields("line_text")} AS fields FROM {record_lines}
        ), parsed AS (
            SELECT
                {key} AS party_key,
                {_strict_cast(updated_at, _TIMESTAMP_PATTERN, "TIMESTAMP")} AS source_updated_at,
                {name} AS name,
                {_strict_cast(dob, _DATE_PATTERN, "DATE")} AS dob,
                {country} AS country,
                CASE lower({is_deleted}) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_deleted,
                {_strict_cast(ingested_at, _TIMESTAMP_PATTERN, "TIMESTAMP")} AS ingested_at,
                *
            FROM split
        )
        SELECT * EXCLUDE (fields), CASE
            WHEN len(fields) < {field_count} THEN 'TOO_FEW_FIELDS'
            WHEN len(fields) > {field_count} THEN 'TOO_MANY_FIELDS'
            WHEN source_updated_at IS NULL AND {updated_at} IS NOT NULL THEN 'source_updated_at'
            WHEN dob IS NULL AND {dob} IS NOT NULL THEN 'dob'
            WHEN is_deleted IS NULL AND {is_deleted} IS NOT NULL THEN 'is_deleted'
            WHEN ingested_at IS NULL AND {ingested_at} IS NOT NULL THEN 'ingested_at'
        END AS problem
        FROM parsed
    )"""


DELIVERED = delivered(lambda position: f"fields[{position}]")


def read_by_header(table: str) -> str:
    """Apply :func:`parsed` to the data files in a table of lines, resolving columns by each file's header."""
    columns = RECORD_COLUMNS_SQL.split(", ")
    record_lines = rf"""(
        SELECT batch_date, file_name, line_text, if(list_has_any(names, {columns}), names, {columns}) AS header
        FROM (
            SELECT *, [trim(lower(field), ' ') FOR field IN {split_fields("first_line")}] AS names
            FROM (
                SELECT *, first(line_text) OVER in_file AS first_line, row_number() OVER in_file AS place
                FROM (
                    SELECT batch_date, file_name, line_no,
                           if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text) AS line_text
                    FROM {table} WHERE file_name LIKE 'part-%.csv'
                )
                WHERE trim(line_text, ' ') <> ''
                WINDOW in_file AS (PARTITION BY batch_date, file_name ORDER BY line_no)
            )
        )
        WHERE place > 1 OR NOT list_has_any(names, {columns})
    )"""
    return parsed(
        record_lines,
        lambda pos: f"fields[list_position(header, '{columns[pos - 1]}')]",
        "len(header)",
    )


def with_ingested_at(deltas: str) -> str:
    """Build a subquery that fills null ``ingested_at`` values in the deltas with the batch run time."""
    return f"(SELECT * REPLACE (coalesce(ingested_at, {RUN_TIME}) AS ingested_at) FROM {deltas})"


def with_history(deltas: str) -> str:
    """Build a subquery that unions the curated records with the deltas, filling the deltas' null ``ingested_at``."""
    return f"(SELECT {RECORD_COLUMNS_SQL} FROM curated_customer UNION ALL SELECT {RECORD_COLUMNS_SQL} FROM {with_ingested_at(deltas)})"


def latest(records: str) -> str:
    """Build a subquery for each party's distinct latest records, including ties."""
    return f"""(
        SELECT DISTINCT * FROM {records}
        QUALIFY rank() OVER (PARTITION BY party_key ORDER BY {NEWEST_FIRST}) = 1
    )"""


def merged(deltas: str) -> str:
    """Build a subquery for the curated table after merging the deltas."""
    return latest(with_history(deltas))


def rejects(deltas: str) -> str:
    """Build a subquery with one row per distinct batch, record and violated hard rule."""
    return f"""(
        SELECT {RECORD_COLUMNS_SQL}, batch_date, 'NULL_PARTY_KEY' AS reject_reason FROM {deltas} WHERE party_key IS NULL
        UNION SELECT {RECORD_COLUMNS_SQL}, batch_date, 'INVALID_SOURCE_UPDATED_AT' FROM {deltas} WHERE {INVALID_TIME}
        UNION SELECT {RECORD_COLUMNS_SQL}, batch_date, 'NULL_IS_DELETED' FROM {deltas} WHERE is_deleted IS NULL
    )"""


def blocked_batches(deltas: str) -> str:
    """Build a subquery for the dates of batches with a reject rate above 5%."""
    return f"""(
        SELECT batch_date
        FROM (SELECT batch_date, count(*) AS total FROM {deltas} GROUP BY ALL)
        JOIN (SELECT batch_date, count(*) AS rejected FROM {rejects(deltas)} GROUP BY ALL) USING (batch_date)
        WHERE 100 * rejected > 5 * total
    )"""


def clean(deltas: str) -> str:
    """Build a subquery for the rows in unblocked batches whose party has no hard rule violation in that batch."""
    return f"""(
        SELECT * FROM {deltas}
        WHERE batch_date NOT IN {blocked_batches(deltas)}
        QUALIFY NOT bool_or({VIOLATES_HARD_RULE}) OVER (PARTITION BY batch_date, party_key)
    )"""
