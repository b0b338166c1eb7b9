"""DuckDB SQL equivalents of the plans in :mod:`curate.plans.profiling` that produce exact results."""

from curate.plans.shared_sql import (
    VIOLATES_HARD_RULE,
    NEWEST_FIRST,
    RECORD_COLUMNS_SQL,
    UNKNOWN_COUNTRY,
    with_ingested_at,
)


def _unpivot_columns(columns: str) -> str:
    selects = (
        f"SELECT batch_date, '{name}' AS column_name, {name}::VARCHAR AS cell FROM customer_deltas"
        for name in columns.split(", ")
    )
    return f"({' UNION ALL '.join(selects)})"


def _range_expectation(name: str, feature: str) -> str:
    return f"""(
        WITH bounds AS (
            SELECT ordered[(len(ordered) + 99) // 100] AS low, ordered[(99 * len(ordered) + 99) // 100] AS high
            FROM (SELECT list_sort(list({feature})) AS ordered FROM curated_customer WHERE {feature} IS NOT NULL)
        ), lesson AS (SELECT *, low || ',' || high AS learned FROM bounds)
        {_check_expectation(name, feature, f"{feature} BETWEEN (SELECT low FROM lesson) AND (SELECT high FROM lesson)")}
    )"""


def _check_expectation(name: str, feature: str, predicate: str) -> str:
    unexpected_count = f"count({feature}) FILTER (({predicate}) IS NOT TRUE)"
    return f"""
        SELECT batch_date, '{name}' AS expectation, (SELECT learned FROM lesson) AS learned,
               count({feature}) AS checked_rows, {unexpected_count} AS unexpected_rows,
               {unexpected_count} / nullif(count({feature}), 0) AS unexpected_ratio,
               (SELECT {unexpected_count} / nullif(count({feature}), 0) FROM curated_customer) AS baseline_ratio
        FROM customer_deltas GROUP BY batch_date
    """


CURATED_HEALTH = """
SELECT country, count(*) AS total_rows, count(*) FILTER (NOT is_deleted) AS active_rows,
       count(*) FILTER (is_deleted) AS soft_deleted_rows,
       count(*) FILTER (is_deleted IS NULL) AS null_deleted_rows,
       count(*) FILTER (party_key IS NULL) AS null_key_rows, count(*) FILTER (key_rows > 1) AS shared_key_rows,
       count(*) FILTER ((source_updated_at BETWEEN '2000-01-01' AND '2024-03-01 06:00:00') IS NOT TRUE)
           AS invalid_time_rows,
       null_deleted_rows + null_key_rows + shared_key_rows + invalid_time_rows = 0 AS healthy
FROM (SELECT *, count(party_key) OVER (PARTITION BY party_key) AS key_rows FROM curated_customer)
GROUP BY country
"""

UNKNOWN_COUNTRIES = """
SELECT country, count(*) AS row_count, count(DISTINCT party_key) AS party_count,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
       (country IN (SELECT country FROM country_codes)) IS TRUE AS is_listed
FROM customer_deltas
WHERE (country IN (SELECT country FROM country_codes WHERE is_allowed)) IS NOT TRUE
GROUP BY country
"""

FILE_QUALITY = f"""
SELECT *, bad_rows / total_rows AS bad_ratio,
       bad_rows / nullif(sum(bad_rows) OVER (PARTITION BY batch_date), 0) AS share_of_batch_bad
FROM (
    SELECT batch_date, source_file, count(*) AS total_rows, count(*) FILTER ({VIOLATES_HARD_RULE}) AS bad_rows,
           count(*) FILTER ({UNKNOWN_COUNTRY}) AS unknown_country_rows,
           count(*) FILTER (name IS NULL) AS null_name_rows
    FROM customer_deltas GROUP BY batch_date, source_file
)
"""

COLUMN_PROFILE = f"""
SELECT batch_date, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
       null_rows / total_rows AS null_ratio, count(DISTINCT cell) AS distinct_values,
       max(frequency) AS top_value_rows
FROM (
    SELECT *, count(cell) OVER (PARTITION BY batch_date, column_name, cell) AS frequency FROM {_unpivot_columns(RECORD_COLUMNS_SQL)}
)
GROUP BY batch_date, column_name
"""

SKEW_PROFILE = f"""
SELECT column_name, row_number() OVER (one_column ORDER BY row_count DESC, cell NULLS FIRST) AS place,
       cell AS key_value, row_count, row_count / sum(row_count) OVER one_column AS row_share,
       row_count / avg(row_count) OVER one_column AS times_mean
FROM (
    SELECT column_name, cell, count(*) AS row_count
    FROM {_unpivot_columns("party_key, country, batch_date")} GROUP BY ALL
)
WINDOW one_column AS (PARTITION BY column_name)
QUALIFY place <= 20
"""

SCHEMA_CHANGES = """
WITH expected AS (SELECT *, row_number() OVER () AS place FROM (DESCRIBE curated_customer)),
found AS (SELECT *, row_number() OVER () AS place FROM (DESCRIBE SELECT * EXCLUDE (batch_date) FROM drifted_deltas)),
filled AS (
    UNPIVOT (SELECT batch_date, count(COLUMNS(* EXCLUDE (batch_date))) FROM drifted_deltas GROUP BY batch_date)
    ON COLUMNS(* EXCLUDE (batch_date)) INTO NAME column_name VALUE filled_rows
), changes AS (
    SELECT column_name, CASE
        WHEN expected.place IS NULL THEN 'ADDED'
        WHEN found.place IS NULL THEN 'DROPPED'
        WHEN found.column_type <> expected.column_type THEN 'RETYPED'
        WHEN rank() OVER (shared ORDER BY found.place) <> rank() OVER (shared ORDER BY expected.place) THEN 'MOVED'
        ELSE 'KEPT' END AS change
    FROM expected FULL JOIN found USING (column_name)
    WINDOW shared AS (PARTITION BY found.place + expected.place IS NULL)
), batches AS (
    SELECT *, unnest((SELECT list(column_name) FROM changes)) AS column_name
    FROM (SELECT batch_date, count(*) AS total_rows FROM drifted_deltas GROUP BY ALL)
)
SELECT batch_date, column_name, change, total_rows, coalesce(filled_rows, 0) AS filled_rows
FROM batches JOIN changes USING (column_name) LEFT JOIN filled USING (batch_date, column_name)
"""

_VALUE_COLUMNS = ("name", "dob", "country", "is_deleted", "email", "segment")
_CHANGES_PER_COLUMN = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS replaced_parties,
           count(*) FILTER (earlier.{name} <> later.{name}) AS changed_values,
           count(*) FILTER (earlier.{name} IS NULL AND later.{name} IS NOT NULL) AS filled_values,
           count(*) FILTER (earlier.{name} IS NOT NULL AND later.{name} IS NULL) AS erased_values
    FROM sides earlier JOIN sides later USING (party_key)
    WHERE earlier.is_curated AND NOT later.is_curated AND later.place < earlier.place
    """ for name in _VALUE_COLUMNS)

VALUE_CHANGES = f"""
WITH sides AS (
    SELECT *, rank() OVER (PARTITION BY party_key ORDER BY {NEWEST_FIRST}) AS place
    FROM (
        SELECT *, true AS is_curated FROM curated_customer
        UNION ALL BY NAME SELECT *, false AS is_curated FROM {with_ingested_at("drifted_deltas")}
    )
    QUALIFY row_number() OVER (
        PARTITION BY party_key, is_curated
        ORDER BY {NEWEST_FIRST}, {", ".join(f"{name} DESC NULLS LAST" for name in _VALUE_COLUMNS)}
    ) = 1
)
{_CHANGES_PER_COLUMN}
"""

EXPECTATION_RESULTS = f"""
(
    WITH common AS (
        SELECT country FROM curated_customer WHERE country IS NOT NULL GROUP BY ALL
        HAVING 200 * count(*) >= (SELECT count(country) FROM curated_customer)
    ), lesson AS (SELECT string_agg(country, ',' ORDER BY country) AS learned FROM common)
    {_check_expectation("country", "country", "country IN (SELECT country FROM common)")}
)
UNION ALL {_range_expectation("dob", "dob")}
UNION ALL {_range_expectation("name_length", "length(name)")}
"""
