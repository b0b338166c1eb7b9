"""Test the corpus queries that have a SQL equivalent against their DuckDB reference SQL."""

import pytest

from curate.llm import queries, queries_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.repeated_word_runs: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCS_SQL,
    queries.near_duplicate_embeddings: queries_sql.NEAR_DUPLICATE_VECTORS_SQL,
}


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, generated_tables, query):
    assert_matches_sql(
        query(spark, generated_tables), REFERENCE_SQL[query], generated_tables
    )
