"""DuckDB reference queries for :mod:`curate.plans.joins`."""

DELTAS_WITH_MARKET = "SELECT d.*, market, is_allowed FROM customer_deltas d JOIN country_codes USING (country)"

DELTAS_WITH_SEGMENTS = """
SELECT d.*, segment, assigned_on FROM customer_deltas d JOIN party_segments USING (party_key)
"""
