"""DuckDB reference query for claim book counts. Bucketed jobs return the same results as their unbucketed versions."""

BOOK_CONTENTS = """
SELECT 'claims' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_claims FROM claims
UNION ALL
SELECT 'claim_estimates', count(*), count(DISTINCT id) FROM (SELECT DISTINCT * FROM claim_estimates)"""
