"""Composition of reference SQL (DuckDB dialect) used to test the jobs.

Each job module keeps the SQL that states what it returns as a top-level constant. The constants
use common table expressions named after the cleaned tables, built here.
"""

from __future__ import annotations


def with_ctes(body: str, **ctes: str) -> str:
    """``WITH name AS (sql), ... body``; later CTEs may use earlier ones."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


def schema_check_sql(table: str, expected: str) -> str:
    """0 when ``table``'s columns are exactly ``expected`` ("name TYPE, ..." in DuckDB types), else 1."""
    return (f"(SELECT CASE WHEN string_agg(column_name || ' ' || data_type, ', ' ORDER BY ordinal_position) = '{expected}' "
            f"THEN 0 ELSE 1 END FROM information_schema.columns WHERE table_name = '{table}')")
