"""DuckDB reference queries for the ``migration`` jobs."""

from musterbook.plans.common_sql import (
    CLEAN_LIST,
    RUN_AT,
    WITH_BANDED,
    WITH_EXPORT,
    years_since,
)

CREATE_TABLES = """
SELECT 'employees_clean' AS table_name, count(*) AS row_count FROM roster_stored
UNION ALL
SELECT 'employees_rejected', count(*) FROM reject_log
"""

TABLE_SCAN = f"""{WITH_BANDED}
SELECT {CLEAN_LIST}, created_at, updated_at
FROM (SELECT *,
             first_name || ' ' || last_name AS full_name,
             regexp_extract(email, '(?s)@(.*)', 1) AS email_domain,
             floor({years_since("birth_date")})::INTEGER AS age,
             try_cast(round({years_since("hire_date")}, 1) AS DECIMAL(3, 1)) AS tenure_years
      FROM banded)
"""

AUDIT_COLUMNS = f"""{WITH_EXPORT}
SELECT {CLEAN_LIST}, {RUN_AT} AS created_at, {RUN_AT} AS updated_at FROM clean
"""
