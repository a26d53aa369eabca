"""DuckDB reference queries for the expected results of the ``checks`` jobs."""

from musterbook.plans.common_sql import WITH_EXPORT, each

CHECK_PRIMARY_KEY = f"""{WITH_EXPORT}
SELECT employee_id, count(*) AS row_count FROM clean
GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL
"""

SHARED_EMAILS = f"""{WITH_EXPORT}
SELECT email, count(*) AS row_count FROM clean GROUP BY email HAVING count(*) > 1
"""

CHECK_UNIQUE_EMAIL = f"""{WITH_EXPORT}
SELECT row_seq, employee_id, email, count(*) OVER (PARTITION BY email) AS sharing_rows
FROM clean QUALIFY sharing_rows > 1
"""

CHECK_NOT_NULL = WITH_EXPORT + each(
    """
    SELECT '@' AS column_name, count(*) - count(@) AS null_rows, count(*) AS checked_rows
    FROM clean""",
    ("first_name", "last_name", "full_name", "email", "hire_date"),
    " UNION ALL ",
)

_COLUMNS_BY_MAX_LENGTH = {
    100: ("full_name", "email", "job_title"),
    50: ("first_name", "last_name", "email_domain", "department", "city"),
    20: ("salary_band", "status"),
    10: ("zip_code",),
    2: ("state",),
}

CHECK_MAX_LENGTH = WITH_EXPORT + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {limit} AS max_allowed,
           count(*) FILTER (WHERE length({name}) > {limit}) AS too_long_rows,
           max(length({name}))::INTEGER AS longest
    FROM clean"""
    for limit, columns in _COLUMNS_BY_MAX_LENGTH.items()
    for name in columns
)
