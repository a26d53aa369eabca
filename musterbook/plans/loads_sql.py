"""DuckDB reference queries for the ``loads`` jobs."""

from musterbook.plans.common_sql import (
    AS_OF,
    CLEAN_LIST,
    DEPARTMENT_AGGREGATES,
    RECORD_JSON,
    RUN_AT,
    WITH_DEFAULTED_FILES,
    WITH_EXPORT,
    WITH_FILES,
    as_date,
    as_id,
    as_money,
    mean,
)

LOAD_CLEAN_TABLE = f"{WITH_EXPORT} SELECT {CLEAN_LIST} FROM clean"

LOAD_STAGE_COUNTS = f"""{WITH_EXPORT}
SELECT (SELECT count(*) FROM roster_raw) AS raw_rows, count(*) AS deduplicated_rows,
       count(*) - count(reason) AS accepted_rows, count(reason) AS rejected_rows,
       (SELECT count(*) FROM clean) AS final_rows
FROM screened
"""

LOAD_REJECT_LOG = f"""{WITH_EXPORT}
SELECT * FROM reject_log
UNION ALL
SELECT employee_id, reason, {RECORD_JSON}, {RUN_AT} FROM screened WHERE reason IS NOT NULL
"""

LOAD_CSV_FILES = f"{WITH_FILES} SELECT * FROM clean"

LOAD_DATABASE = f"""{WITH_EXPORT}
SELECT 'employees_clean' AS table_name, salary_band AS category, count(*) AS row_count
FROM clean GROUP BY salary_band
UNION ALL
SELECT 'employees_rejected', reason, 2 * count(*)
FROM screened WHERE reason IS NOT NULL GROUP BY reason
"""

JDBC_OVERWRITE = LOAD_CLEAN_TABLE

JDBC_APPEND = f"""{WITH_EXPORT}
SELECT employee_id AS raw_employee_id, reason AS rejection_reason, {RECORD_JSON} AS raw_data
FROM screened WHERE reason IS NOT NULL
"""

LOAD_CONTROL_TOTALS = f"""{WITH_EXPORT}
SELECT if(reason IS NULL, 'clean', 'rejected') AS destination,
       count(*) AS expected_rows, expected_rows AS written_rows,
       sum({as_money("salary")})::DECIMAL(20, 2) AS expected_payroll,
       expected_payroll AS written_payroll, true AS is_balanced
FROM screened GROUP BY destination
"""

LOAD_RESTART = f"""{WITH_EXPORT}
SELECT row_seq, if(reason IS NULL, 'clean', 'rejected') AS destination, reason AS rejection_reason
FROM screened
"""

STRICT_LOAD = f"""{WITH_EXPORT}
SELECT row_seq,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN {as_id("employee_id")} IS NULL THEN 'Unreadable id'
            WHEN {as_date("hire_date")} IS NULL THEN 'Unreadable hire_date'
            WHEN {as_date("birth_date")} > {as_date("hire_date")} THEN 'Born after hire'
       END AS rejection_reason
FROM screened
"""


def _build_constraint_ctes(order_by: str) -> str:
    """Build the ``gated`` CTE, which flags violations in ``clean`` in ``order_by`` order."""
    return f"""
    alone AS (
        SELECT *, {order_by} AS place,
            CASE WHEN employee_id IS NULL OR hire_date IS NULL THEN 'null_value'
                 WHEN greatest(length(full_name), length(email), length(job_title)) > 100
                   OR greatest(length(first_name), length(last_name), length(email_domain),
                               length(department), length(city)) > 50
                   OR length(status) > 20 OR length(zip_code) > 10 OR length(state) > 2
                 THEN 'too_long' END AS own
        FROM clean),
    by_id AS (
        SELECT *, coalesce(own, CASE WHEN place > min(place) OVER (
            PARTITION BY own, employee_id) THEN 'repeated_id' END) AS so_far
        FROM alone),
    gated AS (
        SELECT *, coalesce(so_far, CASE WHEN place > min(place) OVER (
            PARTITION BY so_far, email) THEN 'repeated_email' END) AS violation
        FROM by_id)"""


GATED_LOAD = f"""{WITH_EXPORT}, {_build_constraint_ctes("row_seq")}
SELECT row_seq, employee_id, email, violation FROM gated
"""

LOAD_FILES_TO_DATABASE = f"""{WITH_DEFAULTED_FILES}, {_build_constraint_ctes("[file_id, record_no]")}
SELECT 'employees_clean' AS table_name, {CLEAN_LIST} FROM gated WHERE violation IS NULL
UNION ALL BY NAME
SELECT 'employees_rejected' AS table_name, left(s.employee_id, 50) AS raw_employee_id,
       coalesce(reason, violation) AS rejection_reason
FROM screened s LEFT JOIN gated USING (file_id, record_no) WHERE rejection_reason IS NOT NULL
"""

DEPT_SUMMARY = f"""{WITH_EXPORT}
SELECT {DEPARTMENT_AGGREGATES}, {mean("tenure_years", 3, 1)} AS avg_tenure_years
FROM clean GROUP BY department
"""

SALARY_BAND_SUMMARY = f"""{WITH_EXPORT}
SELECT salary_band, count(*) AS headcount, {mean("salary")} AS avg_salary
FROM clean GROUP BY salary_band
"""

_SUMMARIES = f"""
SELECT {AS_OF} AS as_of, 'dept_summary' AS view_name, * RENAME (department AS category)
FROM ({DEPT_SUMMARY})
UNION ALL
SELECT {AS_OF}, 'salary_band_summary', *, NULL, NULL, NULL FROM ({SALARY_BAND_SUMMARY})
"""
_PRIOR_YEAR_AS_OF = "DATE '2025-03-24'"

DATABASE_SUMMARIES = (
    f"{_SUMMARIES} UNION ALL {_SUMMARIES.replace(AS_OF, _PRIOR_YEAR_AS_OF)}"
)
