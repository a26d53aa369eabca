"""DuckDB SQL equivalents of the jobs in ``steps``."""

from musterbook.plans.common_sql import (
    CLEAN_LIST,
    CLEANING_EXPRS,
    RAW_LIST,
    RECORD_JSON,
    WITH_EXPORT,
    each,
    mean,
)
from musterbook.schemas import RAW_COLUMNS


def _build_screened_query(columns: str, condition: str = "true") -> str:
    return f"{WITH_EXPORT} SELECT row_seq, {columns} FROM screened WHERE {condition}"


def _build_converted_query(columns: str) -> str:
    subquery = f"SELECT row_seq, {each('r.@ AS raw_@', RAW_COLUMNS)}, {CLEANING_EXPRS} FROM records r"
    return f"{WITH_EXPORT} SELECT row_seq, {columns} FROM ({subquery})"


DEDUP_BY_KEY = _build_screened_query(RAW_LIST)
FLAG_EMAIL = _build_screened_query("email, _email_valid AS email_valid")
FLAG_FUTURE_DATE = _build_screened_query("hire_date, _hire_future AS hire_future")
FLAG_MISSING = _build_screened_query(
    "employee_id, first_name, last_name, email, hire_date, _missing_required AS missing_required"
)
REJECT_REASON = _build_screened_query("reason AS reject_reason")
ACCEPTED_ROWS = _build_screened_query(RAW_LIST, "reason IS NULL")
REJECTED_ROWS = _build_screened_query(RAW_LIST, "reason IS NOT NULL")
REJECT_TABLE = _build_screened_query(
    f"employee_id AS raw_employee_id, reason AS rejection_reason, {RECORD_JSON} AS raw_data",
    "reason IS NOT NULL",
)

PROPER_NAME = _build_converted_query(
    "raw_first_name, raw_last_name, first_name, last_name"
)
FULL_NAME = _build_converted_query("raw_first_name, raw_last_name, full_name")
NORMALIZE_EMAIL = _build_converted_query("raw_email, email")
EMAIL_DOMAIN = _build_converted_query("raw_email, email_domain")
NORMALIZE_STATUS = _build_converted_query("raw_status, status")
STRIP_CURRENCY = _build_converted_query(
    "raw_salary, regexp_replace(raw_salary, '[^0-9.]', '', 'g') AS salary_digits"
)
PARSE_MONEY = _build_converted_query("raw_salary, salary")
SALARY_BAND = _build_converted_query("raw_salary, salary_band")
PARSE_DATES = _build_converted_query(
    "raw_hire_date, raw_birth_date, hire_date, birth_date"
)
AGE_YEARS = _build_converted_query("raw_birth_date, age")
TENURE_YEARS = _build_converted_query("raw_hire_date, tenure_years")
PARSE_ID = _build_converted_query("raw_employee_id, employee_id")
PARSE_OPTIONAL_ID = _build_converted_query("raw_manager_id, manager_id")

ROW_TO_JSON = f"{WITH_EXPORT} SELECT row_seq, {RECORD_JSON} AS raw_data FROM judged"
CLEAN_TABLE = f"{WITH_EXPORT} SELECT * FROM clean"
CLEAN_COUNT = f"{WITH_EXPORT} SELECT count(*) AS headcount FROM clean"
CLEAN_PREVIEW = f"{WITH_EXPORT} SELECT {CLEAN_LIST} FROM clean ORDER BY row_seq LIMIT 5"

STAGE_COUNTS = f"""{WITH_EXPORT}
SELECT (SELECT count(*) FROM roster_raw) AS raw_rows, count(*) AS deduplicated_rows,
       count(*) - count(reason) AS accepted_rows, count(reason) AS rejected_rows
FROM screened
"""

REGISTER_VIEWS = f"""{WITH_EXPORT}
SELECT 'dept_summary' AS view_name, department AS category, count(*) AS headcount,
       {mean("salary")} AS avg_salary
FROM clean GROUP BY department
UNION ALL
SELECT 'salary_band_summary', salary_band, count(*), {mean("salary")}
FROM clean GROUP BY salary_band
"""
