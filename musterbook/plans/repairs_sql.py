"""DuckDB SQL equivalents of the jobs in ``repairs``."""

from musterbook.plans.common_sql import (
    RUN_AT,
    VALIDATION_EXPRS,
    WITH_EXPORT,
    WITH_FILES,
    as_date,
    as_money,
    band,
    each,
    normalize_text,
    years_since,
)
from musterbook.plans.repairs import SPELLING_COLUMNS
from musterbook.schemas import BRIEF_COLUMNS

_REPAIR_CTES = f"""
    filled AS (
        SELECT * REPLACE (
            coalesce(email, 'unknown@company.com') AS email,
            coalesce({as_money("salary")}, 50000)::DECIMAL(10, 2) AS salary)
        FROM brief),
    mended AS (
        SELECT * REPLACE ({as_date("hire_date")} AS hire_date, {normalize_text("status")} AS status),
               concat_ws(' ', first_name, last_name) AS full_name,
               {band("salary", 60000)} AS salary_band,
               floor({years_since(as_date("hire_date"))})::INTEGER AS experience_years,
               {RUN_AT} AS processed_at, reason IS NULL AS is_valid
        FROM (SELECT *, {VALIDATION_EXPRS} FROM filled))"""

_WITH_REPAIRED = f"""
WITH brief AS (SELECT {each("nullif(@, '') AS @, @ AS raw_@", BRIEF_COLUMNS)} FROM roster_brief),
    {_REPAIR_CTES}"""

_REPAIRED_OUTPUT = f"""
    {each("@", BRIEF_COLUMNS)}, full_name, salary_band, experience_years, processed_at, is_valid
FROM mended WHERE status = 'active'"""

REPAIR_BRIEF_ROSTER = f"{_WITH_REPAIRED} SELECT {_REPAIRED_OUTPUT}"

REPAIR_BRIEF_FILES = f"""{WITH_FILES},
    brief AS (FROM bound WHERE known = {sorted(BRIEF_COLUMNS)}), {_REPAIR_CTES}
SELECT file_id, record_no, {_REPAIRED_OUTPUT}
"""

_UNPIVOTED_VALUES = each(
    "SELECT row_seq, '@' AS name, @ AS v FROM clean", SPELLING_COLUMNS, " UNION ALL "
)

CONFORM_SPELLINGS = f"""{WITH_EXPORT},
    cells AS (SELECT *, {normalize_text("v")} AS form FROM ({_UNPIVOTED_VALUES})),
    spellings AS (
        SELECT name, form, trim(v, ' ') AS spelling, count(*) AS n FROM cells GROUP BY ALL),
    forms AS (
        SELECT name, form, sum(n) AS total, first(spelling ORDER BY n DESC, spelling) AS spelling
        FROM spellings GROUP BY name, form),
    meant AS (
        SELECT name, form, coalesce((
            SELECT first(o.spelling ORDER BY o.total DESC, o.form) FROM forms o
            WHERE o.name = f.name AND f.name NOT IN ('city', 'state') AND length(f.form) >= 5
              AND o.total >= 100 * f.total AND list_bool_or([
                  left(o.form, k) = left(f.form, k) AND (o.form[k + 2:] = f.form[k + 2:]
                      OR o.form[k + 1:] = f.form[k + 2:] OR o.form[k + 2:] = f.form[k + 1:])
                  FOR k IN range(length(f.form) + 1)])), spelling) AS spelling
        FROM forms f)
SELECT row_seq, {each("max(coalesce(spelling, v)) FILTER (name = '@') AS @", SPELLING_COLUMNS)}
FROM cells LEFT JOIN meant USING (name, form) GROUP BY row_seq
"""

KEEP_ACTIVE = f"""
SELECT * REPLACE ('active' AS status) FROM roster_brief WHERE {normalize_text("status")} = 'active'
"""


def _build_repair_query(columns: str) -> str:
    return f"{_WITH_REPAIRED} SELECT employee_id, {columns} FROM mended"


FILL_EMAIL = _build_repair_query("raw_email, email")
FILL_SALARY = _build_repair_query("raw_salary, salary")
CUSTOM_BANDS = _build_repair_query("raw_salary, salary_band")
EXPERIENCE_YEARS = _build_repair_query("raw_hire_date, experience_years")
STAMP_VALIDITY = _build_repair_query("raw_status, processed_at, is_valid")
