"""DuckDB reference queries for the ``quality`` jobs."""

from musterbook.plans.common_sql import FAILURE_COUNTS, WITH_EXPORT, as_id, band, each
from musterbook.plans.quality import CATEGORY_COLUMNS, FORMATTED_COLUMNS
from musterbook.schemas import RAW_COLUMNS, REQUIRED_COLUMNS


def _unpivot(table: str, columns: tuple[str, ...]) -> str:
    return each(
        f"SELECT '@' AS column_name, @ AS v FROM {table}", columns, " UNION ALL "
    )


_WITH_FLAGS = f"""{WITH_EXPORT},
    flagged AS (
        SELECT *, row_seq > min(row_seq) OVER (PARTITION BY employee_id) AS is_duplicate
        FROM judged)"""

VALIDATION_FLAGS = f"""{_WITH_FLAGS}
SELECT row_seq, is_duplicate, _missing_required AS missing_required, _email_valid AS email_valid,
       _hire_future AS hire_future, reason AS rejection_reason
FROM flagged
"""

QUALITY_SCORECARD = f"""{_WITH_FLAGS}
SELECT department, count(*) AS raw_rows,
       count(*) FILTER (WHERE reason = 'repeat') AS duplicate_rows, {FAILURE_COUNTS},
       count(*) - count(reason) AS clean_rows, clean_rows / raw_rows AS clean_share
FROM (SELECT department, if(is_duplicate, 'repeat', reason) AS reason FROM flagged)
GROUP BY department
"""

_NULLED_VALUES = each(
    """
    SELECT row_seq, '@' AS column_name, 'nulled' AS loss_kind, r.@ AS raw_value
    FROM clean c JOIN records r USING (row_seq) WHERE c.@ IS NULL AND r.@ IS NOT NULL""",
    ("employee_id", "manager_id", "hire_date", "birth_date", "salary"),
    " UNION ALL ",
)

CONVERSION_LOSSES = f"""{WITH_EXPORT} {_NULLED_VALUES}
UNION ALL
SELECT row_seq, 'salary', 'altered', r.salary FROM clean c JOIN records r USING (row_seq)
WHERE c.salary IS NOT NULL AND regexp_matches(r.salary, '[^0-9.,$ ]')
"""

_MISSING_FIELD_TEMPLATE = "SELECT row_seq, '@' AS column_name, 'missing' AS defect FROM screened WHERE @ IS NULL"

REJECT_CAUSES = rf"""{WITH_EXPORT},
    found AS (
        {each(_MISSING_FIELD_TEMPLATE, REQUIRED_COLUMNS, " UNION ALL ")}
        UNION ALL
        SELECT row_seq, 'hire_date', 'in the future' FROM screened WHERE _hire_future
        UNION ALL
        SELECT row_seq, 'email',
               CASE WHEN regexp_full_match(email, ' *[\w.%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}} *')
                    THEN 'padded'
                    WHEN email NOT LIKE '%@%' THEN 'no @'
                    WHEN email LIKE '%@%@%' THEN 'several @'
                    WHEN email NOT LIKE '%@%.%' THEN 'no dot in the domain'
                    ELSE 'other characters or form' END
        FROM screened WHERE NOT _email_valid)
SELECT column_name, defect, count(*) AS rejected_rows,
       count(*) FILTER (WHERE in_row = 1) AS recoverable_rows
FROM (SELECT *, count(*) OVER (PARTITION BY row_seq) AS in_row FROM found) GROUP BY 1, 2
"""

DISPLACED_VALID_ROWS = f"""{WITH_EXPORT}
SELECT employee_id, kept.row_seq AS kept_seq, kept.reason AS rejection_reason,
       min(other.row_seq) AS valid_seq, count(*) AS valid_rows
FROM screened kept JOIN judged other USING (employee_id)
WHERE kept.reason IS NOT NULL AND other.reason IS NULL GROUP BY 1, 2, 3
"""

ORPHAN_MANAGERS = f"""{WITH_EXPORT}
SELECT manager_id, count(*) AS direct_reports,
       if(manager_id IN (SELECT {as_id("employee_id")} FROM roster_raw), 'rejected', 'unknown')
           AS cause
FROM clean c
WHERE manager_id IS NOT NULL AND NOT EXISTS (FROM clean m WHERE m.employee_id = c.manager_id)
GROUP BY manager_id
"""

COLUMN_PROFILE = each(
    """
    SELECT '@' AS column_name, count(*) - count(@) AS null_rows,
        count(*) FILTER (WHERE trim(@, ' ') = '') AS blank_rows,
        count(*) FILTER (WHERE trim(@, ' ') NOT IN ('', @)) AS padded_rows,
        count(DISTINCT @) AS distinct_values, max(length(@))::INTEGER AS longest,
        (SELECT @ FROM roster_raw GROUP BY @ ORDER BY count(@) DESC, @ LIMIT 1) AS top_value,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(@) AS n FROM roster_raw GROUP BY @))
            AS top_rows
    FROM roster_raw""",
    RAW_COLUMNS,
    " UNION ALL ",
)

VALUE_PATTERNS = f"""
SELECT column_name,
       regexp_replace(regexp_replace(regexp_replace(
           v, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g') AS shape,
       count(*) AS row_count, min(v) AS sample_value
FROM ({_unpivot("roster_raw", FORMATTED_COLUMNS)}) GROUP BY 1, 2
"""

EXPORT_DRIFT = f"""{WITH_EXPORT},
    banded AS (SELECT *, {band("salary")} AS salary_band FROM roster_stored),
    counted AS (
        SELECT column_name, v, sum(1 - is_new) AS old_rows, sum(is_new) AS new_rows
        FROM (SELECT *, 0 AS is_new FROM ({_unpivot("banded", CATEGORY_COLUMNS)})
              UNION ALL SELECT *, 1 FROM ({_unpivot("clean", CATEGORY_COLUMNS)}))
        GROUP BY 1, 2),
    shares AS (
        SELECT column_name, old_rows,
               (old_rows + 1) / sum(old_rows + 1) OVER (PARTITION BY column_name) AS p,
               (new_rows + 1) / sum(new_rows + 1) OVER (PARTITION BY column_name) AS q
        FROM counted)
SELECT column_name, count(p) AS value_count, count(*) FILTER (WHERE old_rows = 0) AS new_values,
       coalesce(sum((q - p) * ln(q / p)), 0) AS stability_index
FROM (SELECT unnest({list(CATEGORY_COLUMNS)}) AS column_name) LEFT JOIN shares USING (column_name)
GROUP BY column_name
"""
