"""DuckDB reference queries for the expected results of the ``changes`` jobs."""

from musterbook.plans.common_sql import (
    RUN_AT,
    WITH_EXPORT,
    WITH_FEED,
    as_money,
    each,
    normalize_text,
    proper,
)
from musterbook.schemas import DETAIL_COLUMNS, JOB_COLUMNS

_WITH_INCOMING = f"""{WITH_EXPORT},
    incoming AS (
        SELECT * FROM clean WHERE employee_id IS NOT NULL AND hire_date IS NOT NULL
        QUALIFY row_seq = min(row_seq) OVER (PARTITION BY employee_id))"""

UPSERT_ROSTER = f"""{_WITH_INCOMING},
    outcomes AS (
        SELECT employee_id,
            CASE WHEN s.email IS NULL THEN 'inserted'
                 WHEN i.email IS NULL THEN 'absent'
                 WHEN {each("s.@ IS DISTINCT FROM i.@", DETAIL_COLUMNS, " OR ")} THEN 'updated'
                 ELSE 'unchanged' END AS outcome
        FROM roster_stored s FULL JOIN incoming i USING (employee_id))
SELECT employee_id, {each("if(outcome = 'absent', s.@, i.@) AS @", DETAIL_COLUMNS)},
       if(outcome = 'inserted', {RUN_AT}, created_at) AS created_at,
       if(outcome IN ('inserted', 'updated'), {RUN_AT}, updated_at) AS updated_at, outcome
FROM outcomes
LEFT JOIN roster_stored s USING (employee_id) LEFT JOIN incoming i USING (employee_id)
"""

SNAPSHOT_DIFF = _WITH_INCOMING + each(
    """
    SELECT s.employee_id, '@' AS column_name, s.@::VARCHAR AS old_value, i.@::VARCHAR AS new_value
    FROM roster_stored s JOIN incoming i USING (employee_id) WHERE s.@ IS DISTINCT FROM i.@""",
    DETAIL_COLUMNS,
    " UNION ALL ",
)

_JOB_LIST = ", ".join(JOB_COLUMNS)
_FEED_WINDOW = "(PARTITION BY employee_id ORDER BY changed_at, change_id)"

APPLY_CHANGES = f"""{WITH_FEED},
    applied AS (
        SELECT * FROM latest l WHERE NOT EXISTS (
            FROM roster_stored s
            WHERE s.employee_id = l.employee_id AND s.updated_at >= l.changed_at))
SELECT employee_id, {_JOB_LIST}, updated_at FROM roster_stored ANTI JOIN applied USING (employee_id)
UNION ALL
SELECT employee_id, {_JOB_LIST}, changed_at FROM applied WHERE change_kind != 'delete'
"""

CHANGE_HISTORY = f"""{WITH_FEED},
    turns AS (
        SELECT * FROM messages WINDOW w AS {_FEED_WINDOW}
        QUALIFY change_kind = 'delete' OR coalesce(lag(change_kind) OVER w, 'delete') = 'delete'
             OR {each("@ IS DISTINCT FROM lag(@) OVER w", JOB_COLUMNS, " OR ")})
SELECT change_id, employee_id, {_JOB_LIST}, changed_at AS valid_from,
       lead(changed_at) OVER {_FEED_WINDOW} AS valid_to
FROM turns QUALIFY change_kind != 'delete'
"""

PAY_CHANGES = f"""{WITH_FEED}
SELECT change_id, employee_id, changed_at, lag(salary) OVER {_FEED_WINDOW} AS old_salary,
       salary AS new_salary, new_salary::DOUBLE / nullif(old_salary::DOUBLE, 0) AS pay_ratio
FROM messages WHERE change_kind != 'delete' AND salary IS NOT NULL
QUALIFY old_salary != new_salary
"""

DEPARTMENT_TRANSFERS = f"""{WITH_FEED},
    moves AS (
        SELECT date_trunc('month', changed_at)::DATE AS month_start,
               lag(department) OVER w AS from_department, department AS to_department,
               salary > lag(salary) OVER w AS is_raise
        FROM messages WINDOW w AS {_FEED_WINDOW}
        QUALIFY change_kind != 'delete' AND lag(change_kind) OVER w != 'delete')
SELECT month_start, from_department, to_department, count(*) AS transfers,
       count(*) FILTER (WHERE is_raise) AS with_raise
FROM moves WHERE {normalize_text("from_department")} != {normalize_text("to_department")} GROUP BY 1, 2, 3
"""

MONTH_END_HEADCOUNT = f"""{WITH_FEED},
    months AS (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start FROM messages),
    states AS (
        SELECT * FROM months JOIN messages ON changed_at < month_start + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (
            PARTITION BY month_start, employee_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT month_start, department, count(*) AS headcount, sum(salary)::DECIMAL(20, 2) AS payroll
FROM states WHERE change_kind != 'delete' AND lower(status) = 'active' GROUP BY 1, 2
"""

_FEED_VALUE_EXPRS = {
    name: f"nullif(m.{name}, '')" for name in ("job_title", "department")
}
_DIFF_EXPRS = ", ".join(
    f"if(c.{name} IS DISTINCT FROM {_FEED_VALUE_EXPRS.get(name, f'm.{name}')}, '{name}', NULL)"
    for name in JOB_COLUMNS
)

EXPORT_FEED_AUDIT = f"""{WITH_EXPORT},
    messages AS (
        SELECT DISTINCT * REPLACE (
            {as_money("salary")} AS salary, if(status = '', NULL, {proper("status")}) AS status)
        FROM roster_changes),
    placed AS (
        SELECT row_seq, count(*) FILTER (changed_at > exported_at) AS later_changes,
               last(change_id ORDER BY changed_at, change_id)
                   FILTER (changed_at <= exported_at) AS change_id
        FROM clean c JOIN (SELECT row_seq, exported_at FROM roster_raw) USING (row_seq)
        JOIN messages m ON m.employee_id = c.employee_id
        WHERE exported_at IS NOT NULL GROUP BY row_seq),
    compared AS (
        SELECT placed.*, c.employee_id, change_kind, concat_ws(',', {_DIFF_EXPRS}) AS differing
        FROM placed JOIN clean c USING (row_seq) LEFT JOIN messages m USING (change_id))
SELECT row_seq, employee_id::BIGINT AS employee_id, change_id,
       CASE WHEN change_id IS NULL THEN 'no_change_yet' WHEN change_kind = 'delete' THEN 'deleted'
            WHEN differing = '' THEN 'agrees' ELSE 'differs' END AS verdict,
       if(verdict = 'differs', differing, '') AS differing_columns, later_changes
FROM compared
"""
