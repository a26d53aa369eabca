"""DuckDB reference queries for the results of the ``feed`` jobs after all messages have arrived."""

from musterbook.plans.changes_sql import APPLY_CHANGES
from musterbook.plans.common_sql import DEPARTMENT_AGGREGATES, WITH_FEED

STREAM_DEDUP_CHANGES = """
SELECT DISTINCT change_id, employee_id, change_kind, changed_at,
       logged_at > changed_at + INTERVAL 1 HOUR AS is_late
FROM roster_changes
"""

STREAM_APPLY_CHANGES = APPLY_CHANGES

STREAM_DEPT_SUMMARY = f"""{WITH_FEED}
SELECT {DEPARTMENT_AGGREGATES} FROM latest WHERE change_kind != 'delete' GROUP BY department
"""

STREAM_PAY_ALERTS = f"""{WITH_FEED}
SELECT change_id, employee_id, changed_at, s.salary AS stored_salary, m.salary AS new_salary
FROM messages m JOIN roster_stored s USING (employee_id)
WHERE change_kind != 'delete' AND s.salary > 0 AND 5 * abs(m.salary - s.salary) > s.salary
"""

STREAM_EDIT_SESSIONS = f"""{WITH_FEED},
    marked AS (
        SELECT *, (changed_at <= lag(changed_at) OVER w + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
        FROM messages WINDOW w AS (PARTITION BY employee_id ORDER BY changed_at, change_id)),
    numbered AS (
        SELECT *, sum(opens::INTEGER) OVER w AS session_no
        FROM marked WINDOW w AS (PARTITION BY employee_id ORDER BY changed_at, change_id))
SELECT employee_id, min(changed_at) AS started_at, max(changed_at) AS ended_at,
       count(*) AS change_count, count(*) FILTER (WHERE change_kind = 'delete') AS delete_count
FROM numbered GROUP BY employee_id, session_no
"""
