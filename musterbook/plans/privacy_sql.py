"""DuckDB reference queries for the ``privacy`` jobs."""

from musterbook.plans.common_sql import WITH_BANDED, WITH_FEED, as_id, normalize_text

_IS_JSON_OBJECT = (
    "CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' END"
)

ERASE_EMPLOYEES = f"""{WITH_FEED},
    erased AS (
        SELECT employee_id AS id, changed_at, {normalize_text("email")} AS mailbox
        FROM latest LEFT JOIN roster_stored USING (employee_id) WHERE change_kind = 'delete'),
    entries AS (
        SELECT {as_id("raw_employee_id")} AS id,
               CASE WHEN {_IS_JSON_OBJECT} THEN {normalize_text("(raw_data ->> 'email')")} END AS mailbox
        FROM reject_log),
    links AS (
        FROM (SELECT employee_id, manager_id FROM roster_stored
              UNION ALL SELECT employee_id, manager_id FROM roster_changes)
        WHERE employee_id NOT IN (SELECT id FROM erased))
SELECT id AS employee_id, changed_at AS deleted_at,
       (SELECT count(*) FROM roster_stored s WHERE s.employee_id = e.id) AS stored_rows,
       (SELECT count(*) FROM roster_changes c WHERE c.employee_id = e.id) AS feed_rows,
       (SELECT count(*) FROM entries l
        WHERE l.id = e.id OR l.id IS NULL AND l.mailbox = e.mailbox) AS log_rows,
       (SELECT count(*) FROM links WHERE manager_id = e.id) AS cleared_links
FROM erased e
"""

_MASKS = (
    "left(zip_code, 3) AS zip_code, birth_year - birth_year % 10 AS birth_year",
    "NULL::VARCHAR AS zip_code",
    "NULL::VARCHAR AS state",
    "NULL::VARCHAR AS department, NULL::INTEGER AS birth_year",
)
_GROUP_SIZE = (
    "count(*) OVER (PARTITION BY department, state, zip_code, birth_year) AS size"
)
_MASK_LEVEL_CTES = ", ".join(f"""level_{level + 1} AS (SELECT *, {_GROUP_SIZE} FROM (
        SELECT * EXCLUDE (size) REPLACE (mask_level + 1 AS mask_level, {mask})
        FROM level_{level} WHERE size < 5))""" for level, mask in enumerate(_MASKS))

ANONYMOUS_EXTRACT = f"""{WITH_BANDED},
    level_0 AS (SELECT *, {_GROUP_SIZE} FROM (
        SELECT 0 AS mask_level, department, state, zip_code,
               year(birth_date)::INTEGER AS birth_year, status, salary_band FROM banded)),
    {_MASK_LEVEL_CTES}
SELECT * EXCLUDE (size) FROM ({" UNION ALL ".join(f"FROM level_{level}" for level in range(5))})
WHERE size >= 5
"""
