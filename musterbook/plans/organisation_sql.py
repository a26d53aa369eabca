"""DuckDB reference queries for the ``organisation`` jobs."""

MANAGER_SPAN = """
SELECT r.manager_id, m.first_name || ' ' || m.last_name AS manager_name,
       count(*) AS direct_reports, count(*) FILTER (WHERE r.status = 'Active') AS active_reports,
       sum(r.salary)::DECIMAL(20, 2) AS team_payroll,
       count(*) FILTER (WHERE r.salary > m.salary) AS better_paid
FROM roster_stored r LEFT JOIN roster_stored m ON r.manager_id = m.employee_id
WHERE r.manager_id IS NOT NULL GROUP BY 1, 2
"""

_WITH_TREE = """
WITH RECURSIVE tree AS (
    SELECT employee_id, employee_id AS top_id, 0 AS org_level FROM roster_stored
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM roster_stored)
    UNION ALL
    SELECT s.employee_id, top_id, org_level + 1
    FROM tree JOIN roster_stored s ON s.manager_id = tree.employee_id)"""

ORG_DEPTH = f"""{_WITH_TREE}
SELECT employee_id, top_id, org_level FROM roster_stored LEFT JOIN tree USING (employee_id)
"""

ORG_ROLLUP = f"""{_WITH_TREE},
    below AS (
        SELECT employee_id AS head, employee_id, 0 AS steps FROM tree
        UNION ALL
        SELECT head, s.employee_id, steps + 1
        FROM below JOIN roster_stored s ON s.manager_id = below.employee_id)
SELECT head AS employee_id, count(*) - 1 AS total_reports, max(steps) AS levels_below,
       sum(coalesce(salary, 0))::DECIMAL(20, 2) AS org_payroll
FROM below JOIN roster_stored USING (employee_id) GROUP BY head
"""

MANAGER_CYCLES = """
WITH RECURSIVE above AS (
    SELECT employee_id, manager_id AS reached FROM roster_stored
    UNION
    SELECT above.employee_id, s.manager_id
    FROM above JOIN roster_stored s ON s.employee_id = above.reached)
SELECT employee_id, min(reached) AS ring_id, count(*) AS ring_size
FROM above GROUP BY employee_id HAVING bool_or(reached = employee_id)
"""

NEAREST_ACTIVE_MANAGER = """
WITH RECURSIVE stands_for AS (
    SELECT employee_id AS manager_id, employee_id AS acting, 1 AS steps_up
    FROM roster_stored WHERE status = 'Active'
    UNION ALL
    SELECT s.employee_id, acting, steps_up + 1
    FROM stands_for JOIN roster_stored s USING (manager_id)
    WHERE s.status IS DISTINCT FROM 'Active')
SELECT employee_id, acting AS acting_manager_id, steps_up
FROM roster_stored s
LEFT JOIN stands_for f ON s.manager_id = f.manager_id AND acting != employee_id
WHERE status = 'Active'
"""
