"""DuckDB SQL equivalents of the jobs in ``reports``."""

from musterbook.plans.common_sql import (
    DEPARTMENT_AGGREGATES,
    WITH_BANDED,
    band,
    mean,
    years_since,
)

STORED_HEADCOUNT = "SELECT count(*) AS headcount FROM roster_stored"

BAND_COUNTS = (
    f"{WITH_BANDED} SELECT salary_band, count(*) AS headcount FROM banded GROUP BY 1"
)

DEPT_AVG_SALARY = (
    f"SELECT department, {mean('salary')} AS avg_salary FROM roster_stored GROUP BY 1"
)

DEPTS_BY_HEADCOUNT = f"""
SELECT {DEPARTMENT_AGGREGATES}, {mean("tenure", 3, 1)} AS avg_tenure_years
FROM (SELECT *, try_cast(round({years_since("hire_date")}, 1) AS DECIMAL(3, 1)) AS tenure
      FROM roster_stored)
GROUP BY department ORDER BY headcount DESC
"""

BANDS_BY_AVG_SALARY = f"""{WITH_BANDED}
SELECT salary_band, count(*) AS headcount, {mean("salary")} AS avg_salary
FROM banded GROUP BY salary_band ORDER BY avg_salary NULLS LAST
"""

WORKFORCE_CUBE = f"""{WITH_BANDED}
SELECT grouping(department, salary_band, status)::INTEGER AS summed_over,
       department, salary_band, status, count(*) AS headcount,
       sum(salary)::DECIMAL(20, 2) AS payroll, {mean("salary")} AS avg_salary
FROM banded GROUP BY CUBE (department, salary_band, status) HAVING count(*) > 0
"""

SALARY_PERCENTILES = """
SELECT department, job_title, count(*) AS paid_staff,
       quantile_cont(salary::DOUBLE, 0.1) AS p10, quantile_cont(salary::DOUBLE, 0.25) AS p25,
       quantile_cont(salary::DOUBLE, 0.5) AS p50, quantile_cont(salary::DOUBLE, 0.75) AS p75,
       quantile_cont(salary::DOUBLE, 0.9) AS p90
FROM roster_stored WHERE salary IS NOT NULL GROUP BY department, job_title
"""

TOP_EARNERS = """
SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY salary DESC, employee_id))::INTEGER
           AS pay_rank,
       employee_id, job_title, salary
FROM roster_stored WHERE status = 'Active' AND salary IS NOT NULL QUALIFY pay_rank <= 10
"""

SALARY_OUTLIERS = """
WITH titles AS (
        SELECT job_title, list(salary ORDER BY salary) AS pay, count(*) AS n
        FROM roster_stored WHERE salary IS NOT NULL GROUP BY job_title),
    quartiles AS (
        SELECT job_title, pay[(n + 3) // 4] AS q1, pay[(3 * n + 3) // 4] AS q3 FROM titles)
SELECT employee_id, s.job_title, salary, q1, q3, if(salary < q1, 'low', 'high') AS side
FROM roster_stored s JOIN quartiles q ON s.job_title IS NOT DISTINCT FROM q.job_title
WHERE salary NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

REBANDING_MATRIX = f"""
SELECT department, {band("salary")} AS current_band,
       if(salary IS NULL, 'Unknown', {band("salary", 60000)}) AS proposed_band,
       count(*) AS headcount, sum(salary)::DECIMAL(20, 2) AS payroll
FROM roster_stored GROUP BY 1, 2, 3
"""

AGE_TENURE_PROFILE = f"""
SELECT department, (floor({years_since("birth_date")} / 10) * 10)::INTEGER AS age_from,
       (floor({years_since("hire_date")} / 5) * 5)::INTEGER AS service_from,
       count(*) AS headcount, count(*) / sum(count(*)) OVER (PARTITION BY department) AS dept_share
FROM roster_stored WHERE status = 'Active' GROUP BY 1, 2, 3
"""

HIRING_COHORTS = """
SELECT *, still_active / hires AS retention,
       (sum(hires) OVER (PARTITION BY department ORDER BY hire_month))::BIGINT AS hires_to_date
FROM (SELECT department, date_trunc('month', hire_date)::DATE AS hire_month, count(*) AS hires,
             count(*) FILTER (WHERE status = 'Active') AS still_active
      FROM roster_stored GROUP BY 1, 2)
"""
