"""Department and salary band summary views over the clean table.

They are written in SQL so that one definition serves as a DataFrame, a temporary view and a
catalog view. Neither filters on status, so headcounts include former employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from musterbook.functions.numbers import exact_mean_sql
from musterbook.schemas import CLEAN_TABLE

SUMMARY_VIEWS = {
    "dept_summary": f"""
        SELECT department,
               count(*) AS headcount,
               {exact_mean_sql("salary")} AS avg_salary,
               min(salary) AS min_salary,
               max(salary) AS max_salary,
               {exact_mean_sql("tenure_years", precision=3, scale=1)} AS avg_tenure_years
        FROM {{clean}}
        GROUP BY department
        ORDER BY headcount DESC, department
    """,
    "salary_band_summary": f"""
        SELECT salary_band, count(*) AS headcount, {exact_mean_sql("salary")} AS avg_salary
        FROM {{clean}}
        GROUP BY salary_band
        ORDER BY avg_salary NULLS LAST, salary_band
    """,
}


def summarise_departments(clean_df: DataFrame) -> DataFrame:
    """Aggregate headcount, salary and tenure per department, sorted by descending headcount."""
    return clean_df.sparkSession.sql(SUMMARY_VIEWS["dept_summary"], clean=clean_df)


def summarise_bands(clean_df: DataFrame) -> DataFrame:
    """Aggregate headcount and average salary per band, sorted by ascending average salary."""
    return clean_df.sparkSession.sql(
        SUMMARY_VIEWS["salary_band_summary"], clean=clean_df
    )


def register_temp_views(clean_df: DataFrame) -> None:
    """Register ``clean_df`` and both summaries as session-scoped temporary views."""
    clean_df.createOrReplaceTempView(CLEAN_TABLE.name)
    for name, template in SUMMARY_VIEWS.items():
        query = template.format(clean=CLEAN_TABLE.name)
        clean_df.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
