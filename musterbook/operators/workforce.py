"""Reports over a typed roster. Grouping keys are not normalised, and nulls form their own group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.bands import STANDARD_BANDS, BandScale
from musterbook.functions.dates import truncate_to_month, whole_years_since
from musterbook.functions.numbers import exact_quotient_sql, sum_amounts
from musterbook.functions.text import join_names
from musterbook.operators.cleaning import with_salary_band
from musterbook.operators.quantiles import nearest_rank_percentiles
from musterbook.operators.skew import look_up, skew_join
from musterbook.schemas import ACTIVE
from musterbook.workspace import materialise


def is_active() -> Column:
    return F.col("status").eqNullSafe(ACTIVE)


def headcount() -> Column:
    return F.count("*").alias("headcount")


def build_payroll_cube(roster_df: DataFrame) -> DataFrame:
    """Build a cube of headcount, payroll and average salary over department, band and status.

    Rows are pre-aggregated at the finest grain, so only those groups expand into the eight grouping sets.
    """
    dimensions = ("department", "salary_band", "status")
    preaggregated_df = (
        with_salary_band(roster_df)
        .groupBy(*dimensions)
        .agg(headcount(), F.sum("salary").alias("pay"), F.count("salary").alias("paid"))
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("summed_over"),
        F.sum("headcount").alias("headcount"),
        sum_amounts("pay").alias("payroll"),
        F.expr(exact_quotient_sql("sum(pay)", "sum(paid)")).alias("avg_salary"),
    )
    return cube_df.select(
        "summed_over", *dimensions, "headcount", "payroll", "avg_salary"
    )


def get_top_earners(roster_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-paid active employees per department, breaking ties by lowest id.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``top_n``
    rows per department.
    """
    salary_window = Window.partitionBy("department").orderBy(
        F.desc("salary"), "employee_id"
    )
    return (
        roster_df.filter((F.col("status") == ACTIVE) & F.isnotnull("salary"))
        .withColumn("pay_rank", F.row_number().over(salary_window))
        .filter(F.col("pay_rank") <= top_n)
        .select("department", "pay_rank", "employee_id", "job_title", "salary")
    )


def find_salary_outliers(roster_df: DataFrame) -> DataFrame:
    """Find salaries more than 1.5 interquartile ranges below Q1 or above Q3 for their job title."""
    # Hash the job title to get a fixed-size join key. Null titles share an empty key.
    salaries_df = roster_df.filter("salary IS NOT NULL").selectExpr(
        "employee_id",
        "job_title",
        "unhex(coalesce(sha2(job_title, 256), '')) AS peers",
        "salary",
    )
    percentiles = {"q1": 25, "q3": 75}
    quartiles_df = materialise(
        nearest_rank_percentiles(salaries_df, ["peers"], "salary", percentiles)
    )
    outlier_side = F.when(F.expr("salary < q1 - 1.5 * (q3 - q1)"), "low")
    outlier_side = outlier_side.when(F.expr("salary > q3 + 1.5 * (q3 - q1)"), "high")
    return (
        look_up(
            salaries_df,
            quartiles_df,
            "peers",
            right_rows=quartiles_df.count(),
            spread_by="employee_id",
        )
        .select(
            "employee_id", "job_title", "salary", "q1", "q3", outlier_side.alias("side")
        )
        .filter("side IS NOT NULL")
    )


def summarise_band_transitions(
    roster_df: DataFrame,
    proposed_bands: BandScale,
    current_bands: BandScale = STANDARD_BANDS,
) -> DataFrame:
    """Aggregate headcount and payroll by department, current band and proposed band."""
    salary = F.col("salary")
    return roster_df.groupBy(
        "department",
        current_bands.label(salary).alias("current_band"),
        proposed_bands.label(salary).alias("proposed_band"),
    ).agg(headcount(), sum_amounts(salary).alias("payroll"))


def summarise_age_and_tenure(roster_df: DataFrame, as_of: date) -> DataFrame:
    """Compute active headcount and share within each department by 10-year age and 5-year tenure bucket."""
    cohorts_df = (
        roster_df.filter(F.col("status") == ACTIVE)
        .groupBy(
            "department",
            whole_years_since(F.col("birth_date"), as_of, step=10).alias("age_from"),
            whole_years_since(F.col("hire_date"), as_of, step=5).alias("service_from"),
        )
        .agg(headcount())
    )
    department_size = F.sum("headcount").over(Window.partitionBy("department"))
    return cohorts_df.withColumn("dept_share", F.col("headcount") / department_size)


def count_monthly_hires(roster_df: DataFrame) -> DataFrame:
    """Count hires per department and month, with the retention rate and a running total."""
    monthly_df = roster_df.groupBy(
        "department", truncate_to_month(F.col("hire_date")).alias("hire_month")
    ).agg(F.count("*").alias("hires"), F.count_if(is_active()).alias("still_active"))
    cumulative_window = Window.partitionBy("department").orderBy("hire_month")
    return monthly_df.withColumns(
        {
            "retention": F.expr("still_active / hires"),
            "hires_to_date": F.sum("hires").over(cumulative_window),
        }
    )


def summarise_direct_reports(roster_df: DataFrame) -> DataFrame:
    """Aggregate team size, payroll and the number of higher-paid direct reports per manager.

    Managers who are missing from the roster are included.
    """
    reports_df = roster_df.filter("manager_id IS NOT NULL").select(
        "employee_id", "manager_id", "salary", is_active().alias("is_active")
    )
    managers_df = roster_df.select(
        F.col("employee_id").alias("manager_id"),
        join_names(F.col("first_name"), F.col("last_name")).alias("manager_name"),
        F.col("salary").alias("manager_salary"),
    )
    return (
        skew_join(
            reports_df, managers_df, "manager_id", spread_by="employee_id", how="left"
        )
        .groupBy("manager_id", "manager_name")
        .agg(
            F.count("*").alias("direct_reports"),
            F.count_if("is_active").alias("active_reports"),
            sum_amounts("salary").alias("team_payroll"),
            F.expr("count_if(salary > manager_salary) AS better_paid"),
        )
    )
