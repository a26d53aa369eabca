"""Reports on the stored roster."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.bands import WIDE_JUNIOR_BANDS, BandScale
from musterbook.functions.numbers import exact_mean
from musterbook.operators import views, workforce
from musterbook.operators.cleaning import with_derived_columns, with_salary_band
from musterbook.operators.quantiles import interpolated_percentiles
from musterbook.run import DEFAULT_AS_OF
from musterbook.sources.tables import read_stored


def stored_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored employees regardless of status, as an initial post-load check."""
    return read_stored(spark, data_dir).agg(workforce.headcount())


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees in each salary band."""
    banded_df = with_salary_band(read_stored(spark, data_dir))
    return banded_df.groupBy("salary_band").agg(workforce.headcount())


def dept_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the average salary per department, rounded to the nearest cent."""
    by_department = read_stored(spark, data_dir).groupBy("department")
    return by_department.agg(exact_mean("salary").alias("avg_salary"))


def depts_by_headcount(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the pre-load department summary, sorted by descending headcount."""
    return views.summarise_departments(
        with_derived_columns(read_stored(spark, data_dir), as_of)
    )


def bands_by_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-load salary band summary, sorted by ascending average salary."""
    return views.summarise_bands(with_salary_band(read_stored(spark, data_dir)))


def workforce_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount and salary by department, band and status, with all subtotals.

    ``summed_over`` is the grouping ID bitmask (department = 4, band = 2, status = 1), which
    distinguishes subtotals from null dimension values.
    """
    return workforce.build_payroll_cube(read_stored(spark, data_dir))


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate exact salary percentiles by department and job title."""
    percentiles = {f"p{percent}": percent for percent in (10, 25, 50, 75, 90)}
    percentiles_df = interpolated_percentiles(
        read_stored(spark, data_dir), ["department", "job_title"], "salary", percentiles
    )
    return percentiles_df.withColumnRenamed("value_count", "paid_staff")


def top_earners(
    spark: SparkSession, data_dir: str, per_department: int = 10
) -> DataFrame:
    """Return the highest-paid active employees in each department."""
    return workforce.get_top_earners(read_stored(spark, data_dir), per_department)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers per job title, such as monthly amounts or factor-of-ten errors."""
    return workforce.find_salary_outliers(read_stored(spark, data_dir))


def rebanding_matrix(
    spark: SparkSession, data_dir: str, proposed_bands: BandScale = WIDE_JUNIOR_BANDS
) -> DataFrame:
    """Summarise headcount and payroll transitions from the current bands to ``proposed_bands``."""
    return workforce.summarise_band_transitions(
        read_stored(spark, data_dir), proposed_bands
    )


def age_tenure_profile(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the age and tenure distribution of active employees in each department."""
    return workforce.summarise_age_and_tenure(read_stored(spark, data_dir), as_of)


def hiring_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires, still-active employees and cumulative hires by department and hire month."""
    return workforce.count_monthly_hires(read_stored(spark, data_dir))
