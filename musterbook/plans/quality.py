"""Read-only data quality jobs that profile an export and preview its load outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators import outcomes, profiling
from musterbook.operators.cleaning import clean_export, with_salary_band
from musterbook.run import DEFAULT_AS_OF
from musterbook.schemas import RAW_COLUMNS
from musterbook.sources.tables import read_export, read_stored

FORMATTED_COLUMNS = (
    "employee_id",
    "manager_id",
    "hire_date",
    "birth_date",
    "salary",
    "state",
    "zip_code",
)
CATEGORY_COLUMNS = ("department", "job_title", "state", "status", "salary_band")


def validation_flags(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Dry-run validation and return each rule's result for every raw row, including duplicates."""
    return outcomes.compute_validation_flags(read_export(spark, data_dir), as_of)


def quality_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each department's rows by outcome: duplicate, rejected (per rule) or loaded."""
    return outcomes.build_scorecard(read_export(spark, data_dir), as_of)


def conversion_losses(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find values in accepted rows that type conversion silently nulls or alters."""
    return outcomes.find_conversion_losses(read_export(spark, data_dir), as_of)


def salvageable_values(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Suggest source system corrections for values lost during type conversion."""
    return outcomes.suggest_corrections(read_export(spark, data_dir), as_of)


def reject_causes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count rejected rows by column and defect, and how many each fix alone would recover.

    The reject log records only the first rule that a row fails, not the offending column.
    """
    return outcomes.count_defects(read_export(spark, data_dir), as_of)


def displaced_valid_rows(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find employees lost because deduplication keeps an invalid first row over a valid one."""
    return outcomes.find_displaced_valid_rows(read_export(spark, data_dir), as_of)


def orphan_managers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find manager IDs that are referenced by clean rows but are rejected or unknown."""
    return outcomes.find_missing_managers(read_export(spark, data_dir), as_of)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, padding, cardinality, maximum length and mode."""
    return profiling.profile_columns(read_export(spark, data_dir), RAW_COLUMNS)


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw formats of IDs, dates, salaries, states and ZIP codes, with sample values."""
    return profiling.profile_value_patterns(
        read_export(spark, data_dir), FORMATTED_COLUMNS
    )


def export_drift(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure distribution drift between the export and the stored table it would replace."""
    baseline_df = with_salary_band(read_stored(spark, data_dir))
    return profiling.compute_drift(
        baseline_df, clean_export(read_export(spark, data_dir), as_of), CATEGORY_COLUMNS
    )
