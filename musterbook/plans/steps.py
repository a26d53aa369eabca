"""Jobs that run individual load steps on the full export and show their input and output.

Use these to debug a row's result or assess the impact of changing a step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.json_text import record_to_json
from musterbook.functions.numbers import strip_non_numeric
from musterbook.operators import cleaning, validation, views
from musterbook.run import DEFAULT_AS_OF
from musterbook.schemas import CLEAN_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS
from musterbook.sources.tables import read_export


def _screen_export(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return cleaning.screen(read_export(spark, data_dir), as_of)


def _select_validation_flag(
    validated_df: DataFrame, flag: str, *input_columns: str
) -> DataFrame:
    return validated_df.select(
        "row_seq", *input_columns, F.col(flag).alias(flag.removeprefix("_"))
    )


def _run_conversion_step(
    spark: SparkSession,
    data_dir: str,
    input_columns: list[str],
    output_columns: list[str],
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each row's ``input_columns`` as ``raw_<name>``, plus its clean ``output_columns``."""
    raw_columns = {f"raw_{name}": F.col(name) for name in input_columns}
    raw_df = validation.empty_strings_to_null(read_export(spark, data_dir)).withColumns(
        raw_columns
    )
    return cleaning.with_derived_columns(
        cleaning.convert_raw_columns(raw_df), as_of
    ).select("row_seq", *raw_columns, *output_columns)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by employee ID, keeping the first record even if it is invalid."""
    return _screen_export(spark, data_dir, DEFAULT_AS_OF).select(
        "row_seq", *RAW_COLUMNS
    )


def flag_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each deduplicated record has a well-formed email address."""
    return _select_validation_flag(
        _screen_export(spark, data_dir, DEFAULT_AS_OF), validation.EMAIL_VALID, "email"
    )


def flag_future_date(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag whether each deduplicated record has a hire date after ``as_of``."""
    return _select_validation_flag(
        _screen_export(spark, data_dir, as_of), validation.HIRE_FUTURE, "hire_date"
    )


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each deduplicated record is missing a required field."""
    validated_df = _screen_export(spark, data_dir, DEFAULT_AS_OF)
    return _select_validation_flag(
        validated_df, validation.MISSING_REQUIRED, *REQUIRED_COLUMNS
    )


def reject_reason(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the first failed validation rule, if any, for each deduplicated record."""
    return _select_validation_flag(
        _screen_export(spark, data_dir, as_of), validation.REASON
    )


def accepted_rows(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return deduplicated records that pass validation, before cleaning."""
    return validation.filter_valid(_screen_export(spark, data_dir, as_of)).select(
        "row_seq", *RAW_COLUMNS
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return rejected records in raw form for correction and resubmission."""
    return validation.rejected(_screen_export(spark, data_dir, as_of)).select(
        "row_seq", *RAW_COLUMNS
    )


def proper_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names before and after trimming and capitalising."""
    return _run_conversion_step(
        spark, data_dir, ["first_name", "last_name"], ["first_name", "last_name"]
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full name from the raw first and last names."""
    return _run_conversion_step(
        spark, data_dir, ["first_name", "last_name"], ["full_name"]
    )


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails before and after trimming and lowercasing."""
    return _run_conversion_step(spark, data_dir, ["email"], ["email"])


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain from each email address."""
    return _run_conversion_step(spark, data_dir, ["email"], ["email_domain"])


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses before and after trimming and capitalising. Typos are not corrected."""
    return _run_conversion_step(spark, data_dir, ["status"], ["status"])


def strip_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything except digits and decimal points from each salary string."""
    salaries_df = _run_conversion_step(spark, data_dir, ["salary"], [])
    return salaries_df.withColumn(
        "salary_digits", strip_non_numeric(F.col("raw_salary"))
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each salary string as a decimal amount."""
    return _run_conversion_step(spark, data_dir, ["salary"], ["salary"])


def salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the salary band from each raw salary."""
    return _run_conversion_step(spark, data_dir, ["salary"], ["salary_band"])


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hire date and birth date strings."""
    return _run_conversion_step(
        spark, data_dir, ["hire_date", "birth_date"], ["hire_date", "birth_date"]
    )


def age_years(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Calculate age in years from each birth date."""
    return _run_conversion_step(spark, data_dir, ["birth_date"], ["age"], as_of)


def tenure_years(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Calculate tenure in years from each hire date."""
    return _run_conversion_step(spark, data_dir, ["hire_date"], ["tenure_years"], as_of)


def parse_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each employee ID as an integer."""
    return _run_conversion_step(spark, data_dir, ["employee_id"], ["employee_id"])


def parse_optional_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each manager ID as an integer."""
    return _run_conversion_step(spark, data_dir, ["manager_id"], ["manager_id"])


def row_to_json(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Serialise each raw row and its validation results as JSON in the reject log format."""
    validated_df = validation.validate_records(read_export(spark, data_dir), as_of)
    json_columns = [name for name in validated_df.columns if name != "row_seq"]
    return validated_df.select(
        "row_seq", record_to_json(json_columns).alias("raw_data")
    )


def clean_table(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the rows a load would write to the clean table, with their source ``row_seq``."""
    return cleaning.clean_export(read_export(spark, data_dir), as_of)


def reject_table(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the rows a load would append to the reject log, with their source ``row_seq``."""
    return cleaning.get_rejected_records(_screen_export(spark, data_dir, as_of))


def stage_counts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the records that would reach each stage of a load."""
    validated_df = validation.validate_records(read_export(spark, data_dir), as_of)
    results_df = validated_df.select("row_seq", "employee_id", validation.REASON)
    return cleaning.count_stages(cleaning.deduplicate_with_counts(results_df))


def clean_count(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the employees a load would write to the clean table."""
    return clean_table(spark, data_dir, as_of).agg(F.count("*").alias("headcount"))


def clean_preview(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` clean rows in export order."""
    return (
        clean_table(spark, data_dir, as_of)
        .orderBy("row_seq")
        .limit(num_rows)
        .select(*CLEAN_COLUMNS)
    )


def register_views(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Register the cleaned export and its summaries as temp views, and union both summaries."""
    views.register_temp_views(clean_table(spark, data_dir, as_of))
    return spark.sql("""
        SELECT 'dept_summary' AS view_name, department AS category, headcount, avg_salary
        FROM dept_summary
        UNION ALL
        SELECT 'salary_band_summary', salary_band, headcount, avg_salary FROM salary_band_summary
    """)
