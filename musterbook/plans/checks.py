"""Read-only checks of the cleaned export against the clean table's constraints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators import constraints
from musterbook.operators.cleaning import clean_export
from musterbook.run import DEFAULT_AS_OF
from musterbook.schemas import CLEAN_TABLE
from musterbook.sources.tables import read_export
from musterbook.workspace import materialise


def check_primary_key(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find ids that are null or duplicated after casting, e.g. if both ``1`` and ``01`` were exported."""
    clean_df = clean_export(read_export(spark, data_dir), as_of)
    return constraints.find_primary_key_violations(clean_df, CLEAN_TABLE.primary_key)


def shared_emails(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each duplicate email in the cleaned export with its row count."""
    return constraints.find_duplicate_values(
        clean_export(read_export(spark, data_dir), as_of), "email"
    )


def check_unique_email(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the clean rows that violate the unique constraint on email."""
    clean_df = clean_export(read_export(spark, data_dir), as_of)
    emails_df = materialise(clean_df.select("row_seq", "employee_id", "email"))
    return constraints.find_unique_violations(emails_df, "email", "row_seq")


def check_not_null(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count nulls per required column. Unparseable hire dates pass validation and are counted here."""
    clean_df = clean_export(read_export(spark, data_dir), as_of)
    return constraints.count_nulls(clean_df, CLEAN_TABLE.required_columns)


def check_max_length(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the violation count and maximum observed length for each length-limited column."""
    clean_df = clean_export(read_export(spark, data_dir), as_of)
    return constraints.count_length_violations(clean_df, CLEAN_TABLE.length_limits)
