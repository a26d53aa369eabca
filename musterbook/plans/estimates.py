"""Low-cost approximate profiling for tables too large to profile exactly before every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.draws import DEFAULT_SEED
from musterbook.functions.numbers import to_money
from musterbook.functions.text import empty_to_null, normalize_join_key
from musterbook.operators import sketches
from musterbook.operators.sampling import stratified_sample
from musterbook.schemas import RAW_COLUMNS
from musterbook.sources.tables import read_changes, read_export, read_stored

# Columns in which no single value should be common.
KEY_LIKE_COLUMNS = ("employee_id", "email", "manager_id", "birth_date")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value count and approximate distinct count for each raw column."""
    return sketches.estimate_distinct_counts(read_export(spark, data_dir), RAW_COLUMNS)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles per department from the raw export, to check band boundaries."""
    salaries_df = read_export(spark, data_dir).select(
        empty_to_null(F.col("department")).alias("department"),
        to_money(F.col("salary")).alias("salary"),
    )
    quantiles_df = sketches.estimate_money_quantiles(
        salaries_df, "department", "salary", (10, 50, 90, 99)
    )
    return quantiles_df.withColumnsRenamed(
        {"value_count": "paid_rows", "estimate": "salary_estimate"}
    )


def approx_changed_employees(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Estimate the distinct count of changed employees per day and over a trailing window."""
    changes_df = read_changes(spark, data_dir).withColumn(
        "change_day", F.col("changed_at").cast("date")
    )
    return sketches.estimate_rolling_distinct(
        changes_df, "change_day", "employee_id", window_days
    )


def frequent_keys(
    spark: SparkSession, data_dir: str, min_frequency: float = 0.0015
) -> DataFrame:
    """Find unusually frequent values, such as placeholder ids, shared mailboxes and default managers.

    The default threshold reports every value in over 0.2% of rows, and none in under 0.1%.
    """
    return sketches.find_frequent_values(
        read_export(spark, data_dir), KEY_LIKE_COLUMNS, min_frequency
    )


def known_email_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming emails that may already be stored, using a Bloom filter.

    Only the flagged emails need an exact check.
    """
    email_key = normalize_join_key(F.col("email"))
    bloom_filter = sketches.BloomFilterTable.of(read_stored(spark, data_dir), email_key)
    return bloom_filter.screen(read_export(spark, data_dir), email_key, "row_seq")


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible stratified sample of employees covering every department and status."""
    strata = ["department", "status"]
    roster_df = read_stored(spark, data_dir).select("employee_id", *strata)
    return stratified_sample(roster_df, strata, "employee_id", one_in, seed)
