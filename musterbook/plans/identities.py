"""Entity resolution jobs: duplicate rows for one ID, and multiple IDs for one person."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import normalize_join_key
from musterbook.operators import dedup
from musterbook.operators.cleaning import clean_export
from musterbook.operators.components import cluster_by_keys
from musterbook.operators.merge import reconcile_by_email
from musterbook.operators.similarity import find_similar_pairs
from musterbook.operators.validation import empty_strings_to_null
from musterbook.run import DEFAULT_AS_OF
from musterbook.schemas import DETAIL_COLUMNS
from musterbook.sources.tables import read_brief, read_export

# Rows that match on any one of these composite keys are treated as the same person.
IDENTITY_KEYS = (
    ("employee_id", "last_name"),
    ("email", "birth_date"),
    ("first_name", "last_name", "birth_date"),
)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated ID with the columns, if any, in which its rows differ."""
    records = empty_strings_to_null(read_export(spark, data_dir))
    return dedup.find_duplicate_conflicts(
        records, "employee_id", DETAIL_COLUMNS, "row_seq"
    )


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per ID from the last non-blank value of each column."""
    raw_df = read_export(spark, data_dir)
    return dedup.build_golden_records(raw_df, "employee_id", DETAIL_COLUMNS, "row_seq")


def similar_people(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fuzzy-match clean rows by name (edit distance <= 2), blocking on birth date and ZIP code."""
    clean_df = clean_export(read_export(spark, data_dir), as_of)
    normalized_df = clean_df.withColumn("name", F.lower("full_name"))
    pairs = find_similar_pairs(
        normalized_df, "row_seq", "name", ["birth_date", "zip_code"]
    )
    return pairs.toDF("left_seq", "right_seq", "name_distance")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw rows by person, allowing for reused, mistyped and reissued IDs."""
    normalized_keys = {
        name: normalize_join_key(F.col(name)) for key in IDENTITY_KEYS for name in key
    }
    normalized_df = read_export(spark, data_dir).withColumns(normalized_keys)
    return cluster_by_keys(normalized_df, "row_seq", IDENTITY_KEYS)


def reconcile_layouts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the main roster and the nine-column export by email, as their IDs are unrelated."""
    main_df = clean_export(read_export(spark, data_dir), as_of)
    return reconcile_by_email(main_df, read_brief(spark, data_dir))
