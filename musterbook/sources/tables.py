"""Readers for the job input tables. Each table is a Parquet file or directory in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.schemas import BRIEF_COLUMNS, RAW_COLUMNS, require_columns

EXPORT_TABLE_NAME = "roster_raw"
DROPPED_FILES_TABLE_NAME = "roster_files"
CHANGES_TABLE_NAME = "roster_changes"
STORED_TABLE_NAME = "roster_stored"
REJECT_LOG_TABLE_NAME = "reject_log"


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def select_as_strings(
    df: DataFrame, columns: tuple[str, ...], *passthrough: str
) -> DataFrame:
    """Select ``passthrough`` unchanged, then ``columns`` as strings. Raise if any is missing."""
    require_columns(df, (*passthrough, *columns))
    return df.selectExpr(
        *passthrough, *(f"CAST({name} AS STRING) AS {name}" for name in columns)
    )


def read_export(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the main export: unique position ``row_seq``, ``extra_columns`` and 15 raw columns."""
    return select_as_strings(
        read_table(spark, data_dir, EXPORT_TABLE_NAME),
        RAW_COLUMNS,
        "row_seq",
        *extra_columns,
    )


def read_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the second source's export as nine string columns."""
    return select_as_strings(read_table(spark, data_dir, "roster_brief"), BRIEF_COLUMNS)


def read_dropped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read branch site CSV files, one per row, with a unique ``file_id`` and the ``csv_text``."""
    return read_table(spark, data_dir, DROPPED_FILES_TABLE_NAME)


def read_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed roster from previous loads, one row per ``employee_id``."""
    return read_table(spark, data_dir, STORED_TABLE_NAME)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed for job fields. Rows with the same ``change_id`` are exact duplicates."""
    return read_table(spark, data_dir, CHANGES_TABLE_NAME)


def read_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records rejected by previous loads, including duplicates."""
    return read_table(spark, data_dir, REJECT_LOG_TABLE_NAME)


def read_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels for whether two rows of the main export are the same person."""
    return read_table(spark, data_dir, "pair_labels")
