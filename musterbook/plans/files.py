"""Jobs that read, audit and write files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.csv_text import split_fields
from musterbook.functions.dates import date_literal
from musterbook.operators.cleaning import (
    clean_export,
    build_origin_columns,
    with_salary_band,
)
from musterbook.operators.skew import skew_join
from musterbook.run import DEFAULT_AS_OF, DEFAULT_RUN_AT, Run, new_run_id
from musterbook.schemas import CLEAN_COLUMNS, STAGING_TABLE
from musterbook.sources import drops, tables
from musterbook.sources.csv_files import read_written_csv, write_csv
from musterbook.sources.layout import run_lookups, write_for_lookups
from musterbook.sources.warehouse import Warehouse
from musterbook.workspace import Folder, materialise, make_unique_path


def read_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming files into the raw columns, quarantining unreadable files in ``out_dir``."""
    quarantine_dir = Folder(
        spark, out_dir or make_unique_path(spark, "unreadable-files")
    ).child(new_run_id())
    return drops.admit(tables.read_dropped_files(spark, data_dir), quarantine_dir)


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each incoming file for missing or extra columns, ragged records and duplicate content.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    ragged_records = F.filter(
        "records", lambda record: F.size(split_fields(record)) != F.size("header")
    )
    audit_df = materialise(
        drops.with_header(tables.read_dropped_files(spark, data_dir))
        .withColumn("records", drops.data_records())
        .select(
            "file_id",
            drops.missing_columns().alias("missing_columns"),
            drops.extra_columns().alias("extra_columns"),
            F.size("records").cast("bigint").alias("record_count"),
            F.size(ragged_records).cast("bigint").alias("ragged_records"),
            F.sha2("csv_text", 256).alias("digest"),
        )
    )
    duplicates_df = (
        audit_df.groupBy("digest")
        .agg(F.min("file_id").alias("copy_of"), F.count("*").alias("files"))
        .filter("files > 1")
    )
    return (
        skew_join(audit_df, duplicates_df, "digest", spread_by="file_id", how="left")
        .withColumn("copy_of", F.nullif("copy_of", "file_id"))
        .drop("digest", "files")
    )


def insert_with_defaults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Insert all raw file records into the staging table, and return its contents.

    A file may omit a column that has a default. Defaults do not apply to empty fields, which
    stay null, like an explicit NULL in a SQL insert.
    """
    layout = drops.Layout(defaults=STAGING_TABLE.defaults)
    files_df = drops.with_header(tables.read_dropped_files(spark, data_dir), layout)
    records_df = drops.file_records(files_df, layout).withColumns(
        build_origin_columns(drops.FILE_ORIGIN)
    )
    warehouse = Warehouse(spark, out_dir)
    warehouse.insert(STAGING_TABLE, records_df, Run.at(run_at))
    output_columns = ("employee_id", "status", "created_at", "updated_at")
    return warehouse.read(STAGING_TABLE).select(
        *drops.origin_from_stored(records_df), *output_columns
    )


def _round_trip_csv(df: DataFrame, out_dir: str | None) -> DataFrame:
    path = out_dir or make_unique_path(df.sparkSession, "csv")
    write_csv(df, path)
    return read_written_csv(df.sparkSession, path, df.schema)


def export_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw export as CSV files and read them back."""
    return _round_trip_csv(tables.read_export(spark, data_dir), out_dir)


def export_clean_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the clean rows as CSV files and read them back with the same schema."""
    clean_df = clean_export(tables.read_export(spark, data_dir), as_of)
    return _round_trip_csv(clean_df.select(*CLEAN_COLUMNS), out_dir)


def _example_lookup_filters() -> dict[str, Column]:
    return {
        "department": F.col("department") == "Treasury",
        "status": F.col("status") == "Inactive",
        "salary_band": F.col("salary_band") == "Junior",
        "hire_date": F.col("hire_date").between(
            date_literal(date(2024, 1, 1)), date_literal(date(2024, 3, 31))
        ),
    }


def lookup_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookups: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write the roster in a lookup-optimised layout and run ``lookups`` (default: one of each type)."""
    roster_df = with_salary_band(tables.read_stored(spark, data_dir))
    lookup_table = write_for_lookups(
        roster_df, out_dir or make_unique_path(spark, "lookup-layout")
    )
    return run_lookups(lookup_table, lookups or _example_lookup_filters()).select(
        "lookup_name", "employee_id", "department", "status", "salary_band", "hire_date"
    )
