"""Incremental updates to the stored roster, from an export or the change feed."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from musterbook.loader import LoadPipeline
from musterbook.operators import cleaning, feed, merge
from musterbook.operators.validation import parseable_key_rules
from musterbook.plans.migration import bootstrap_roster
from musterbook.run import DEFAULT_AS_OF, DEFAULT_RUN_AT, Run
from musterbook.schemas import CLEAN_TABLE, REJECT_TABLE
from musterbook.sources.tables import read_changes, read_export, read_stored
from musterbook.sources.versioned import SnapshotTable, write_attempt
from musterbook.sources.warehouse import Warehouse
from musterbook.workspace import make_unique_path


def upsert_roster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Upsert the export into the warehouse's clean table, and return it with each row's outcome.

    A new warehouse is bootstrapped from the stored roster. Readers and views see the merged
    table only once it is fully written, so a failure leaves the previous version in place. Records
    that are invalid, or have an unparseable id or hire date, are written to the reject log.
    """
    warehouse = Warehouse(spark, out_dir)
    run = Run.at(run_at)
    pipeline = LoadPipeline(
        read_export(spark, data_dir), warehouse, run, more_rules=parseable_key_rules()
    )
    bootstrap_roster(warehouse, data_dir, run_at)
    incoming_df = merge.prepare_incoming_rows(pipeline.staged_rows(CLEAN_TABLE))
    merged_df = merge.upsert(warehouse.read(CLEAN_TABLE), incoming_df, run_at)
    staging_dir = warehouse.staging_folder(run).child("merged")
    staged_path = write_attempt(
        cleaning.with_derived_columns(merged_df, run.as_of), staging_dir
    )
    warehouse.publish(CLEAN_TABLE, staged_path, run)
    pipeline.execute(only=[REJECT_TABLE])
    return spark.read.schema(merged_df.schema).parquet(staged_path)


def snapshot_diff(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the field-level changes the export would make to existing employees."""
    incoming_df = merge.prepare_incoming_rows(
        cleaning.clean_export(read_export(spark, data_dir), as_of)
    )
    return merge.diff_fields(read_stored(spark, data_dir), incoming_df)


def apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a copy of the stored job fields, skipping stale and duplicate events.

    The result is published as a new snapshot, so a failure leaves the previous one in place.
    """
    jobs_table = SnapshotTable(spark, out_dir or make_unique_path(spark, "jobs"))
    jobs_table.write(0, read_stored(spark, data_dir).select(*feed.JOB_TABLE_COLUMNS))
    return jobs_table.publish(
        feed.apply_feed(jobs_table.read(), read_changes(spark, data_dir))
    )


def change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each employee's job history with validity intervals (SCD Type 2)."""
    history_df = feed.build_job_history(read_changes(spark, data_dir))
    return SnapshotTable(spark, out_dir or make_unique_path(spark, "history")).publish(
        history_df
    )


def pay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary changes in the feed, ignoring format-only changes (``75000`` to ``$75,000``)."""
    return feed.find_salary_changes(read_changes(spark, data_dir))


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transfers between departments, to help explain headcount changes."""
    return feed.count_monthly_transfers(read_changes(spark, data_dir))


def month_end_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end active headcount and payroll per department from the change feed."""
    return feed.compute_month_end_headcount(read_changes(spark, data_dir))


def export_feed_audit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile each clean row against the change feed as of the row's export time.

    ``later_changes`` counts the changes made since then, which loading the row would overwrite.
    """
    raw_df = read_export(spark, data_dir, "exported_at")
    clean_df = cleaning.clean_export(raw_df, as_of, origin=("row_seq", "exported_at"))
    return feed.audit_export(clean_df, read_changes(spark, data_dir))
