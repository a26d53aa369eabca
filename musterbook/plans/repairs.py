"""Jobs that repair records instead of rejecting them.

Each repair step for the nine-column export is also available as a job showing input and output.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.cleaning import clean_export
from musterbook.operators.repair import (
    DEFAULT_POLICY,
    RepairPolicy,
    filter_by_status,
    repair_records,
    repair,
)
from musterbook.operators.spelling import TypoPolicy, standardise_values
from musterbook.run import DEFAULT_AS_OF, DEFAULT_RUN_AT, Run
from musterbook.sources import drops
from musterbook.sources.csv_files import write_csv
from musterbook.sources.tables import read_brief, read_export
from musterbook.sources.versioned import SnapshotTable
from musterbook.workspace import Folder, ScratchSpace, make_unique_path

SPELLING_COLUMNS = ("job_title", "department", "city", "state", "status")
# Exclude city and state from typo correction: names one letter apart are different places.
DEFAULT_TYPO_POLICY = TypoPolicy(("job_title", "department", "status"))


def repair_brief_roster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    policy: RepairPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Fill missing values for active employees in the nine-column export and write them as CSV."""
    repaired_df = repair(read_brief(spark, data_dir), Run.at(run_at), policy)
    write_csv(repaired_df, out_dir or make_unique_path(spark, "repaired"))
    return repaired_df


def repair_brief_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    policy: RepairPolicy = DEFAULT_POLICY,
    drop_dir: str | None = None,
) -> DataFrame:
    """Repair incoming CSV files that match the nine-column schema and write the result as CSV.

    Files are read from ``drop_dir`` when provided.
    """
    files_df = drops.read_files(spark, data_dir, drop_dir)
    return repair_files(
        files_df, out_dir or make_unique_path(spark, "repaired"), Run.at(run_at), policy
    )


def repair_files(
    files_df: DataFrame, out_dir: str, run: Run, policy: RepairPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write repaired rows to ``out_dir/repaired``; quarantine other schemas in ``other_files``."""
    folder = Folder(files_df.sparkSession, out_dir)
    repaired_df = repair(
        drops.admit(files_df, folder.child("other_files"), drops.BRIEF), run, policy
    )
    write_csv(repaired_df.drop(*drops.FILE_ORIGIN), folder / "repaired")
    return repaired_df


def conform_spellings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    typo_policy: TypoPolicy = DEFAULT_TYPO_POLICY,
) -> DataFrame:
    """Write the clean table with standardised title, department, city, state and status values."""
    output_table = SnapshotTable(spark, out_dir or make_unique_path(spark, "conformed"))
    with ScratchSpace() as scratch:
        clean_df = scratch.materialise(
            clean_export(read_export(spark, data_dir), as_of)
        )
        published_df = output_table.publish(
            standardise_values(clean_df, SPELLING_COLUMNS, typo_policy, "row_seq")
        )
    return published_df.select("row_seq", *SPELLING_COLUMNS)


def _run_repair_step(
    spark: SparkSession,
    data_dir: str,
    input_column: str,
    *output_columns: str,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    brief_df = read_brief(spark, data_dir).withColumn(
        f"raw_{input_column}", F.col(input_column)
    )
    return repair_records(brief_df, Run.at(run_at)).select(
        "employee_id", f"raw_{input_column}", *output_columns
    )


def keep_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass the repair status filter, before missing values are filled."""
    return filter_by_status(read_brief(spark, data_dir), DEFAULT_POLICY.statuses)


def fill_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails before and after filling missing values with a placeholder."""
    return _run_repair_step(spark, data_dir, "email", "email")


def fill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salaries before and after replacing missing or unparseable values with a default."""
    return _run_repair_step(spark, data_dir, "salary", "salary")


def custom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign salary bands using the thresholds for the nine-column export."""
    return _run_repair_step(spark, data_dir, "salary", "salary_band")


def experience_years(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Calculate completed years since each hire date."""
    return _run_repair_step(
        spark, data_dir, "hire_date", "experience_years", run_at=run_at
    )


def stamp_validity(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Flag whether each row passes validation after repair, without filtering by status."""
    return _run_repair_step(
        spark, data_dir, "status", "processed_at", "is_valid", run_at=run_at
    )
