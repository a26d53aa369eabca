"""Load job variants and the two summary views published on the loaded data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import date_literal
from musterbook.loader import LoadPipeline
from musterbook.operators.outcomes import compute_control_totals
from musterbook.operators.validation import ValidationRule, strict_rules
from musterbook.operators.views import SUMMARY_VIEWS
from musterbook.plans.migration import bootstrap_table
from musterbook.run import DEFAULT_RUN_AT, Run
from musterbook.schemas import (
    CLEAN_COLUMNS,
    CLEAN_TABLE,
    HELD_TABLE,
    ID_COLUMNS,
    REJECT_TABLE,
)
from musterbook.sources import drops, tables
from musterbook.sources.database import Database
from musterbook.sources.warehouse import Warehouse
from musterbook.workspace import materialise


def _load_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None, run_at: datetime
) -> Warehouse:
    warehouse = Warehouse(spark, out_dir)
    LoadPipeline(
        tables.read_export(spark, data_dir), warehouse, Run.at(run_at)
    ).execute()
    return warehouse


def _cast_ids_to_int(clean_df: DataFrame) -> DataFrame:
    """Cast the warehouse's 64-bit ID columns to int, since freshly loaded IDs are 32-bit."""
    return clean_df.withColumns({name: F.col(name).cast("int") for name in ID_COLUMNS})


def _read_row_destinations(warehouse: Warehouse, run: Run) -> DataFrame:
    clean_df = warehouse.read(CLEAN_TABLE).selectExpr(
        "row_seq", "'clean' AS destination", "CAST(NULL AS STRING) AS rejection_reason"
    )
    rejected_df = warehouse.read_run(REJECT_TABLE, run)
    return clean_df.union(
        rejected_df.selectExpr("row_seq", "'rejected'", "rejection_reason")
    )


def load_clean_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load the export and return the written clean table.

    The first record per ID is validated, then either cast and enriched or sent to the reject log.
    """
    clean_df = _load_warehouse(spark, data_dir, out_dir, run_at).read(CLEAN_TABLE)
    return _cast_ids_to_int(clean_df).select(*CLEAN_COLUMNS)


def load_stage_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load the export and return a single row with the record count at each stage."""
    pipeline = LoadPipeline(
        tables.read_export(spark, data_dir), Warehouse(spark, out_dir), Run.at(run_at)
    )
    return pipeline.execute().to_frame(spark)


def load_reject_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Import the existing reject log, load the export, and return the updated log."""
    warehouse = Warehouse(spark, out_dir)
    bootstrap_table(
        warehouse, REJECT_TABLE, tables.read_reject_log(spark, data_dir), run_at
    )
    LoadPipeline(
        tables.read_export(spark, data_dir), warehouse, Run.at(run_at)
    ).execute()
    return warehouse.read(REJECT_TABLE).select(REJECT_TABLE.columns)


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load all incoming CSV files as one export; return clean rows with file and record lineage.

    Files with a missing header column are quarantined in full in the run's ``unreadable_files``.
    """
    warehouse = Warehouse(spark, out_dir)
    run = Run.at(run_at)
    quarantine_dir = warehouse.staging_folder(run).child("unreadable_files")
    records = drops.admit(tables.read_dropped_files(spark, data_dir), quarantine_dir)
    LoadPipeline(records, warehouse, run, origin=drops.FILE_ORIGIN).execute()
    clean_df = _cast_ids_to_int(warehouse.read(CLEAN_TABLE))
    return clean_df.select(*drops.origin_from_stored(records), *CLEAN_COLUMNS)


def load_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    num_runs: int = 2,
) -> DataFrame:
    """Load a database ``num_runs`` times; count clean rows by salary band and rejects by reason.

    This demonstrates rerun behaviour: the clean table is unchanged, while rejects accumulate.
    If ``database`` is omitted, a local session uses an embedded database.
    """
    database = database or Database.embedded(spark)
    raw_df = tables.read_export(spark, data_dir)
    for _ in range(num_runs):
        LoadPipeline(raw_df, database, Run.at(run_at)).execute()

    clean_counts, reject_counts = (
        database.count_by(table, column).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, column in (
            (CLEAN_TABLE, "salary_band"),
            (REJECT_TABLE, "rejection_reason"),
        )
    )
    return clean_counts.union(reject_counts)


def load_files_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    drop_dir: str | None = None,
) -> DataFrame:
    """Load incoming CSV files into database tables with constraints, and read both tables back.

    Files are read from ``drop_dir`` if it is given, and may omit columns that have defaults.
    A record that violates a constraint is rejected with the violation as its reason.
    """
    database, run = replace(
        database or Database.embedded(spark), constrained=True
    ), Run.at(run_at)
    quarantine_dir = database.staging_folder(run).child("unreadable_files")
    layout = drops.Layout(defaults=CLEAN_TABLE.defaults)
    records = drops.admit(
        drops.read_files(spark, data_dir, drop_dir), quarantine_dir, layout
    )
    pipeline = LoadPipeline(records, database, run, drops.FILE_ORIGIN)
    replace(pipeline, enforce_constraints=True, reject_violations=True).execute()

    output_columns = {
        CLEAN_TABLE: CLEAN_COLUMNS,
        REJECT_TABLE: ("raw_employee_id", "rejection_reason"),
    }
    clean_df, rejected_df = (
        database.read(table).selectExpr(f"'{table.name}' AS table_name", *columns)
        for table, columns in output_columns.items()
    )
    return clean_df.unionByName(rejected_df, allowMissingColumns=True)


def database_summaries(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    lookback: timedelta = timedelta(days=365),
) -> DataFrame:
    """Create both database summary views; read them after each of two loads ``lookback`` apart."""
    database = database or Database.embedded(spark)
    database.create(REJECT_TABLE)
    database.publish_views()

    def read_summary(name: str, run: Run) -> DataFrame:
        view = database.view(name)
        labels = date_literal(run.as_of).alias("as_of"), F.lit(name).alias("view_name")
        return view.withColumnRenamed(view.columns[0], "category").select(*labels, "*")

    snapshots = []
    for run in map(Run.at, (run_at - lookback, run_at)):
        LoadPipeline(tables.read_export(spark, data_dir), database, run).execute()
        departments, bands = (read_summary(name, run) for name in SUMMARY_VIEWS)
        snapshots.append(
            materialise(departments.unionByName(bands, allowMissingColumns=True))
        )
    return reduce(DataFrame.union, snapshots)


def jdbc_overwrite(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Overwrite the database's clean table and read it back. The reject log is unchanged."""
    database = database or Database.embedded(spark)
    LoadPipeline(tables.read_export(spark, data_dir), database, Run.at(run_at)).execute(
        only=[CLEAN_TABLE]
    )
    return database.read(CLEAN_TABLE).select(*CLEAN_COLUMNS)


def jdbc_append(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Append to the database's reject log and read it back. The clean table is unchanged."""
    database = database or Database.embedded(spark)
    LoadPipeline(tables.read_export(spark, data_dir), database, Run.at(run_at)).execute(
        only=[REJECT_TABLE]
    )
    return database.read(REJECT_TABLE).select(REJECT_TABLE.data_columns)


def load_control_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load the export and reconcile each target's row count and payroll total with the source."""
    raw_df = tables.read_export(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run = Run.at(run_at)
    LoadPipeline(raw_df, warehouse, run).execute()
    clean_df = warehouse.read(CLEAN_TABLE)
    rejected_df = warehouse.read_run(REJECT_TABLE, run)
    return compute_control_totals(raw_df, clean_df, rejected_df, run.as_of)


def load_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Simulate recovery from a partial load and return each record's destination.

    The run stops after writing the clean table, is restarted, and is rerun after it completes.
    Each deduplicated record must then be in exactly one target table.
    """
    warehouse = Warehouse(spark, out_dir)
    run = Run.at(run_at)
    pipeline = LoadPipeline(tables.read_export(spark, data_dir), warehouse, run)
    pipeline.execute(only=[CLEAN_TABLE])
    pipeline.execute()
    pipeline.execute()
    return _read_row_destinations(warehouse, run)


def strict_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    more_rules: Sequence[ValidationRule] | None = None,
) -> DataFrame:
    """Load with additional validation rules and return each record's rejection reason, if any.

    By default, the rules reject unparseable IDs and hire dates, and birth dates after hire dates.
    """
    warehouse = Warehouse(spark, out_dir)
    run = Run.at(run_at)
    rules = strict_rules() if more_rules is None else more_rules
    LoadPipeline(
        tables.read_export(spark, data_dir), warehouse, run, more_rules=rules
    ).execute()
    return _read_row_destinations(warehouse, run).drop("destination")


def gated_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load only rows that satisfy the clean table's constraints; return each row's violation."""
    warehouse = Warehouse(spark, out_dir)
    run = Run.at(run_at)
    LoadPipeline(
        tables.read_export(spark, data_dir), warehouse, run, enforce_constraints=True
    ).execute()
    quarantined_df = warehouse.read_run(HELD_TABLE, run)
    combined_df = warehouse.read(CLEAN_TABLE).unionByName(
        quarantined_df, allowMissingColumns=True
    )
    return _cast_ids_to_int(combined_df).select(
        "row_seq", "employee_id", "email", "violation"
    )


def dept_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load the export and return the view of headcount, salary and tenure by department."""
    warehouse = _load_warehouse(spark, data_dir, out_dir, run_at)
    warehouse.publish_views()
    return warehouse.view("dept_summary")


def salary_band_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Load the export and return the view of headcount and average salary by salary band."""
    warehouse = _load_warehouse(spark, data_dir, out_dir, run_at)
    warehouse.publish_views()
    return warehouse.view("salary_band_summary")
