"""Jobs that migrate existing data into the declared warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.cleaning import clean_export, with_derived_columns
from musterbook.operators.constraints import conform_to_schema
from musterbook.run import DEFAULT_RUN_AT, Run
from musterbook.schemas import CLEAN_TABLE, REJECT_TABLE, Table
from musterbook.sources import tables
from musterbook.sources.warehouse import Warehouse


def bootstrap_table(
    warehouse: Warehouse, table: Table, df: DataFrame, run_at: datetime
) -> None:
    """Create ``table`` with its declared schema and seed it from ``df``. Reruns add no rows."""
    warehouse.insert(table, df, Run(run_at.date(), run_at, "earlier-loads"))


def bootstrap_roster(warehouse: Warehouse, data_dir: str, run_at: datetime) -> None:
    """Seed the clean table from the stored roster, unless it already has published data."""
    if warehouse.published(CLEAN_TABLE):
        warehouse.create(CLEAN_TABLE)
    else:
        stored_df = tables.read_stored(warehouse.spark, data_dir)
        bootstrap_table(
            warehouse,
            CLEAN_TABLE,
            with_derived_columns(stored_df, run_at.date()),
            run_at,
        )


def create_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Bootstrap a warehouse from the stored roster and reject log; return row counts per table."""
    warehouse = Warehouse(spark, out_dir)
    bootstrap_roster(warehouse, data_dir, run_at)
    bootstrap_table(
        warehouse, REJECT_TABLE, tables.read_reject_log(spark, data_dir), run_at
    )
    clean_counts, reject_counts = (
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in (CLEAN_TABLE, REJECT_TABLE)
    )
    return clean_counts.union(reject_counts)


def table_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Migrate the stored roster into the clean table and read it by name, as a report would."""
    warehouse = Warehouse(spark, out_dir)
    bootstrap_roster(warehouse, data_dir, run_at)
    return warehouse.read(CLEAN_TABLE).select(CLEAN_TABLE.columns)


def audit_columns(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Conform the export's clean rows to the table schema, including both audit timestamps."""
    clean_df = clean_export(tables.read_export(spark, data_dir), run_at.date())
    return conform_to_schema(clean_df, CLEAN_TABLE, run_at)
