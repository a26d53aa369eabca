"""Streaming jobs that ingest raw records and monitor their quality.

A job restarted with the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators import cleaning
from musterbook.operators.cleaning import ROW_ORIGIN
from musterbook.operators.validation import (
    REASON,
    filter_valid,
    failure_counts,
    validate_records,
    with_validation_flags,
    empty_strings_to_null,
)
from musterbook.run import DEFAULT_AS_OF
from musterbook.schemas import (
    CLEAN_COLUMNS,
    DROPPED_FILE_SCHEMA,
    EXPORT_SCHEMA,
    RAW_COLUMNS,
    REJECT_TABLE,
    REQUIRED_COLUMNS,
)
from musterbook.sources import drops, tables
from musterbook.sources.versioned import LogTable, SnapshotTable
from musterbook.streaming.job import StreamJob
from musterbook.streaming.keyed import KeyedTable
from musterbook.workspace import cached


class CleanLoad(StreamJob):
    """Cleans and loads a stream of raw rows that carry their ``row_seq``.

    The state holds the earliest row seen for each ID. Clean and rejected rows share one table,
    keyed by the raw ID, so a late-arriving earlier row can switch its ID between clean and
    rejected in a single write.
    """

    input_schema = EXPORT_SCHEMA
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, as_of: date, out_dir: str | None = None
    ) -> None:
        super().__init__(spark, out_dir)
        self.as_of = as_of
        self.records = KeyedTable(spark, self.folder / "records", ["raw_employee_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        raw_df = tables.select_as_strings(stream_df, RAW_COLUMNS, *ROW_ORIGIN)
        return cleaning.clean_and_flag_rejects(
            cleaning.screen(raw_df, self.as_of), self.as_of
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        clean_df = self.records.read().filter("rejection_reason IS NULL")
        return clean_df.select(*ROW_ORIGIN, *CLEAN_COLUMNS)

    def rejects(self) -> DataFrame:
        rejected_df = self.records.read().filter("rejection_reason IS NOT NULL")
        return rejected_df.select(*ROW_ORIGIN, *REJECT_TABLE.data_columns)


class FileIntake(StreamJob):
    """Routes records from incoming CSV files to staging or quarantine. The stream is stateless.

    Each batch writes its receipts last, so a file with a receipt has been fully ingested.
    """

    input_schema = DROPPED_FILE_SCHEMA

    def __init__(
        self, spark: SparkSession, as_of: date, out_dir: str | None = None
    ) -> None:
        super().__init__(spark, out_dir)
        self.as_of = as_of
        self.staged = LogTable(spark, self.folder / "staged")
        self.quarantined = LogTable(spark, self.folder / "quarantined")
        self.unreadable = LogTable(spark, self.folder / "unreadable_files")
        self.receipts = LogTable(spark, self.folder / "receipts")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return drops.with_header(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.unreadable.write(batch_id, drops.unreadable_files(batch_df))
        with cached(
            validate_records(drops.file_records(batch_df), self.as_of)
        ) as validated_df:
            self.staged.write(
                batch_id,
                filter_valid(validated_df).select(*drops.FILE_ORIGIN, *RAW_COLUMNS),
            )
            self.quarantined.write(
                batch_id, cleaning.get_rejected_records(validated_df, drops.FILE_ORIGIN)
            )
            counts_df = validated_df.groupBy("file_id").agg(
                F.count("*").alias("record_count"),
                F.count_if(F.isnull(REASON)).alias("passed_records"),
                F.count(REASON).alias("rejected_records"),
            )
            files_df = batch_df.select("file_id", "is_readable")
            self.receipts.write(
                batch_id, files_df.join(counts_df, "file_id", "left").fillna(0)
            )

    def result(self) -> DataFrame:
        return self.receipts.read()


class RejectRates(StreamJob):
    """Counts rows and validation failures by ``exported_at`` hour, with one state row per hour."""

    input_schema = ", ".join(
        ["exported_at timestamp_ntz", *(f"{name} string" for name in REQUIRED_COLUMNS)]
    )
    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, as_of: date, out_dir: str | None = None
    ) -> None:
        super().__init__(spark, out_dir)
        self.as_of = as_of
        self.hours = SnapshotTable(spark, self.folder / "hours")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = empty_strings_to_null(
            stream_df.filter("exported_at IS NOT NULL"), REQUIRED_COLUMNS
        )
        return (
            with_validation_flags(timestamped_df, self.as_of)
            .groupBy(F.window("exported_at", "1 hour")["start"].alias("hour_start"))
            .agg(
                F.count("*").alias("raw_rows"),
                *failure_counts(),
                (F.count(REASON) / F.count("*")).alias("reject_rate"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_clean_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the export as a stream and return the resulting clean table."""
    return CleanLoad(spark, as_of, out_dir).backfill(
        tables.get_table_path(data_dir, tables.EXPORT_TABLE_NAME)
    )


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Stream incoming CSV files to staging and quarantine, and return one receipt per file."""
    files_path = tables.get_table_path(data_dir, tables.DROPPED_FILES_TABLE_NAME)
    return FileIntake(spark, as_of, out_dir).backfill(files_path)


def stream_reject_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate the export as a stream and return the hourly reject rates."""
    return RejectRates(spark, as_of, out_dir).backfill(
        tables.get_table_path(data_dir, tables.EXPORT_TABLE_NAME)
    )
