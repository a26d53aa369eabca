"""Streaming jobs for the change feed. Messages may be duplicated, late or out of order.

A job restarted with the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators import feed
from musterbook.operators.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    merge_sessions,
    build_activity_spans,
)
from musterbook.schemas import CHANGE_SCHEMA
from musterbook.sources.tables import CHANGES_TABLE_NAME, get_table_path, read_stored
from musterbook.sources.versioned import LogTable, SnapshotTable
from musterbook.streaming.job import StreamJob, deduplicate_stream
from musterbook.streaming.keyed import BUCKET_COLUMN, DELETED_COLUMN, KeyedTable
from musterbook.workspace import ScratchSpace, cached

LATE_AFTER = timedelta(hours=1)
PAY_TOLERANCE = Decimal("0.2")
MESSAGE_SUMMARY = ("change_id", "employee_id", "change_kind", "changed_at", "is_late")


class MessageLog(StreamJob):
    """Appends deduplicated messages to a log, flagging those delayed by over ``LATE_AFTER``."""

    input_schema = CHANGE_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.messages = LogTable(spark, self.folder / "messages")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.col("logged_at") > F.col("changed_at") + LATE_AFTER
        return deduplicate_stream(stream_df).withColumn("is_late", is_late)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.messages.read()


class JobFields(StreamJob):
    """Applies the change feed to a copy of the job fields in ``stored_df``.

    The state holds each employee's latest message, including deletes, so a late-arriving older
    message cannot restore a deleted employee. Each batch is checked for stale changes against the
    initial snapshot's timestamps, reading only the affected buckets.
    """

    input_schema = CHANGE_SCHEMA
    output_mode = "update"

    def __init__(self, stored_df: DataFrame, out_dir: str | None = None) -> None:
        super().__init__(stored_df.sparkSession, out_dir)
        self.jobs = KeyedTable(self.spark, self.folder / "jobs", feed.EMPLOYEE_KEY)
        self.jobs.start_from(stored_df.select(*feed.JOB_TABLE_COLUMNS))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed.get_latest_changes(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace() as scratch:
            latest_df = scratch.materialise(batch_df)
            initial_df = self.jobs.read_first(self.jobs.buckets_of(latest_df))
            changes_df = feed.drop_stale_changes(latest_df, initial_df)
            self.jobs.merge(
                batch_id, changes_df.withColumnRenamed("is_delete", DELETED_COLUMN)
            )

    def result(self) -> DataFrame:
        return self.jobs.read()


class DepartmentFigures(StreamJob):
    """Publishes headcount and salary aggregates per department after every batch.

    A salary cannot be retracted from a running minimum or maximum. Subtotals are therefore stored
    per employee bucket, and each batch recomputes only the affected buckets.
    """

    input_schema = CHANGE_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.employees = KeyedTable(spark, self.folder / "employees", feed.EMPLOYEE_KEY)
        self.subtotals = SnapshotTable(spark, self.folder / "subtotals")
        self.summary = SnapshotTable(spark, self.folder / "summary")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_df = feed.get_latest_changes(stream_df)
        return latest_df.selectExpr(
            *feed.EMPLOYEE_KEY, "department", "salary", f"is_delete AS {DELETED_COLUMN}"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace() as scratch:
            latest_df = scratch.materialise(batch_df)
            affected_buckets = self.employees.buckets_of(latest_df)
            self.employees.merge(batch_id, latest_df)
        subtotals_df = feed.compute_salary_subtotals(
            self.employees.read(affected_buckets), self.employees.bucket()
        )
        if batch_id > 0:
            previous_df = self.subtotals.read(batch_id - 1)
            subtotals_df = subtotals_df.union(
                previous_df.filter(~F.col(BUCKET_COLUMN).isin(affected_buckets))
            )
        self.subtotals.write(batch_id, subtotals_df)
        self.summary.write(
            batch_id, feed.summarise_salary_by_department(self.subtotals.read(batch_id))
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class PayAlerts(StreamJob):
    """Logs each message whose salary deviates from ``stored_df`` by more than ``tolerance``.

    The stored salaries are bucketed once. The stream is stateless: alerts are rare, so redeliveries
    are deduplicated against their bucket of the alert log. Each batch reads only the affected
    buckets.
    """

    input_schema = CHANGE_SCHEMA

    def __init__(
        self,
        stored_df: DataFrame,
        out_dir: str | None = None,
        tolerance: Decimal = PAY_TOLERANCE,
    ) -> None:
        super().__init__(stored_df.sparkSession, out_dir)
        self.tolerance = tolerance
        self.salaries = KeyedTable(
            self.spark, self.folder / "salaries", feed.EMPLOYEE_KEY
        )
        self.salaries.start_from(stored_df.select(*feed.EMPLOYEE_KEY, "salary"))
        self.alerts = KeyedTable(self.spark, self.folder / "alerts", ["change_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        salaries_df = self.salaries.read(self.salaries.buckets_of(batch_df))
        with cached(
            feed.find_salary_alerts(batch_df, salaries_df, self.tolerance)
        ) as alerts_df:
            self.alerts.start_from(alerts_df.limit(0))
            existing_df = self.alerts.read(self.alerts.buckets_of(alerts_df))
            self.alerts.merge(
                batch_id, alerts_df.join(existing_df, "change_id", "left_anti")
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


class EditSessions(StreamJob):
    """Maintains a table of edit sessions per employee, including open sessions.

    Spark's session windows require a watermark, which would drop a late edit that bridges two old
    sessions. Instead, each batch is merged with the stored sessions in the affected buckets and
    time range, and only changed sessions are written.
    """

    input_schema = CHANGE_SCHEMA
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        gap: timedelta = SESSION_GAP,
    ) -> None:
        super().__init__(spark, out_dir)
        self.gap = gap
        self.sessions = KeyedTable(spark, self.folder / "sessions", SESSION_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select("change_id", "employee_id", "changed_at", "change_kind")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_activity_spans(batch_df, self.gap)) as spans_df:
            self.sessions.start_from(spans_df.limit(0))
            affected_buckets, range_start, range_end = spans_df.agg(
                F.collect_set(self.sessions.bucket()),
                (F.min("started_at") - self.gap).cast("string"),
                (F.max("ended_at") + self.gap).cast("string"),
            ).first()
            overlaps_range = (F.col("ended_at") >= range_start) & (
                F.col("started_at") <= range_end
            )
            candidates_df = self.sessions.read(affected_buckets).filter(overlaps_range)
            affected_df = candidates_df.join(spans_df, "employee_id", "left_semi")
            changes_df = merge_sessions(affected_df, spans_df, self.gap)
            self.sessions.merge(
                batch_id, changes_df.withColumnRenamed("is_absorbed", DELETED_COLUMN)
            )

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the change feed into a deduplicated log and return a summary of each message."""
    log_df = MessageLog(spark, out_dir).backfill(
        get_table_path(data_dir, CHANGES_TABLE_NAME)
    )
    return log_df.select(*MESSAGE_SUMMARY)


def stream_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the change feed into a copy of the stored job fields and return the updated copy."""
    return JobFields(read_stored(spark, data_dir), out_dir).backfill(
        get_table_path(data_dir, CHANGES_TABLE_NAME)
    )


def stream_dept_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the change stream by department and return the latest summary."""
    return DepartmentFigures(spark, out_dir).backfill(
        get_table_path(data_dir, CHANGES_TABLE_NAME)
    )


def stream_pay_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the change stream with the stored salaries and return the resulting alerts."""
    return PayAlerts(read_stored(spark, data_dir), out_dir).backfill(
        get_table_path(data_dir, CHANGES_TABLE_NAME)
    )


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise the change stream to expose correction bursts and runaway sync loops."""
    return EditSessions(spark, out_dir).backfill(
        get_table_path(data_dir, CHANGES_TABLE_NAME)
    )
