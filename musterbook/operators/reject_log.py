"""Reject log operations. An invalid record is logged again on every load and rerun."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.dates import days_since
from musterbook.functions.json_text import record_from_json, record_to_json
from musterbook.functions.numbers import to_id
from musterbook.operators.cleaning import clean_rows
from musterbook.operators.dedup import keep_last
from musterbook.operators.reshape import with_columns_evaluated_once
from musterbook.operators.validation import filter_valid, validate_records
from musterbook.schemas import RAW_COLUMNS


def with_parsed_record(log: DataFrame) -> DataFrame:
    """Parse ``raw_data`` into a ``record`` column, null if the JSON is missing or malformed."""
    return with_columns_evaluated_once(
        log, record=record_from_json(F.col("raw_data"), RAW_COLUMNS)
    )


def find_unparseable_entries(log: DataFrame) -> DataFrame:
    return with_parsed_record(log).filter("record IS NULL").drop("record")


def recover_valid_records(log: DataFrame, as_of: date) -> DataFrame:
    """Revalidate logged records as of ``as_of`` and return the latest valid one per id, cleaned."""
    records = with_parsed_record(log).filter("record IS NOT NULL")
    valid = filter_valid(
        validate_records(records.select("rejected_at", "raw_data", "record.*"), as_of)
    )
    latest = keep_last(valid, ["employee_id"], ["rejected_at", "raw_data"])
    with_raw_id = latest.withColumn("raw_employee_id", F.col("employee_id"))
    return clean_rows(with_raw_id, as_of, origin=["raw_employee_id"])


def compact(log: DataFrame) -> DataFrame:
    """Deduplicate entries, adding their count, first and last timestamps and distinct day count."""
    # The set of dates stays small, and collecting it avoids a second shuffle of the records.
    load_dates = F.collect_set(F.col("rejected_at").cast("date"))
    return log.groupBy("raw_employee_id", "rejection_reason", "raw_data").agg(
        F.count("*").alias("entries"),
        F.min("rejected_at").alias("first_rejected_at"),
        F.max("rejected_at").alias("last_rejected_at"),
        F.size(load_dates).cast("bigint").alias("load_days"),
    )


def compute_daily_trend(log: DataFrame) -> DataFrame:
    """Count entries, distinct records and newly rejected records per day and reason.

    Each record is shuffled as its SHA-256 hash, at most once per day and reason.
    """
    record_hash = F.unhex(F.sha2(record_to_json(["raw_employee_id", "raw_data"]), 256))
    load_day = F.col("rejected_at").cast("date")
    return (
        log.filter("rejected_at IS NOT NULL")
        .groupBy(
            record_hash.alias("record"), load_day.alias("load_day"), "rejection_reason"
        )
        .count()
        .withColumn("first_day", F.min("load_day").over(Window.partitionBy("record")))
        .groupBy("load_day", "rejection_reason")
        .agg(
            F.sum("count").alias("entries"),
            F.count("*").alias("record_count"),
            F.count_if(F.col("load_day") == F.col("first_day")).alias("new_records"),
        )
    )


def find_backlog(log: DataFrame, stored: DataFrame, as_of: date) -> DataFrame:
    """Return rejected employees whose stored row is missing or no newer than the last rejection."""
    # Taking the min of this struct selects the latest timestamp, then the smallest non-null reason.
    sort_key = F.expr(
        "struct(TIMESTAMP_NTZ '1970-01-01 00:00:00' - rejected_at,"
        " rejection_reason IS NULL, rejection_reason)"
    )
    rejections = (
        log.withColumn("employee_id", to_id(F.col("raw_employee_id")).cast("bigint"))
        .dropna(subset=["employee_id", "rejected_at"])
        .groupBy("employee_id")
        .agg(
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
            F.min(sort_key)["rejection_reason"].alias("last_reason"),
        )
        .withColumn(
            "days_open", days_since(F.col("first_rejected_at").cast("date"), as_of)
        )
    )
    loaded = stored.selectExpr("employee_id", "updated_at", "true AS is_stored")
    return (
        rejections.join(loaded, "employee_id", "left")
        .filter("updated_at IS NULL OR updated_at <= last_rejected_at")
        .drop("updated_at")
        .fillna({"is_stored": False})
    )
