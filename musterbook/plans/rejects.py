"""Jobs that analyse, replay and compact the existing reject log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators import reject_log
from musterbook.run import DEFAULT_AS_OF
from musterbook.sources.tables import read_reject_log, read_stored
from musterbook.sources.versioned import SnapshotTable
from musterbook.workspace import make_unique_path


def reject_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` log entries, unsorted so that the scan can stop early."""
    return read_reject_log(spark, data_dir).limit(num_rows)


def reject_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write and return rejected records that are now valid, such as hires who have since started.

    Entries that cannot be parsed are quarantined under ``unreadable``.
    """
    log_df = read_reject_log(spark, data_dir)
    out_dir = out_dir or make_unique_path(spark, "replay")
    SnapshotTable(spark, f"{out_dir}/unreadable").publish(
        reject_log.find_unparseable_entries(log_df)
    )
    return SnapshotTable(spark, f"{out_dir}/recovered").publish(
        reject_log.recover_valid_records(log_df, as_of)
    )


def reject_log_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated log, with an occurrence count for each entry."""
    compacted_df = reject_log.compact(read_reject_log(spark, data_dir))
    return SnapshotTable(
        spark, out_dir or make_unique_path(spark, "compacted-log")
    ).publish(compacted_df)


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects by load date and reason, distinguishing new records from recurring ones."""
    return reject_log.compute_daily_trend(read_reject_log(spark, data_dir))


def reject_backlog(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return employees not loaded since their last rejection, with the number of days open."""
    return reject_log.find_backlog(
        read_reject_log(spark, data_dir), read_stored(spark, data_dir), as_of
    )
