"""Tests that streaming results are unaffected by crashes, restarts and micro-batch boundaries."""

import os
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from musterbook.operators.feed import parse_changes
from musterbook.operators.sessions import merge_sessions, build_activity_spans
from musterbook.schemas import (
    CHANGE_SCHEMA,
    DROPPED_FILE_SCHEMA,
    RAW_COLUMNS,
    MissingColumnsError,
)
from musterbook.streaming import feed, feed_sql, intake, intake_sql
from musterbook.streaming.arrivals import read_file_stream
from musterbook.streaming.job import ROCKSDB_STATE_STORE_CONF
from musterbook.streaming.keyed import KeyedTable
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    export,
    record,
    read_parquet_rows,
    settings,
    table,
)

NOON = datetime(2026, 3, 20, 12)

JOBS = [
    (intake.CleanLoad, intake.stream_clean_load, intake_sql.STREAM_CLEAN_LOAD),
    (intake.FileIntake, intake.stream_file_intake, intake_sql.STREAM_FILE_INTAKE),
    (intake.RejectRates, intake.stream_reject_rates, intake_sql.STREAM_REJECT_RATES),
    (feed.MessageLog, feed.stream_dedup_changes, feed_sql.STREAM_DEDUP_CHANGES),
    (feed.JobFields, feed.stream_apply_changes, feed_sql.STREAM_APPLY_CHANGES),
    (feed.DepartmentFigures, feed.stream_dept_summary, feed_sql.STREAM_DEPT_SUMMARY),
    (feed.PayAlerts, feed.stream_pay_alerts, feed_sql.STREAM_PAY_ALERTS),
    (feed.EditSessions, feed.stream_edit_sessions, feed_sql.STREAM_EDIT_SESSIONS),
]


def write_and_process_batch(job, batch_df, input_dir):
    batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
    job.catch_up(read_file_stream(job.spark, str(input_dir), job.input_schema))


@pytest.mark.parametrize(
    ("kind", "job", "sql"), JOBS, ids=[job.__name__ for _, job, _ in JOBS]
)
def test_output_is_exactly_once_after_crash_between_write_and_commit(
    spark, tmp_path, monkeypatch, kind, job, sql
):
    original_write_batch = kind.write_batch
    written_batch_ids = []
    data_dir = awkward_tables.write_multi_file_tables(
        tmp_path, files=3, **awkward_tables.generate_tables()
    )

    def write_and_crash_once(self, batch_df, batch_id):
        original_write_batch(self, batch_df, batch_id)
        written_batch_ids.append(batch_id)
        if written_batch_ids == [0, 1]:
            raise OSError("power cut")

    monkeypatch.setattr(kind, "write_batch", write_and_crash_once)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, data_dir, str(tmp_path))
    job(spark, data_dir, str(tmp_path))
    assert_matches_sql(job(spark, data_dir, str(tmp_path)), sql, data_dir)
    assert written_batch_ids == [0, 1, 1, 2]


def test_streams_directory_in_place_with_rocksdb_state_store(
    spark, awkward_dir, tmp_path
):
    changes = read_parquet_rows(awkward_dir, "roster_changes")
    data_dir = awkward_tables.write_shuffled(tmp_path, "roster_changes", changes)
    out_dir = tmp_path
    with settings(spark, ROCKSDB_STATE_STORE_CONF):
        summary_df = feed.stream_dept_summary(spark, data_dir, str(out_dir))
    assert_matches_sql(summary_df, feed_sql.STREAM_DEPT_SUMMARY, data_dir)
    assert list(out_dir.glob("checkpoint/state/**/*.changelog"))


def messages(spark, change_ids, timestamp, salary):
    rows = [
        (n, n % 1000, "upsert", timestamp, timestamp, "Clerk", f"D{n % 3}", salary)
        for n in change_ids
    ]
    return table(spark, rows, CHANGE_SCHEMA)


@pytest.mark.parametrize(
    ("kind", "rows"),
    [
        (feed.JobFields, 1000),
        (feed.PayAlerts, 1010),
        (feed.DepartmentFigures, 3),
        (feed.EditSessions, 1010),
    ],
)
def test_small_batch_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch, kind, rows
):
    monkeypatch.setattr(
        feed, "KeyedTable", partial(KeyedTable, buckets=64, compact_every=1)
    )
    stored_df = parse_changes(
        messages(spark, range(1000), NOON - timedelta(days=1), "100")
    )
    source_df = stored_df.withColumnRenamed("changed_at", "updated_at")
    job = kind(
        source_df if kind in (feed.JobFields, feed.PayAlerts) else spark,
        str(tmp_path / "out"),
    )
    write_and_process_batch(
        job, messages(spark, range(1000), NOON, "200"), tmp_path / "arrivals"
    )

    read_paths = set()
    original_read = DataFrameReader.parquet

    def capture_and_read(self, *paths):
        read_paths.update(path for path in paths if "/snapshots/" in path)
        return original_read(self, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", capture_and_read)
    later = NOON + timedelta(hours=2)
    write_and_process_batch(
        job, messages(spark, range(1000, 1010), later, "300"), tmp_path / "arrivals"
    )
    assert all("/bucket=" in path for path in read_paths)
    assert 0 < max(Counter(map(os.path.dirname, read_paths)).values()) <= 10
    assert 0 < len(list(tmp_path.glob("out/*/snapshots/write-*2/*/bucket=*"))) <= 10
    assert job.result().count() == rows


def test_duplicate_deliveries_keep_one_state_row_per_message(spark, tmp_path):
    job = feed.MessageLog(spark)
    for change_ids in ([1, 2, *[3] * 500], [*[3] * 500, 4]):
        messages(spark, change_ids, NOON, "100").write.parquet(
            str(tmp_path), mode="append"
        )
        query = job.start(
            read_file_stream(spark, str(tmp_path), CHANGE_SCHEMA), availableNow=True
        )
        query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [4]
    assert sorted(row.change_id for row in job.result().collect()) == [1, 2, 3, 4]


def test_file_intake_routes_input_to_staged_quarantined_or_unreadable(spark, tmp_path):
    lines = [
        RAW_COLUMNS,
        ["1", "Ann", "Lind", "ann@firm.example", "2020-01-01"],
        ["2", "Bo"],
    ]
    files = [
        (1, "a.csv", NOON, "\n".join(map(",".join, lines))),
        (2, "b.csv", NOON, "badge\n7"),
    ]
    job = intake.FileIntake(spark, NOON.date())
    write_and_process_batch(job, table(spark, files, DROPPED_FILE_SCHEMA), tmp_path)
    assert [row[:4] for row in job.staged.read().collect()] == [(1, 1, "1", "Ann")]
    [quarantined_row] = job.quarantined.read().collect()
    assert quarantined_row[:4] == (1, 2, "2", "Missing required field")
    assert job.unreadable.read().select("file_id", "csv_text").collect() == [
        (2, "badge\n7")
    ]


def test_late_invalid_row_with_lower_row_seq_moves_id_to_rejects(spark, tmp_path):
    job = intake.CleanLoad(spark, NOON.date())
    conf_before = spark.conf.getAll
    write_and_process_batch(job, export(spark, record(row_seq=5)), tmp_path)
    assert (job.result().count(), job.rejects().count()) == (1, 0)
    write_and_process_batch(
        job, export(spark, record(row_seq=2, email="x"), record(row_seq=9)), tmp_path
    )
    assert job.result().isEmpty()
    assert job.rejects().select("row_seq", "rejection_reason").collect() == [
        (2, "Invalid email")
    ]
    assert spark.conf.getAll == conf_before


def test_processes_files_regardless_of_modification_time(spark, tmp_path):
    def make_change_df(change_id):
        return table(spark, [(change_id, 7, "upsert", NOON, NOON)], CHANGE_SCHEMA)

    job = feed.MessageLog(spark)
    input_dir = tmp_path / "arrivals"
    write_and_process_batch(job, make_change_df(1), input_dir)
    make_change_df(2).write.parquet(str(tmp_path / "archive"))
    for old_file in (tmp_path / "archive").glob("part-*"):
        os.utime(old_file, (10**9, 10**9))
        old_file.rename(input_dir / old_file.name)
    write_and_process_batch(job, make_change_df(1), input_dir)
    assert sorted(row.change_id for row in job.result().collect()) == [1, 2]


def test_missing_required_column_raises_error(spark, tmp_path):
    export(spark, record()).drop("email").write.parquet(
        str(tmp_path / "roster_raw.parquet")
    )
    with pytest.raises(MissingColumnsError, match="email"):
        intake.stream_clean_load(spark, str(tmp_path))


def test_late_edit_merges_only_adjacent_sessions(spark):
    def at_minute(minute):
        return NOON + timedelta(minutes=minute)

    def make_spans(*minutes):
        return build_activity_spans(
            table(
                spark, [(n, 7, "upsert", at_minute(n)) for n in minutes], CHANGE_SCHEMA
            )
        )

    assert sorted(merge_sessions(make_spans(0, 60, 91), make_spans(30)).collect()) == [
        (7, at_minute(0), at_minute(60), 3, 0, False),
        (7, at_minute(60), at_minute(60), 1, 0, True),
    ]
