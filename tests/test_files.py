"""Tests for CSV I/O, versioned tables and workspace directories. All records are synthetic."""

import csv
import io
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from musterbook import workspace
from musterbook.operators import cleaning
from musterbook.operators.cleaning import with_salary_band
from musterbook.plans.rejects import reject_preview, reject_replay
from musterbook.plans.repairs import repair_brief_files, repair_brief_roster
from musterbook.schemas import RAW_COLUMNS, MissingColumnsError
from musterbook.sources.csv_files import (
    CSV_LINEAGE_COLUMNS,
    read_export_csv,
    read_written_csv,
    write_csv,
)
from musterbook.sources.layout import write_for_lookups
from musterbook.sources.tables import read_reject_log, read_stored
from musterbook.sources.versioned import LogTable, SnapshotTable
from musterbook.streaming.keyed import DELETED_COLUMN, KeyedTable
from tests import awkward_tables
from tests.support import collect_multiset, record, table

FIELDS = st.text('a ,"\\\r\n\t#é\x00\N{BYTE ORDER MARK}\N{GRINNING FACE}', max_size=6)


def csv_text(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def write_file(path, header, *records):
    rows = [header, *([row.get(column) for column in header] for row in records)]
    path.write_text(csv_text(rows), newline="")


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(FIELDS, FIELDS), min_size=30, max_size=60))
def test_csv_round_trip_preserves_values(spark, pairs):
    df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    path = workspace.make_unique_path(spark, "csv")
    write_csv(df.coalesce(2), path)
    assert sorted(read_written_csv(spark, path, df.schema).collect()) == [
        (n, a or None, b or None) for n, (a, b) in enumerate(pairs)
    ]


def test_read_export_csv_maps_columns_by_name_and_preserves_file_order(spark, tmp_path):
    header = ["badge no.", *reversed(RAW_COLUMNS)]
    first_record = record(address='1 "Mill",\nLane')
    write_file(tmp_path / "b.csv", header, record(city="Third"), {"badge no.": "B2"})
    write_file(tmp_path / "a.csv", header, first_record, record(city="Second"))
    screened_df = cleaning.screen(
        read_export_csv(spark, str(tmp_path)), date(2026, 3, 24), CSV_LINEAGE_COLUMNS
    )
    assert (
        screened_df.filter("employee_id = '7'").select(*RAW_COLUMNS).first().asDict()
        == first_record
    )
    rejected_row = cleaning.get_rejected_records(
        screened_df, CSV_LINEAGE_COLUMNS
    ).first()
    assert json.loads(rejected_row.raw_data)["badge no."] == "B2"


def test_read_export_csv_rejects_invalid_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", RAW_COLUMNS[1:], record())
    with pytest.raises(MissingColumnsError, match="employee_id"):
        read_export_csv(spark, str(tmp_path))
    write_file(tmp_path / "a.csv", RAW_COLUMNS, record())
    write_file(tmp_path / "b.csv", RAW_COLUMNS[::-1], record())
    with pytest.raises(Exception, match="header does not conform"):
        read_export_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_export_csv_handles_mixed_line_endings(spark, tmp_path, line_breaks):
    address = "1 Mill Lane\r\nFlat 2\n" if line_breaks else "1 Mill Lane"
    records = [record(employee_id=str(n), address=address) for n in range(3)]
    records += [
        record(status=None),
        record(status='on "leave"'),
        record(status="away "),
    ]
    rows = [RAW_COLUMNS, *(row.values() for row in records), [], ["8", "Short"]]
    crlf, lf = "\r\n", "\n"
    layouts = [[crlf] + [lf] * 8, [lf] + [crlf] * 8, [lf, crlf] * 5, [crlf] * 9]
    for file_index, endings in enumerate(layouts):
        lines = (csv_text([row], lineterminator=end) for row, end in zip(rows, endings))
        bom = "\N{BYTE ORDER MARK}" * (file_index % 2)
        (tmp_path / f"{file_index}.csv").write_text(bom + "".join(lines), newline="")

    actual_df = read_export_csv(spark, str(tmp_path), line_breaks=line_breaks).select(
        *RAW_COLUMNS
    )
    expected = [*(tuple(row.values()) for row in records), ("8", "Short", *[None] * 13)]
    assert collect_multiset(actual_df) == dict.fromkeys(expected, len(layouts))


def test_write_for_lookups_preserves_all_rows(spark, awkward_dir, tmp_path):
    roster_df = with_salary_band(read_stored(spark, awkward_dir))
    assert collect_multiset(
        write_for_lookups(roster_df, str(tmp_path / "copy"))
    ) == collect_multiset(roster_df)


def test_reject_preview_returns_five_complete_entries(spark, awkward_dir):
    preview_rows = collect_multiset(reject_preview(spark, awkward_dir))
    assert preview_rows.total() == 5
    assert preview_rows <= collect_multiset(read_reject_log(spark, awkward_dir))


def test_reject_replay_quarantines_malformed_entries_and_is_idempotent(spark, tmp_path):
    valid_json = json.dumps(record())
    entries = [{"raw_data": payload} for payload in (valid_json, valid_json[:20], None)]
    data_dir = awkward_tables.write(tmp_path, reject_log=entries)
    for _ in range(2):
        assert reject_replay(spark, data_dir, str(tmp_path / "out")).count() == 1
    quarantined_df = SnapshotTable(spark, str(tmp_path / "out" / "unreadable")).read()
    assert {row.raw_data for row in quarantined_df.collect()} == {valid_json[:20], None}


def test_failed_write_leaves_last_snapshot_readable(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    snapshot_table.publish(spark.range(4))
    with pytest.raises(Exception, match="bad disk"):
        snapshot_table.publish(
            snapshot_table.read().selectExpr(
                "IF(id = 3, raise_error('bad disk'), id) AS id"
            )
        )
    snapshot_table.publish(snapshot_table.read().select((F.col("id") + 10).alias("id")))
    assert sorted(row.id for row in snapshot_table.read().collect()) == [10, 11, 12, 13]
    assert snapshot_table.read(0).count() == 4


def test_log_table_writes_are_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 1, 1, 0):
        LogTable(spark, str(tmp_path)).write(batch_id, spark.range(2))
    assert LogTable(spark, str(tmp_path)).read().count() == 4


def test_keyed_table_matches_reference_dict_across_compactions_and_replays(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {"a": -1, "b": -1, None: -1}
    keyed_table.start_from(table(spark, expected.items(), "key string, value int"))
    batches = [
        ([None, "c"], ["a"]),
        (["a"], ["c"]),
        ([], [None, "x"]),
        ([], []),
        ([None], ["b"]),
    ]
    for batch_id, (upserted_keys, deleted_keys) in enumerate(batches):
        rows = [
            (key, batch_id, key in deleted_keys) for key in upserted_keys + deleted_keys
        ]
        batch_df = table(
            spark, rows, f"key string, value int, {DELETED_COLUMN} boolean"
        )
        keyed_table.merge(batch_id, batch_df)
        keyed_table.merge(batch_id, batch_df.withColumn("value", F.lit(99)))
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
        expected.update(dict.fromkeys(upserted_keys, batch_id))
        assert collect_multiset(keyed_table.read()) == dict.fromkeys(
            expected.items(), 1
        )


def test_materialise_writes_under_shared_root(spark):
    materialised_df = workspace.materialise(spark.range(3))
    assert materialised_df.count() == 3
    root = workspace.get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialised_df.inputFiles())


def test_scratch_space_deletes_only_its_own_tables_on_release_and_exit(spark, tmp_path):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    with workspace.ScratchSpace() as scratch:
        released_df = scratch.materialise(source_df)
        retained_df = scratch.materialise(source_df)
        scratch.release(released_df, source_df)
        assert [exists_on_disk(df) for df in (released_df, retained_df, source_df)] == [
            False,
            True,
            True,
        ]
    assert [exists_on_disk(df) for df in (retained_df, source_df)] == [False, True]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(fake_session)
    fake_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.get_shared_root(fake_session) == "hdfs:///shared"
