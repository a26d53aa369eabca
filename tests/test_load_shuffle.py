"""Tests for the load's single shuffle: shuffle size and round-tripping of field values."""

import re

import pytest
from pyspark.sql import functions as F

from musterbook import loader
from musterbook.operators import cleaning
from musterbook.operators.lines import unpack_columns, pack_columns
from musterbook.operators.validation import ValidationRule, strict_rules
from musterbook.plans import loads
from musterbook.run import DEFAULT_RUN_AT, Run
from musterbook.schemas import CLEAN_TABLE, RAW_COLUMNS, REJECT_TABLE
from musterbook.sources.tables import read_export
from musterbook.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import collect_multiset, export, record, settings, table

JOBS = [loads.salary_band_summary, loads.strict_load, loads.load_stage_counts]

# Synthetic values that could be lost, altered or shifted when packed into a delimited string.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\x1f",
    "a\x1fb",
    "\0",
    'a,"b"\\',
    "a\r\nb",
    "null",
    "ß\U00010428",
]


@pytest.fixture
def staged_by(spark, typical_dir, monkeypatch):
    """Yield a function that runs a job with AQE disabled and returns its staged DataFrame."""
    staged_dfs = []
    original_write = loader.write_attempt

    def capture_and_write(df, *args):
        staged_dfs.append(df)
        return original_write(df, *args)

    def get_staged_df(job):
        job(spark, typical_dir)
        [staged_df] = staged_dfs
        return staged_df

    monkeypatch.setattr(loader, "write_attempt", capture_and_write)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield get_staged_df


def measure_shuffle_bytes(df):
    """Execute a plan with exactly one exchange and no join; return the shuffle bytes written."""
    node = df._jdf.queryExecution().executedPlan()
    assert re.findall("Exchange|Join", node.toString()) == ["Exchange"]
    node.execute().count()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleBytesWritten").value()


@pytest.mark.parametrize("job", JOBS)
def test_load_shuffles_fewer_bytes_than_unpacked_columns(
    spark, typical_dir, staged_by, job
):
    baseline_df = cleaning.deduplicate_with_counts(read_export(spark, typical_dir))
    assert (
        0
        < measure_shuffle_bytes(staged_by(job))
        < 0.7 * measure_shuffle_bytes(baseline_df)
    )


@pytest.mark.parametrize("job", JOBS)
def test_load_codegen_stays_under_jit_method_size_limit(staged_by, capsys, job):
    staged_by(job).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_pack_unpack_round_trip_preserves_bytes(spark):
    # Deliberately invalid UTF-8: Latin-1, each half of a two-byte character, and a lone surrogate.
    values = [b"caf\xe9", b"\xc3", b"\xa9", b"\xed\xa0\x80"]
    values += [None if text is None else text.encode() for text in EDGE_CASE_TEXTS]
    pairs = [(left, right) for left in values for right in values]
    binary_df = table(spark, pairs, "left binary, right binary")
    string_df = binary_df.selectExpr("*", "string(left) AS a", "string(right) AS b")
    unpacked_df = unpack_columns(
        pack_columns(string_df, ["a", "b"]).repartition(2), ["a", "b"]
    )
    actual_rows = unpacked_df.selectExpr(
        "left", "right", "binary(a)", "binary(b)"
    ).collect()
    assert len(actual_rows) == len(pairs)
    for left, right, *restored in actual_rows:
        assert restored == [left or None, right or None]


def test_load_matches_unpacked_cleaning_for_edge_case_records(spark):
    overrides = [{name: text} for name in RAW_COLUMNS for text in EDGE_CASE_TEXTS]
    overrides += [{"email": "invalid", **fields} for fields in overrides]
    overrides += [dict.fromkeys(RAW_COLUMNS[1:], text) for text in EDGE_CASE_TEXTS]
    records = [
        record(**{"employee_id": str(n), **fields})
        for n, fields in enumerate(overrides)
    ]
    raw_df = export(spark, *records, *reversed(records))
    raw_df = raw_df.select(*reversed(raw_df.columns), F.lit("").alias("clerk.note"))

    warehouse = Warehouse(spark)
    run = Run.at(DEFAULT_RUN_AT)
    loader.LoadPipeline(raw_df, warehouse, run).execute()
    screened_df = cleaning.screen(raw_df, run.as_of)
    for table_name, expected_df in (
        (CLEAN_TABLE, cleaning.clean_rows(screened_df, run.as_of)),
        (REJECT_TABLE, cleaning.get_rejected_records(screened_df)),
    ):
        assert collect_multiset(
            warehouse.read(table_name).select(expected_df.columns)
        ) == collect_multiset(expected_df)


def test_extra_rules_apply_to_raw_fields_of_first_record_per_id(spark, tmp_path):
    # Synthetic records, one with an embedded control character.
    overrides = [
        {"employee_id": "1", "city": "a\x1fb"},
        {"employee_id": "1", "zip_code": None},
        {"employee_id": "2", "zip_code": ""},
        {"employee_id": "3", "zip_code": " ", "birth_date": None, "status": None},
        {"employee_id": "x", "zip_code": None},
        {"employee_id": "4", "hire_date": "2020-1-5"},
        {"employee_id": "5", "birth_date": "2021-01-01"},
    ]
    raw_records = [record(row_seq=n, **fields) for n, fields in enumerate(overrides)]
    rules = [*strict_rules(), ValidationRule("No postal code", F.isnull("zip_code"))]
    data_dir = awkward_tables.write(tmp_path, roster_raw=raw_records)
    assert sorted(loads.strict_load(spark, data_dir, more_rules=rules).collect()) == [
        (0, None),
        (2, "No postal code"),
        (3, None),
        (4, "Unreadable id"),
        (5, "Unreadable hire_date"),
        (6, "Born after hire"),
    ]


def test_stage_counts_include_duplicates_and_blank_records(spark, tmp_path, empty_dir):
    blank = dict.fromkeys(RAW_COLUMNS)
    records = [record(employee_id=raw_id) for raw_id in ["1"] * 20 + ["01", None, ""]]
    records += [blank, {**blank, "employee_id": "2"}, record(employee_id="2")]
    raw_records = [{"row_seq": n, **fields} for n, fields in enumerate(records)]
    data_dir = awkward_tables.write(tmp_path, roster_raw=raw_records)
    assert loads.load_stage_counts(spark, data_dir).collect() == [(26, 4, 2, 2, 2)]
    assert loads.load_stage_counts(spark, empty_dir).collect() == [(0, 0, 0, 0, 0)]
