"""Tests for erasure, anonymisation and spelling standardisation. All personal data is synthetic."""

import json
from datetime import datetime

from musterbook.operators.spelling import TypoPolicy, standardise_values
from musterbook.plans.privacy import (
    QUASI_IDENTIFIERS,
    anonymous_extract,
    erase_employees,
)
from musterbook.plans.repairs import conform_spellings
from musterbook.schemas import CLEAN_COLUMNS
from musterbook.sources.versioned import SnapshotTable
from musterbook.workspace import Folder, get_shared_root
from tests import awkward_tables
from tests.support import collect_multiset, read_parquet_rows, table


def test_erasure_purges_three_tables_and_leaves_no_temporary_files(spark, tmp_path):
    def make_change(change_id, employee_id, change_kind, manager_id=None):
        return {
            "change_id": change_id,
            "employee_id": employee_id,
            "change_kind": change_kind,
        } | {
            "changed_at": datetime(2026, 1, change_id),
            "manager_id": manager_id,
        }

    erased_email_json = json.dumps({"email": " ANN@firm.example"})
    data_dir = awkward_tables.write(
        tmp_path,
        roster_stored=[
            {"employee_id": 1, "email": "ann@firm.example", "manager_id": 2},
            {"employee_id": 2, "email": "bo@firm.example", "manager_id": 1},
            {"employee_id": 3, "email": "cy@firm.example", "manager_id": 2},
        ],
        roster_changes=[
            *(make_change(1, 1, "upsert"), make_change(2, 1, "delete")),
            *(make_change(3, 2, "delete"), make_change(4, 2, "upsert", manager_id=1)),
        ],
        reject_log=[
            {"raw_employee_id": "01"},
            {"raw_employee_id": "pending", "raw_data": erased_email_json},
            {"raw_employee_id": "3", "raw_data": erased_email_json},
            {"raw_employee_id": "cut", "raw_data": erased_email_json[:-1]},
        ],
    )
    shared_root = Folder(spark, get_shared_root(spark))
    out_dir = str(tmp_path / "purged")
    paths_before = shared_root.glob("musterbook/*")
    receipts_df = erase_employees(spark, data_dir, out_dir)
    assert receipts_df.collect() == [(1, datetime(2026, 1, 2), 1, 2, 2, 2)]
    assert shared_root.glob("musterbook/*") == paths_before

    def read_remaining(name, *columns):
        return {
            tuple(row[column] for column in columns)
            for row in read_parquet_rows(out_dir, name)
        }

    assert read_remaining("roster_stored", "employee_id", "manager_id") == {
        (2, None),
        (3, 2),
    }
    assert read_remaining("roster_changes", "change_id", "manager_id") == {
        (3, None),
        (4, None),
    }
    assert read_remaining("reject_log", "raw_employee_id") == {("3",), ("cut",)}
    assert erase_employees(spark, out_dir).isEmpty()


def test_anonymous_extract_satisfies_k_anonymity(spark, small_dir, tmp_path):
    anonymous_extract(spark, small_dir, str(tmp_path), least_group=7)
    written_df = SnapshotTable(spark, str(tmp_path)).read()
    assert written_df.columns == [
        "mask_level",
        *QUASI_IDENTIFIERS,
        "status",
        "salary_band",
    ]
    group_sizes = collect_multiset(written_df.select("mask_level", *QUASI_IDENTIFIERS))
    assert min(group_sizes.values()) >= 7
    assert (
        0
        <= len(read_parquet_rows(small_dir, "roster_stored")) - group_sizes.total()
        < 7
    )


def test_variants_and_typos_map_to_most_frequent_spelling_without_chaining(spark):
    counts = {
        "Études": 8,
        " ÉTUDES": 1,
        "etudes": 3,
        "etude": 1,
        "Étudess": 1,
        " ": 2,
        None: 1,
    }
    counts |= {"Cook": 9, "cooks": 1, "cork": 1}
    values = [value for value, count in counts.items() for _ in range(count)]
    df = table(
        spark,
        [(n, v, v) for n, v in enumerate(values)],
        "n int, given string, v string",
    )
    standardised_df = standardise_values(df, ["v"], TypoPolicy(["v"], ratio=3), "n")
    assert dict(collect_multiset(standardised_df.select("given", "v")).keys()) == {
        **dict.fromkeys(["Études", " ÉTUDES", "etudes", "Étudess"], "Études"),
        **{"etude": "etudes", " ": " ", None: None},
        **{"Cook": "Cook", "cooks": "Cook", "cork": "cork"},
    }


def test_conform_spellings_writes_all_columns(spark, small_dir, tmp_path):
    result_df = conform_spellings(spark, small_dir, str(tmp_path))
    written_df = SnapshotTable(spark, str(tmp_path)).read()
    assert written_df.columns == ["row_seq", *CLEAN_COLUMNS]
    assert collect_multiset(written_df.select(result_df.columns)) == collect_multiset(
        result_df
    )
