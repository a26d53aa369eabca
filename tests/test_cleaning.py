"""Record-level tests for the load and repair operators. All personal data is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from musterbook.operators import cleaning, outcomes, views
from musterbook.operators.constraints import conform_to_schema
from musterbook.operators.merge import prepare_incoming_rows, upsert
from musterbook.operators.repair import repair
from musterbook.operators.validation import REASON, validate_records, strict_rules
from musterbook.run import Run
from musterbook.schemas import BRIEF_COLUMNS, CLEAN_TABLE, RAW_COLUMNS
from musterbook.sources.tables import read_export, read_stored
from tests.support import collect_multiset, collect_by_key, export, record

RUN_AT = datetime(2026, 3, 24, 10)
AS_OF = RUN_AT.date()


def test_valid_record_is_cast_and_enriched(spark):
    assert cleaning.clean_export(export(spark, record()), AS_OF).first().asDict() == {
        **record(),
        "row_seq": 1,
        "employee_id": 7,
        "first_name": "Ines",
        "last_name": "Halvort",
        "full_name": "Ines Halvort",
        "email": "ines.halvort@firm.example",
        "email_domain": "firm.example",
        "hire_date": date(2020, 1, 15),
        "salary": Decimal(75000),
        "salary_band": "Mid",
        "manager_id": 3,
        "birth_date": date(1990, 5, 15),
        "age": 35,
        "tenure_years": Decimal("6.2"),
        "status": "Active",
    }


@pytest.mark.parametrize(
    ("changes", "reason", "strict_reason"),
    [
        ({"email": "", "hire_date": "2030-01-01"}, "Missing required field", None),
        ({"email": "ines@firm", "hire_date": "2030-01-01"}, "Invalid email", None),
        ({"email": " ines@firm.example", "employee_id": "X9"}, "Invalid email", None),
        ({"hire_date": "2026-03-25"}, "Future hire_date", None),
        (
            {"hire_date": "2026-03-24", "first_name": " ", "birth_date": None},
            None,
            None,
        ),
        ({"employee_id": "X9", "hire_date": "n/a"}, None, "Unreadable id"),
        ({"hire_date": "2020-1-5"}, None, "Unreadable hire_date"),
        ({"birth_date": "2020-01-16"}, None, "Born after hire"),
    ],
)
def test_reject_reason_is_first_failed_rule(spark, changes, reason, strict_reason):
    raw_df = export(spark, record(**changes))
    assert validate_records(raw_df, AS_OF).first()[REASON] == reason
    assert validate_records(raw_df, AS_OF, strict_rules()).first()[REASON] == (
        reason or strict_reason
    )


def test_deduplication_keeps_first_record_per_raw_id(spark):
    ids = ["5", "1", "01", None, ""]
    raw_df = export(
        spark, record(employee_id="5", email="x"), *(record(employee_id=n) for n in ids)
    )
    validated_df = cleaning.screen(raw_df, AS_OF)
    clean_df = cleaning.clean_rows(validated_df, AS_OF).select("row_seq", "employee_id")
    assert sorted(clean_df.collect()) == [(3, 1), (4, 1)]
    assert sorted(
        cleaning.get_rejected_records(validated_df).drop("raw_data").collect()
    ) == [
        (1, "5", "Invalid email"),
        (5, None, "Missing required field"),
    ]


def test_rejected_record_preserves_raw_data_and_validation_flags(spark):
    raw_df = export(spark, record(email=None, address='1 "Mill"\nLané'))
    expected_fields = {
        **record(address='1 "Mill"\nLané'),
        "_hire_future": False,
        "_missing_required": True,
        "_reject_reason": "Missing required field",
    }
    del expected_fields["email"]
    raw_json = (
        cleaning.get_rejected_records(validate_records(raw_df, AS_OF)).first().raw_data
    )
    assert raw_json == json.dumps(
        expected_fields, separators=(",", ":"), ensure_ascii=False
    )


def test_cleaning_is_independent_of_partitioning(spark, awkward_dir):
    raw_df = read_export(spark, awkward_dir)
    repartitioned_df = raw_df.repartition(13).sortWithinPartitions("email")
    assert collect_multiset(
        cleaning.clean_export(repartitioned_df, AS_OF)
    ) == collect_multiset(cleaning.clean_export(raw_df, AS_OF))


def test_summaries_are_sorted(spark):
    employees = [
        ("Stores", "60000"),
        ("Assembly", None),
        ("Assembly", "100"),
        (None, "100"),
    ]
    rows = (
        record(employee_id=str(n), department=d, salary=s)
        for n, (d, s) in enumerate(employees)
    )
    clean_df = cleaning.clean_export(export(spark, *rows), AS_OF)
    assert [
        row.headcount for row in views.summarise_departments(clean_df).collect()
    ] == [2, 1, 1]
    assert [row.avg_salary for row in views.summarise_bands(clean_df).collect()] == [
        100,
        60000,
        None,
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    clean_df = cleaning.clean_export(export(spark, record(status=None)), AS_OF)
    assert conform_to_schema(clean_df, CLEAN_TABLE, RUN_AT).first().status is None
    row = conform_to_schema(clean_df.drop("status"), CLEAN_TABLE, RUN_AT).first()
    assert (row.status, row.created_at, row.updated_at) == ("Active", RUN_AT, RUN_AT)


def test_upsert_is_idempotent(spark, awkward_dir):
    incoming_df = prepare_incoming_rows(
        cleaning.clean_export(read_export(spark, awkward_dir), AS_OF)
    )
    merged_df = upsert(read_stored(spark, awkward_dir), incoming_df, RUN_AT).drop(
        "outcome"
    )
    assert collect_multiset(
        upsert(merged_df, incoming_df, datetime(2026, 4, 1)).drop("outcome")
    ) == collect_multiset(merged_df)


def test_suggests_corrections_only_for_nulled_or_altered_values_in_accepted_rows(spark):
    raw_df = export(
        spark,
        record(
            employee_id="1.0", hire_date="01/15/2020", salary="75k", manager_id="none"
        ),
        record(employee_id="2", salary="75k", email=None),
        record(employee_id="3"),
    )
    assert sorted(outcomes.suggest_corrections(raw_df, AS_OF).collect()) == [
        (1, "employee_id", "nulled", "1.0", "1"),
        (1, "hire_date", "nulled", "01/15/2020", "2020-01-15"),
        (1, "salary", "altered", "75k", "75000.00"),
    ]


def test_control_totals_detect_missing_row(spark):
    raw_df = export(
        spark, record(), record(employee_id="8"), record(employee_id="9", email=None)
    )
    clean_df = cleaning.clean_export(raw_df, AS_OF).filter("employee_id = 7")
    rejected_df = cleaning.get_rejected_records(cleaning.screen(raw_df, AS_OF))
    assert sorted(
        outcomes.compute_control_totals(raw_df, clean_df, rejected_df, AS_OF).collect()
    ) == [
        ("clean", 2, 1, 150_000, 75_000, False),
        ("rejected", 1, 1, 75_000, 75_000, True),
    ]


def test_repair_keeps_active_employees_and_fills_missing_values(spark):
    raw_df = export(
        spark,
        record(employee_id="E1", email=None, salary="NULL", status=" Active"),
        record(employee_id="E2", email="broken", salary="80000"),
        record(employee_id="E3", status="inactive"),
    )
    repaired = collect_by_key(
        repair(raw_df.select(*BRIEF_COLUMNS), Run.at(RUN_AT)), "employee_id"
    )
    columns = (
        "email",
        "salary",
        "salary_band",
        "status",
        "experience_years",
        "is_valid",
    )
    assert {key: [row[name] for name in columns] for key, row in repaired.items()} == {
        "E1": ["unknown@company.com", 50_000, "Junior", "active", 6, True],
        "E2": ["broken", 80_000, "Mid", "active", 6, False],
    }


def test_raw_column_conversion_is_idempotent(spark, small_dir):
    converted_df = cleaning.convert_raw_columns(read_export(spark, small_dir))
    string_df = converted_df.selectExpr(
        "row_seq", *(f"string({name}) AS {name}" for name in RAW_COLUMNS)
    )
    assert collect_multiset(
        cleaning.convert_raw_columns(string_df)
    ) == collect_multiset(converted_df)
