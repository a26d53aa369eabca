"""Tests for the formats, defect rates and partition independence of synthetic and corrupted data."""

import re
from collections import Counter
from datetime import date

import pytest

from musterbook.plans import dirty_data
from musterbook.run import DEFAULT_AS_OF
from musterbook.schemas import RAW_COLUMNS
from musterbook.sources.csv_files import read_export_csv
from musterbook.sources.synthetic import generate_roster
from tests import awkward_tables
from tests.support import (
    collect_multiset,
    collect_by_key,
    is_within_five_sigma,
    read_parquet_rows,
)

NOISE_JOBS = [
    dirty_data.noise_money,
    dirty_data.noise_email,
    dirty_data.noise_future_date,
    dirty_data.noise_case,
    dirty_data.noise_duplicate_key,
    dirty_data.noise_nulls,
]


@pytest.fixture(params=["typical_dir", "awkward_dir", "empty_dir"])
def beside_input(request, spark):
    """Return a function that runs a job and pairs each stored row with its single output row."""
    data_dir = request.getfixturevalue(request.param)

    def run(job):
        stored_rows = read_parquet_rows(data_dir, "roster_stored")
        output_by_id = collect_by_key(job(spark, data_dir), "employee_id")
        assert len(output_by_id) == len(stored_rows)
        return [(row, output_by_id[row["employee_id"]]) for row in stored_rows]

    return run


def assert_distribution(values, weights):
    counts = Counter(values)
    total = sum(weights.values())
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        assert is_within_five_sigma(
            counts[value], counts.total() * weight / total
        ), value


def assert_rate(events, rate):
    assert_distribution(events, {True: rate, False: 1 - rate})


def test_noise_money_uses_four_formats_uniformly(beside_input):
    formats = {"plain": "{}", "dollar": "${}", "comma": "{:,}", "both": "${:,}"}
    pairs = beside_input(dirty_data.noise_money)
    for stored, output in pairs:
        if stored["salary"] is None:
            assert output[1:] == (None, None, None)
        else:
            assert output.amount == int(abs(stored["salary"]))
            assert output.salary_text == formats[output.text_form].format(output.amount)
    assert_distribution(
        (output.text_form for _, output in pairs if output.text_form),
        dict.fromkeys(formats, 1),
    )


def test_noise_email_corrupts_one_third_of_emails(beside_input):
    pairs = beside_input(dirty_data.noise_email)
    for stored, output in pairs:
        first = stored["first_name"].lower()
        last = stored["last_name"].lower()
        domain = (output.noisy_email or "").rpartition("@")[2]
        assert output.noisy_email == {
            "dotted": f"{first}.{last}@{domain}",
            "initial": f"{first[:1]}{last}@{domain}",
            "no_at": first + last,
            "no_tld": f"{first}@{last}",
        }.get(output.email_form)
    weights = {"dotted": 3, "initial": 3, "no_at": 1, "no_tld": 1, "missing": 1}
    assert_distribution((output.email_form for _, output in pairs), weights)


def test_noise_future_date_shifts_five_percent_of_hire_dates(beside_input):
    pairs = beside_input(dirty_data.noise_future_date)
    for stored, output in pairs:
        assert output.hire_date == stored["hire_date"]
        if output.is_moved:
            assert 30 <= (output.noisy_hire_date - DEFAULT_AS_OF).days <= 730
        else:
            assert output.noisy_hire_date == output.hire_date
    assert_rate((output.is_moved for _, output in pairs), 0.05)


def test_noise_case_varies_first_and_last_names_independently(beside_input):
    def capitalise(name):
        return name[:1].upper() + name[1:].lower()

    formatters = {
        "lower": str.lower,
        "upper": str.upper,
        "proper": capitalise,
        "same": str,
    }
    pairs = beside_input(dirty_data.noise_case)
    for stored, output in pairs:
        assert output.noisy_first_name == formatters[output.first_form](
            stored["first_name"]
        )
        assert output.noisy_last_name == formatters[output.last_form](
            stored["last_name"]
        )
    joint_weights = {(first, last): 1 for first in formatters for last in formatters}
    assert_distribution(
        ((output.first_form, output.last_form) for _, output in pairs), joint_weights
    )


def test_noise_duplicate_key_reuses_lower_ids_of_unchanged_rows(beside_input):
    pairs = beside_input(dirty_data.noise_duplicate_key)
    id_map = {output.employee_id: output.noisy_id for _, output in pairs}
    assert all(output.email == stored["email"] for stored, output in pairs)
    assert all(
        id_map[noisy_id] == noisy_id <= original_id
        for original_id, noisy_id in id_map.items()
    )
    assert all(count <= 20 for count in Counter(id_map.values()).values())
    assert_rate(
        (original_id != noisy_id for original_id, noisy_id in id_map.items()), 0.03
    )


def test_noise_nulls_injects_nulls_at_expected_rates(beside_input):
    pairs = beside_input(dirty_data.noise_nulls)
    for column, rate in {"manager_id": 0.05, "address": 0.03, "zip_code": 0.02}.items():
        assert all(output[column] in (None, stored[column]) for stored, output in pairs)
        assert_rate(
            (
                output[column] is None
                for stored, output in pairs
                if stored[column] is not None
            ),
            rate,
        )


@pytest.mark.parametrize("job", NOISE_JOBS)
def test_noise_depends_on_seed_but_not_file_layout(spark, awkward_dir, tmp_path, job):
    stored_rows = read_parquet_rows(awkward_dir, "roster_stored")
    shuffled_dir = awkward_tables.write_shuffled(tmp_path, "roster_stored", stored_rows)
    baseline = collect_multiset(job(spark, awkward_dir))
    assert baseline == collect_multiset(job(spark, shuffled_dir))
    assert baseline != collect_multiset(job(spark, awkward_dir, seed=7))


@pytest.fixture(scope="module")
def generated(spark):
    return generate_roster(spark, 30_000, DEFAULT_AS_OF).collect()


def test_generated_defects_match_expected_rates(generated):
    original_ids = {
        row.employee_id
        for row in generated
        if int(row.employee_id) == 1001 + row.row_no
    }
    assert all(row.employee_id in original_ids for row in generated)
    assert all(int(row.employee_id) <= 1001 + row.row_no for row in generated)
    assert is_within_five_sigma(
        len(generated) - len(original_ids), 0.03 * len(generated)
    )
    null_rates = {"manager_id": 0.05, "address": 0.03, "zip_code": 0.02, "email": 1 / 9}
    for column in RAW_COLUMNS:
        assert_rate(
            (row[column] is None for row in generated), null_rates.get(column, 0)
        )
    assert_rate((row.hire_date > str(DEFAULT_AS_OF) for row in generated), 0.05)
    assert_rate(
        (bool(re.search(r"@.+\.", row.email or "")) for row in generated), 2 / 3
    )
    format_weights = dict.fromkeys(["", "$", ",", "$,"], 1)
    assert_distribution(
        (re.sub("[0-9]", "", row.salary) for row in generated), format_weights
    )


def test_generated_values_are_within_expected_ranges(generated):
    for row in generated:
        days_ahead = (date.fromisoformat(row.hire_date) - DEFAULT_AS_OF).days
        assert 30 <= days_ahead <= 730 or -20 * 365.25 <= days_ahead <= 0
        assert (
            20
            <= (DEFAULT_AS_OF - date.fromisoformat(row.birth_date)).days // 365.25
            <= 60
        )
        assert 35_000 <= int(re.sub("[$,]", "", row.salary)) <= 150_000
        assert 1001 <= int(row.manager_id or 1001) <= 1029
        assert re.fullmatch("[A-Z]{2}", row.state)
    for column, cardinality in {"department": 7, "job_title": 10, "status": 6}.items():
        values = [row[column] for row in generated]
        assert len(set(values)) == cardinality
        assert_distribution(values, dict.fromkeys(values, 1))


def test_generated_rows_are_independent_of_roster_size(spark, generated):
    assert generate_roster(spark, 500, DEFAULT_AS_OF).collect() == generated[:500]


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_synth_roster_writes_csv_export(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    out_dir = str(tmp_path / "csv")
    rows = collect_multiset(
        dirty_data.synth_roster(spark, data_dir, out_dir).select(*RAW_COLUMNS)
    )
    assert rows.total() == len(read_parquet_rows(data_dir, "roster_raw"))
    assert (
        collect_multiset(read_export_csv(spark, out_dir).select(*RAW_COLUMNS)) == rows
    )
