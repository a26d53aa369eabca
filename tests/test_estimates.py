"""Tests that estimates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from musterbook.operators.sketches import BloomFilterTable, find_frequent_values
from musterbook.plans import estimates
from musterbook.plans.common_sql import as_money
from musterbook.schemas import RAW_COLUMNS
from tests import awkward_tables
from tests.support import (
    collect_multiset,
    collect_by_key,
    connect_duckdb,
    is_within_five_sigma,
    read_parquet_rows,
)


@pytest.fixture(params=["typical_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    raw_rows = read_parquet_rows(data_dir, "roster_raw")
    profiles = collect_by_key(
        estimates.approx_distinct_profile(spark, data_dir), "column_name"
    )
    assert profiles.keys() == set(RAW_COLUMNS)
    for column, profile in profiles.items():
        values = [row[column] for row in raw_rows if row[column] is not None]
        assert profile.filled_rows == len(values)
        assert is_within_tolerance(profile.distinct_estimate, len(set(values)))


def test_salary_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sorted_salaries_sql = f"""
        SELECT nullif(department, ''), list(pay ORDER BY pay)
        FROM (SELECT department, {as_money("salary")} AS pay FROM roster_raw)
        WHERE pay IS NOT NULL GROUP BY 1"""
    salaries_by_department = dict(
        connect_duckdb(data_dir).sql(sorted_salaries_sql).fetchall()
    )
    quantiles = estimates.approx_salary_quantiles(spark, data_dir).collect()
    expected_keys = Counter(
        (department, pct)
        for department in salaries_by_department
        for pct in (10, 50, 90, 99)
    )
    assert Counter(row[:2] for row in quantiles) == expected_keys
    for department, pct, count, estimate in quantiles:
        salaries = salaries_by_department[department]
        tolerance = count / 100 + 1
        min_rank = bisect_left(salaries, estimate) + 1
        max_rank = bisect_right(salaries, estimate)
        assert count == len(salaries)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_daily_and_rolling_changed_employee_counts_are_within_tolerance(
    spark, data_dir
):
    ids_by_day = defaultdict(set)
    for change in read_parquet_rows(data_dir, "roster_changes"):
        ids_by_day[change["changed_at"].date()].add(change["employee_id"])
    actual = collect_by_key(
        estimates.approx_changed_employees(spark, data_dir), "change_day"
    )
    assert actual.keys() == ids_by_day.keys()
    for day, row in actual.items():
        window_ids = set().union(
            *(ids_by_day[day - timedelta(offset)] for offset in range(30))
        )
        assert is_within_tolerance(row.day_estimate, len(ids_by_day[day]))
        assert is_within_tolerance(row.window_estimate, len(window_ids))


def test_frequent_keys_finds_all_heavy_hitters(spark, data_dir):
    raw_rows = read_parquet_rows(data_dir, "roster_raw")
    cells = (
        (column, row[column])
        for row in raw_rows
        for column in estimates.KEY_LIKE_COLUMNS
    )
    exact_counts = Counter(cell for cell in cells if cell[1] is not None)
    approx_counts = {
        row[:2]: row[2] for row in estimates.frequent_keys(spark, data_dir).collect()
    }
    assert {
        cell for cell, count in exact_counts.items() if count > len(raw_rows) / 500
    } <= approx_counts.keys()
    for cell, estimate in approx_counts.items():
        assert (
            abs(estimate - exact_counts[cell])
            <= len(raw_rows) / 1000
            <= exact_counts[cell]
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 499 = 0 THEN 'often' WHEN id % 1001 = 0 THEN 'seldom' ELSE hex(id) END"
    df = spark.range(0, 300_000, numPartitions=3).selectExpr(f"{key_expr} AS key")
    [(_, frequent_value, estimate)] = find_frequent_values(
        df, ["key"], 0.0015
    ).collect()
    assert frequent_value == "often"
    assert abs(estimate - 602) <= 300


def test_known_email_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    def normalise_email(row):
        return (row["email"] or "").strip(" ").lower()

    known_emails = set(
        map(normalise_email, read_parquet_rows(data_dir, "roster_stored"))
    )
    emails = {
        row["row_seq"]: normalise_email(row)
        for row in read_parquet_rows(data_dir, "roster_raw")
        if normalise_email(row)
    }
    actual = collect_by_key(estimates.known_email_screen(spark, data_dir), "row_seq")
    assert actual.keys() == emails.keys()
    positives = {
        emails[row_seq] for row_seq, row in actual.items() if row.maybe_known
    } | known_emails
    assert all(
        actual[row_seq].maybe_known is (email in positives)
        for row_seq, email in emails.items()
    )
    assert (
        len(positives - known_emails)
        <= 0.02 * len(set(emails.values()) - known_emails) + 5
    )


def test_bloom_filter_results_match_with_and_without_broadcast(spark):
    id_col, probe_df = F.col("id"), spark.range(2000)
    bloom_filter = BloomFilterTable.of(spark.range(1000), id_col)
    non_broadcast_df = bloom_filter.screen(probe_df, id_col, "id", broadcast_rows=0)
    assert collect_multiset(non_broadcast_df) == collect_multiset(
        bloom_filter.screen(probe_df, id_col, "id")
    )


def test_audit_sample_draws_unbiased_five_percent_per_stratum(
    spark, data_dir, tmp_path
):
    stored_rows = read_parquet_rows(data_dir, "roster_stored")
    strata = {
        row["employee_id"]: (row["department"], row["status"]) for row in stored_rows
    }
    sizes = Counter(strata.values())
    quotas = {stratum: math.ceil(size / 20) for stratum, size in sizes.items()}
    sample = collect_by_key(estimates.audit_sample(spark, data_dir), "employee_id")
    assert Counter(strata[key] for key in sample) == quotas
    assert all(
        row[1:] == (*strata[key], sizes[strata[key]]) for key, row in sample.items()
    )

    lower_half = sorted(strata)[: len(strata) // 2]
    expected = sum(quotas[strata[key]] / sizes[strata[key]] for key in lower_half)
    assert is_within_five_sigma(len(sample.keys() & lower_half), expected)

    shuffled_dir = awkward_tables.write_shuffled(tmp_path, "roster_stored", stored_rows)
    assert (
        collect_by_key(estimates.audit_sample(spark, shuffled_dir), "employee_id")
        == sample
    )
