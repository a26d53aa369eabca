"""Tests that evaluate models on holdout data. All generated rows are synthetic."""

import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from musterbook.learning.anomalies import unusual_records
from musterbook.learning.attrition import area_under_roc, termination_risk
from musterbook.learning.departments import impute_department
from musterbook.learning.matching import match_people
from musterbook.learning.pay import impute_salary
from musterbook.learning.rule_mining import suggest_validation_rules
from musterbook.learning.segments import workforce_segments
from musterbook.plans.steps import clean_table
from tests import awkward_tables
from tests.support import (
    collect_multiset,
    collect_by_key,
    record,
    read_report_metrics,
    read_parquet_rows,
    table,
)


def split(rows, key_col, label_col):
    """Return a list of training labels and a dict of holdout labels by key."""
    labelled_rows = [row for row in rows if row[label_col] is not None]
    holdout = {
        row[key_col]: row[label_col] for row in labelled_rows if row[key_col] % 5 == 0
    }
    return [row[label_col] for row in labelled_rows if row[key_col] % 5], holdout


def collect_predictions(df):
    return {key: row[-1] for key, row in collect_by_key(df, df.columns[0]).items()}


def test_impute_salary_halves_median_baseline_error(spark, typical_dir, tmp_path):
    train_labels, holdout = split(
        read_parquet_rows(typical_dir, "roster_stored"), "employee_id", "salary"
    )
    predictions = collect_predictions(impute_salary(spark, typical_dir, str(tmp_path)))
    baseline = median(train_labels)
    error = median(
        abs(predictions[key] - float(salary)) for key, salary in holdout.items()
    )
    assert error <= median(abs(baseline - salary) for salary in holdout.values()) / 2
    assert read_report_metrics(tmp_path)["median_error"] == pytest.approx(
        error, rel=0.02
    )


def test_impute_salary_error_is_stable_with_high_cardinality_titles(spark, tmp_path):
    def compute_median_error(num_titles):
        rng = random.Random(num_titles)
        base_salaries = [rng.uniform(30_000, 150_000) for _ in range(num_titles)]
        salaries = {
            n: round(base_salaries[n // 10] * rng.gauss(1, 0.02))
            for n in range(10 * num_titles)
        }
        stored_rows = [
            {
                "employee_id": n,
                "job_title": f"Title {n // 10}",
                "salary": Decimal(salary),
            }
            for n, salary in salaries.items()
        ]
        data_dir = awkward_tables.write(tmp_path, roster_stored=stored_rows)
        predictions = collect_predictions(impute_salary(spark, data_dir))
        return median(abs(salary - salaries[n]) for n, salary in predictions.items())

    low_cardinality_error = compute_median_error(900)
    high_cardinality_error = compute_median_error(3_000)
    assert high_cardinality_error == pytest.approx(low_cardinality_error, rel=0.15)
    assert high_cardinality_error < 2_000


def test_impute_department_beats_majority_class_baseline(spark, typical_dir, tmp_path):
    train_labels, holdout = split(
        read_parquet_rows(typical_dir, "roster_stored"), "employee_id", "department"
    )
    predictions = collect_predictions(
        impute_department(spark, typical_dir, str(tmp_path))
    )
    [(majority_class, _)] = Counter(train_labels).most_common(1)
    assert set(predictions.values()) <= set(train_labels)
    accuracy = mean(
        predictions[key] == department for key, department in holdout.items()
    )
    assert (
        accuracy
        >= mean(department == majority_class for department in holdout.values()) + 0.3
    )
    assert read_report_metrics(tmp_path)["accuracy"] == pytest.approx(accuracy)


def test_terminated_employees_get_higher_risk_scores(spark, typical_dir, tmp_path):
    _, holdout = split(
        read_parquet_rows(typical_dir, "roster_stored"), "employee_id", "status"
    )
    scores = collect_predictions(termination_risk(spark, typical_dir, str(tmp_path)))
    terminated_scores = [
        scores[key] for key, status in holdout.items() if status == "Terminated"
    ]
    retained_scores = [
        scores[key] for key, status in holdout.items() if status != "Terminated"
    ]
    assert np.greater.outer(terminated_scores, retained_scores).mean() >= 0.62
    assert all(0 <= score <= 1 for score in scores.values())
    assert read_report_metrics(tmp_path)["held_out_area_under_roc"] >= 0.62


def test_area_under_roc_counts_a_tie_as_half(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    scored_df = table(spark, rows, "score double, outcome boolean")
    assert area_under_roc(scored_df, "score", "outcome") == 0.875
    assert area_under_roc(scored_df.filter("outcome"), "score", "outcome") is None


def test_match_scores_agree_with_manual_labels(spark, typical_dir, tmp_path):
    _, holdout = split(
        read_parquet_rows(typical_dir, "pair_labels"), "pair_id", "same_person"
    )
    scores = collect_predictions(match_people(spark, typical_dir, str(tmp_path)))
    assert (
        mean((scores[key] >= 0.5) == is_match for key, is_match in holdout.items())
        >= 0.88
    )
    assert read_report_metrics(tmp_path)["held_out_rows"] == len(holdout)


@pytest.mark.parametrize(
    ("job", "label", "other_label"),
    [
        (impute_salary, "salary", Decimal(1)),
        (impute_department, "department", "Nowhere"),
        (termination_risk, "status", "Terminated"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, label, other_label
):
    stored_rows = read_parquet_rows(awkward_dir, "roster_stored")
    _, holdout = split(stored_rows, "employee_id", label)
    result_df = job(spark, awkward_dir)
    predictions = collect_predictions(result_df)
    assert collect_predictions(result_df.filter("is_holdout")).keys() == holdout.keys()
    assert predictions.keys() >= {
        row["employee_id"] for row in stored_rows if row[label] is None
    }
    assert all(
        isinstance(prediction, str) or math.isfinite(prediction)
        for prediction in predictions.values()
    )

    relabelled_rows = [
        row | {label: other_label}
        for row in stored_rows
        if row["employee_id"] in holdout
    ]
    unchanged_rows = [row for row in stored_rows if row["employee_id"] not in holdout]
    changed_dir = awkward_tables.write(
        tmp_path, roster_stored=relabelled_rows + unchanged_rows
    )
    expected = (
        predictions
        if job is impute_department
        else pytest.approx(predictions, rel=1e-5)
    )
    assert collect_predictions(job(spark, changed_dir)) == expected


def test_match_scores_are_symmetric_and_independent_of_holdout_labels(
    spark, awkward_dir, tmp_path
):
    pairs = read_parquet_rows(awkward_dir, "pair_labels")
    _, holdout = split(pairs, "pair_id", "same_person")
    for pair in pairs:
        pair.update(left_seq=pair["right_seq"], right_seq=pair["left_seq"])
        if pair["pair_id"] in holdout:
            pair["same_person"] = not pair["same_person"]
    raw_rows = read_parquet_rows(awkward_dir, "roster_raw")
    changed_dir = awkward_tables.write(tmp_path, roster_raw=raw_rows, pair_labels=pairs)
    scores = collect_predictions(match_people(spark, awkward_dir))
    assert scores.keys() == {
        *holdout,
        *(p["pair_id"] for p in pairs if p["same_person"] is None),
    }
    assert collect_predictions(match_people(spark, changed_dir)) == pytest.approx(
        scores, rel=1e-5
    )


def test_workforce_segments_form_six_compact_clusters_regardless_of_file_layout(
    spark, typical_dir, tmp_path
):
    stored_rows = read_parquet_rows(typical_dir, "roster_stored")
    complete_rows = [
        row for row in stored_rows if row["salary"] is not None and row["birth_date"]
    ]
    predictions = collect_predictions(
        workforce_segments(spark, typical_dir, str(tmp_path))
    )
    reported_sizes = {
        segment["segment_no"]: segment["size"]
        for segment in read_report_metrics(tmp_path)
    }
    assert reported_sizes == Counter(predictions.values())
    assert len(predictions) == len(complete_rows)
    segments = np.array([predictions[row["employee_id"]] for row in complete_rows])
    assert set(segments) == set(range(6))

    date_ordinals = [
        [row[column].toordinal() for row in complete_rows]
        for column in ("birth_date", "hire_date")
    ]
    features = np.array(
        [[row["salary"] for row in complete_rows], *date_ordinals], dtype=float
    ).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment_no].mean(axis=0) for segment_no in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2

    shuffled_dir = awkward_tables.write_shuffled(tmp_path, "roster_stored", stored_rows)
    assert collect_predictions(workforce_segments(spark, shuffled_dir)) == predictions


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng = random.Random(2)
    raw_rows = [
        record(row_seq=n, employee_id=str(n), salary=str(rng.randint(60_000, 90_000)))
        for n in range(200)
    ]
    raw_rows[10]["salary"], raw_rows[20]["state"], raw_rows[30]["city"] = (
        "6250",
        "BD",
        "Siwyke",
    )
    ranked_df = unusual_records(
        spark, awkward_tables.write(tmp_path, roster_raw=raw_rows)
    )
    assert collect_multiset(
        ranked_df.filter("unusual_rank <= 3").select("row_seq", "oddest_aspect")
    ).keys() == {
        (10, "pay for title"),
        (20, "state for city"),
        (30, "city for postal code"),
    }


def test_every_accepted_row_has_unique_anomaly_rank(spark, awkward_dir):
    ranked_rows = sorted(unusual_records(spark, awkward_dir).collect())
    accepted_by_seq = collect_by_key(clean_table(spark, awkward_dir), "row_seq")
    assert sorted(row.row_seq for row in ranked_rows) == sorted(accepted_by_seq)
    assert [row.unusual_rank for row in ranked_rows] == list(
        range(1, len(accepted_by_seq) + 1)
    )
    assert all(
        row.surprise >= next_row.surprise
        for row, next_row in zip(ranked_rows, ranked_rows[1:])
    )


def test_rules_are_inferred_from_stored_rows_and_evaluated_on_export(spark, tmp_path):
    def make_employee(n):
        location_fields = [{}, {"city": "Siwyke", "state": "BD"}][n % 2]
        date_fields = {
            "hire_date": date(2010 + n % 10, 1, 1),
            "birth_date": date(1970 + n % 20, 1, 1),
        }
        job_fields = {
            "manager_id": 3,
            "salary": Decimal(60_000 + n),
            "status": "Active",
        }
        return record(employee_id=n, **location_fields, **date_fields, **job_fields)

    violations = [
        {"state": "BD"},
        {"zip_code": "501"},
        {"status": "actve"},
        {"salary": "6250"},
    ]
    violations += [
        {"birth_date": "2021-01-01"},
        {"hire_date": "n/a"},
        {"first_name": "Inesita"},
    ]
    raw_rows = [
        record(row_seq=n, **violation) for n, violation in enumerate(violations)
    ]
    stored_rows = [make_employee(n) for n in range(200)]
    data_dir = awkward_tables.write(
        tmp_path, roster_raw=raw_rows, roster_stored=stored_rows
    )
    rules_df = suggest_validation_rules(spark, data_dir)
    assert collect_multiset(
        rules_df.select("column_name", "rule", "export_violations")
    ).keys() >= {
        ("state", "follows from city", 1),
        ("zip_code", 'has one of the shapes ["99999"]', 1),
        ("status", 'is one of ["Active"]', 1),
        ("salary", "is from 30000 through 120394", 1),
        ("hire_date", "is after birth_date", 1),
        ("hire_date", "is present and readable", 1),
        ("first_name", "has at most 4 characters", 1),
        ("employee_id", "is not repeated", 6),
    }
    assert rules_df.filter(
        "column_name = 'city' AND rule = 'follows from zip_code'"
    ).isEmpty()


def test_rules_list_allowed_values_and_formats_without_truncation(spark, tmp_path):
    stored_rows = [
        {"employee_id": n, "job_title": f"Title {n % 150}", "city": "x" * (1 + n % 8)}
        for n in range(600)
    ]
    rules_df = suggest_validation_rules(
        spark, awkward_tables.write(tmp_path, roster_stored=stored_rows)
    )
    item_counts = {
        (row.column_name, row.rule_kind): row.rule.count(",") + 1
        for row in rules_df.collect()
    }
    assert (
        item_counts["job_title", "allowed_values"],
        item_counts["city", "format"],
    ) == (150, 8)


@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize(
    "job",
    [
        impute_salary,
        impute_department,
        termination_risk,
        match_people,
        workforce_segments,
        unusual_records,
        suggest_validation_rules,
    ],
)
def test_jobs_handle_empty_and_single_row_input(spark, tmp_path, job, rows):
    tables = {
        name: records[:rows]
        for name, records in awkward_tables.generate_tables().items()
    }
    assert len(job(spark, awkward_tables.write(tmp_path, **tables)).collect()) <= rows
