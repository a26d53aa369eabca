"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from musterbook.operators.similarity import _find_similar_texts
from musterbook.plans import (
    changes,
    checks,
    dirty_data,
    estimates,
    files,
    identities,
    loads,
    organisation,
    quality,
    reports,
    steps,
)
from tests.support import get_physical_plan, settings, table


def shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_cleaning_scans_once_and_partially_deduplicates_before_single_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(steps.clean_table(spark, small_dir))
    assert (shuffles(plan), plan.count("FileScan")) == (1, 1)
    assert re.search("WindowGroupLimit.*Partial", plan.partition("Exchange ")[2])


@pytest.mark.parametrize(
    ("job", "scans", "most_shuffles"),
    [
        (loads.load_clean_table, 1, 1),
        (loads.gated_load, 2, 5),
        (files.file_header_audit, 1, 5),
        (estimates.audit_sample, 2, 4),
        (reports.salary_outliers, 3, 7),
        (identities.similar_people, 1, 24),
    ],
)
def test_total_input_scans_and_shuffles_stay_within_budget(
    spark, small_dir, monkeypatch, job, scans, most_shuffles
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(self, *args, **kwargs):
        plans.append(get_physical_plan(self._df))
        original_write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(get_physical_plan(job(spark, small_dir)))
    assert sum(plan.count(small_dir) for plan in plans) == scans
    assert sum(map(shuffles, plans)) <= most_shuffles


def test_primary_key_check_prunes_unused_columns(spark, small_dir):
    scan = get_physical_plan(checks.check_primary_key(spark, small_dir)).partition(
        "FileScan"
    )[2]
    assert "email" in scan
    assert not re.search("address|salary|birth_date", scan)


def test_top_earners_are_limited_before_the_shuffle(spark, small_dir):
    before_shuffle = get_physical_plan(reports.top_earners(spark, small_dir)).partition(
        "Exchange "
    )[2]
    assert "WindowGroupLimit" in before_shuffle
    assert "EqualTo(status,Active)" in before_shuffle


def test_csv_files_are_parsed_without_a_shuffle(spark, small_dir):
    assert shuffles(get_physical_plan(files.read_csv_files(spark, small_dir))) == 0


def test_lookups_use_partition_pruning_and_predicate_pushdown(spark, small_dir):
    lookups = {
        "both": (F.col("salary_band") == "Mid") & (F.col("department") == "Treasury")
    }
    plan = get_physical_plan(files.lookup_layout(spark, small_dir, lookups=lookups))
    assert re.search(r"PartitionFilters: \[[^]]*= Mid", plan)
    assert "EqualTo(department,Treasury)" in plan


def test_signatures_are_never_broadcast(spark):
    texts_df = table(
        spark, [(1, "ines", True)], "block int, text string, is_crowded boolean"
    )
    assert "SortMergeJoin [signature" in get_physical_plan(
        _find_similar_texts(texts_df)
    )


@pytest.mark.parametrize(
    "job",
    [
        changes.pay_changes,
        changes.snapshot_diff,
        estimates.audit_sample,
        files.file_header_audit,
        organisation.manager_span,
        reports.salary_outliers,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert not re.search("EvalPython|CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "job", [steps.clean_table, dirty_data.synth_roster, quality.salvageable_values]
)
def test_codegen_stays_under_jit_method_size_limit(spark, small_dir, capsys, job):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        job(spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
