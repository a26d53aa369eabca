"""Tests for text signals and holdout-validated quality cutoffs. All texts are synthetic."""

import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from musterbook.llm import jobs, jobs_sql
from musterbook.llm.quality_rules import (
    POOLED_STRATUM,
    binomial_cdf,
    apply_quality_rules,
)
from musterbook.llm.text_signals import compute_text_signals
from tests.llm.support import corpus, create_labels_df, words
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    read_parquet_rows,
    table,
)


def assert_counts_match_sql(quality_df, data_dir):
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]), jobs_sql.TEXT_COUNTS_SQL, data_dir
    )


def generate_text_with_symbols(symbol_ratio, seed):
    return " ".join(
        word + "#" * (i < 100 * symbol_ratio) for i, word in enumerate(words(100, seed))
    )


def evaluate_quality_by_group(spark, groups):
    """Return quality results by group name. Each group is (language, label, symbol ratios)."""
    entries = [
        (name, *group[:2], ratio)
        for name, group in groups.items()
        for ratio in group[2]
    ]
    docs = [
        (n, generate_text_with_symbols(ratio, n), lang)
        for n, (_, lang, _, ratio) in enumerate(entries)
    ]
    labels_df = create_labels_df(
        spark, "quality", [label for _, _, label, _ in entries]
    )
    quality_df = apply_quality_rules(
        table(spark, docs, "doc_id long, text string, lang string"), labels_df
    )
    rows_by_group = {name: [] for name in groups}
    for row in quality_df.collect():
        rows_by_group[entries[row.doc_id][0]].append(row)
    return rows_by_group


def compute_retention_rate(rows):
    return sum(row.kept for row in rows) / len(rows)


def test_counts_match_sql_and_low_quality_documents_are_rejected(spark, typical_dir):
    quality_df = jobs.quality_rules(spark, typical_dir)
    assert_counts_match_sql(quality_df, typical_dir)
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(typical_dir, "labels")
    }
    rows = quality_df.where("NOT base_failed").collect()
    assert (
        compute_retention_rate([row for row in rows if labels.get(row.doc_id) == 1])
        >= 0.99
    )
    assert (
        compute_retention_rate([row for row in rows if labels.get(row.doc_id) == 0])
        <= 0.25
    )


def test_counts_match_sql_for_edge_case_texts(spark, tmp_path):
    rng = random.Random(4)
    fragments = [*"aab  \n\n\t\r\x0b\x0c\x1c\xa0#<é", "a b ", "\N{GRINNING FACE}"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 30, 300]))) for _ in range(200)
    ]
    texts += [None, "", "a a a", "a a a a", "ab c d a bc d", "x " * 30_000]
    docs_df = corpus(spark, texts).withColumn("lang", F.lit("en"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_labels_df(spark, "quality", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_counts_match_sql(jobs.quality_rules(spark, str(tmp_path)), tmp_path)


def test_plan_splits_text_once_and_has_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        compute_text_signals(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
        )
    )
    assert (plan.count("array_remove(split("), plan.count("xxhash64")) == (1, 1)
    assert "Exchange" not in plan
    plan += get_physical_plan(jobs.quality_rules(spark, small_dir))
    assert not re.search("Python|Arrow|Pandas", plan)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 59),
        (3, 100),
        (5, 100),
        (100, 100),
        (120, 3_000),
        (170, 3_000),
    ]
    df = table(spark, [*cases, (5 * 10**8, 10**10)], "hits long, trials long")
    cdf = binomial_cdf(F.col("hits"), F.col("trials"), 0.05)
    *small_n_cdfs, large_n_cdf = (row[0] for row in df.select(cdf).collect())
    expected = [
        float(
            Fraction(sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    assert small_n_cdfs == pytest.approx(expected, rel=1e-10)
    assert large_n_cdf == pytest.approx(0.5, abs=1e-4)


def test_each_stratum_uses_only_holdout_validated_cutoffs(spark):
    rows_by_group = evaluate_quality_by_group(
        spark,
        {
            "plain": ("en", 1, [0] * 300),
            "plain junk": ("en", 0, [0.3] * 40),
            "marked up": ("md", 1, [0.3] * 300),
            "marked up junk": ("md", 0, [0.9] * 40),
            # A cutoff here would improve accuracy but reject 10% of the high-quality documents.
            "mixed": ("xx", 1, [0] * 270 + [0.5] * 30),
            "mixed junk": ("xx", 0, [0.5] * 300),
            "rare": ("yy", 1, [0] * 20),
            "rare junk": (None, 0, [0.9] * 20),
        },
    )
    assert {
        name: compute_retention_rate(rows) for name, rows in rows_by_group.items()
    } == {
        **dict.fromkeys(
            ["plain", "marked up", "mixed", "mixed junk", "rare", "rare junk"], 1
        ),
        **dict.fromkeys(["plain junk", "marked up junk"], 0),
    }
    rejected_row = rows_by_group["marked up junk"][0]
    assert (
        rejected_row.failed_rules,
        0.3 < rejected_row.cutoffs["symbols"] <= 0.9,
    ) == (["symbols"], True)
    assert rejected_row.p_value <= 0.05 / 4
    assert {
        row.stratum for row in rows_by_group["rare"] + rows_by_group["rare junk"]
    } == {POOLED_STRATUM}
