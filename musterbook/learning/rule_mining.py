"""Mine validation rules from the stored roster and evaluate a new export against them.

A rule is proposed if nearly all stored values satisfy it. Both tables are first aggregated to
value counts, and every rule is mined and evaluated on those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import shape_of
from musterbook.operators.cleaning import convert_raw_columns
from musterbook.operators.quantiles import nearest_rank_percentiles
from musterbook.operators.reshape import cells
from musterbook.operators.validation import empty_strings_to_null
from musterbook.schemas import RAW_COLUMNS
from musterbook.sources.tables import read_export, read_stored, select_as_strings
from musterbook.workspace import materialise

DATE_COLUMNS = ("birth_date", "hire_date")
DEPENDENT_COLUMNS = ("job_title", "department", "city", "state", "zip_code")

_SOURCE_COUNT_EXPRS = (
    "count_if(is_stored) AS stored",
    "count_if(NOT is_stored) AS exported",
)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds that a rule must meet to be proposed.

    A rule must cover at least ``min_support`` stored rows, with a violation rate of at most
    ``tolerance``. A value or format is allowed if it occurs more than once and with a frequency of
    at least ``common_share``. A rule therefore lists at most ``1 / common_share`` values.
    """

    min_support: int = 50
    tolerance: float = 0.01
    common_share: float = 0.001


def _build_violation_aggregates(violation_sql: str) -> list[Column]:
    """Build aggregates over value counts that total the checked and violating rows per source."""
    return [
        F.expr("sum(stored) AS stored_rows"),
        F.expr(f"sum(IF({violation_sql}, stored, 0)) AS stored_violations"),
        F.expr("sum(exported) AS export_rows"),
        F.expr(f"sum(IF({violation_sql}, exported, 0)) AS export_violations"),
    ]


def _to_rule_rows(
    violations_df: DataFrame, kind: str, description_sql: str
) -> DataFrame:
    return violations_df.selectExpr(
        f"'{kind}' AS rule_kind",
        "column_name",
        f"{description_sql} AS rule",
        "stored_rows",
        "stored_violations",
        "export_rows",
        "export_violations",
    )


def _with_column_stats(counts_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join ``stats_df``, which has one row per column name and so is safe to broadcast."""
    return counts_df.join(F.broadcast(stats_df), "column_name")


def _get_non_null_values(counts_df: DataFrame) -> DataFrame:
    """Return non-null value counts with the stored column's ``total`` and ``longest`` stats."""
    non_null_df = counts_df.filter("value IS NOT NULL")
    stored_by_column = non_null_df.filter("stored > 0").groupBy("column_name")
    stats_df = stored_by_column.agg(
        F.expr("sum(stored) AS total"), F.expr("max(length(value)) AS longest")
    )
    return _with_column_stats(non_null_df, materialise(stats_df))


def _mine_not_null_rules(counts_df: DataFrame) -> DataFrame:
    violations_df = counts_df.groupBy("column_name").agg(
        *_build_violation_aggregates("value IS NULL")
    )
    required_df = violations_df.filter("stored_violations = 0")
    return _to_rule_rows(required_df, "required", "'is present and readable'")


def _mine_uniqueness_rules(non_null_df: DataFrame) -> DataFrame:
    violations_df = non_null_df.groupBy("column_name").agg(
        F.expr("sum(stored) AS stored_rows"),
        F.expr("sum(greatest(stored - 1, 0)) AS stored_violations"),
        F.expr("sum(exported) AS export_rows"),
        F.expr("sum(greatest(exported - 1, 0)) AS export_violations"),
    )
    return _to_rule_rows(
        violations_df.filter("stored_violations = 0"), "unique", "'is not repeated'"
    )


def _mine_membership_rules(
    non_null_df: DataFrame, kind: str, description_prefix: str, min_frequency: float
) -> DataFrame:
    is_common = f"(stored > 1 AND stored >= total * {min_frequency})"
    allowed_values = F.expr(
        f"sort_array(collect_list(IF({is_common}, value, NULL))) AS allowed"
    )
    violations_df = non_null_df.groupBy("column_name").agg(
        allowed_values, *_build_violation_aggregates(f"NOT {is_common}")
    )
    return _to_rule_rows(
        violations_df, kind, f"concat('{description_prefix} ', to_json(allowed))"
    )


def _mine_format_rules(non_null_df: DataFrame, min_frequency: float) -> DataFrame:
    formats_df = non_null_df.groupBy(
        "column_name", "total", shape_of(F.col("value")).alias("value")
    ).agg(F.sum("stored").alias("stored"), F.sum("exported").alias("exported"))
    return _mine_membership_rules(
        formats_df, "format", "has one of the shapes", min_frequency
    )


def _mine_length_rules(non_null_df: DataFrame) -> DataFrame:
    violations_df = non_null_df.groupBy("column_name", "longest").agg(
        *_build_violation_aggregates("length(value) > longest")
    )
    return _to_rule_rows(
        violations_df, "length", "concat('has at most ', longest, ' characters')"
    )


def _mine_range_rules(non_null_df: DataFrame) -> DataFrame:
    """Mine p1 to p99 ranges, widened by a factor for salary and by part of the span for dates."""
    is_salary = "column_name = 'salary'"
    numeric_sql = f"IF({is_salary}, floor(try_cast(value AS DOUBLE)), unix_date(try_cast(value AS DATE)))"
    numeric_df = non_null_df.filter(F.col("column_name").isin("salary", *DATE_COLUMNS))
    numeric_df = numeric_df.withColumn("number", F.expr(numeric_sql))
    bounds_df = nearest_rank_percentiles(
        numeric_df.filter("stored > 0"),
        ["column_name"],
        "number",
        {"p1": 1, "p99": 99},
        "stored",
    ).selectExpr(
        "column_name",
        f"IF({is_salary}, p1 DIV 2, p1 - (p99 - p1) DIV 4) AS low",
        f"IF({is_salary}, p99 * 2, p99 + (p99 - p1) DIV 4) AS high",
    )
    violations_df = _with_column_stats(numeric_df, bounds_df).groupBy(
        "column_name", "low", "high"
    )
    violations_df = violations_df.agg(
        *_build_violation_aggregates("number NOT BETWEEN low AND high")
    )
    low, high = (
        f"IF({is_salary}, string({bound}), string(date_from_unix_date(int({bound}))))"
        for bound in ("low", "high")
    )
    return _to_rule_rows(
        violations_df, "range", f"concat('is from ', {low}, ' through ', {high})"
    )


def _mine_date_order_rules(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mine rules that one date column is later than another. ISO dates are compared as strings."""
    grouped_pairs = _count_value_pairs(df, columns).groupBy("column_name", "other_name")
    violations_df = grouped_pairs.agg(*_build_violation_aggregates("value <= other"))
    return _to_rule_rows(violations_df, "order", "concat('is after ', other_name)")


def _mine_dependency_rules(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mine functional dependencies, such as postal code determining state.

    One stored row per determinant value only sets the expected value and does not count as
    support. Otherwise every column would trivially depend on any unique column.
    """
    group_cols = ("column_name", "other_name")
    violations_df = (
        _count_value_pairs(df, columns)
        .groupBy(*group_cols, "other")
        .agg(
            F.sum("stored").alias("stored"),
            F.sum("exported").alias("exported"),
            F.max(F.struct("stored", "value", "exported")).alias("usual"),
        )
        .filter("stored > 0")
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(stored - 1) AS stored_rows"),
            F.expr("sum(stored - usual.stored) AS stored_violations"),
            F.expr("sum(exported) AS export_rows"),
            F.expr("sum(exported - usual.exported) AS export_violations"),
        )
    )
    return _to_rule_rows(
        violations_df, "dependency", "concat('follows from ', other_name)"
    )


def _count_value_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count co-occurrences of ``value`` and ``other`` for every ordered pair of columns."""
    pair_structs_sql = ", ".join(
        f"named_struct('left_name', '{left}', 'left', {left},"
        f" 'right_name', '{right}', 'right', {right})"
        for left, right in combinations(columns, 2)
    )
    both_directions_sql = (
        "stack(2, left_name, left, right_name, right, right_name, right, left_name, left)"
        " AS (column_name, value, other_name, other)"
    )
    return (
        df.selectExpr("is_stored", f"inline(array({pair_structs_sql}))")
        .dropna()
        .groupBy("left_name", "left", "right_name", "right")
        .agg(*map(F.expr, _SOURCE_COUNT_EXPRS))
        .selectExpr(both_directions_sql, "stored", "exported")
    )


def suggest_rules(
    stored_df: DataFrame,
    export_df: DataFrame,
    evidence: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Mine rules from typed ``stored_df`` and count their violations in typed ``export_df``."""
    source_dfs = (
        select_as_strings(df, RAW_COLUMNS).withColumn("is_stored", F.lit(is_stored))
        for df, is_stored in ((stored_df, True), (export_df, False))
    )
    combined_df = reduce(DataFrame.union, source_dfs)
    grouped_values = cells(combined_df, RAW_COLUMNS, keep=["is_stored"]).groupBy(
        "column_name", "value"
    )
    counts_df = materialise(grouped_values.agg(*map(F.expr, _SOURCE_COUNT_EXPRS)))
    non_null_df = _get_non_null_values(counts_df)
    string_cols = [name for name, dtype in stored_df.dtypes if dtype == "string"]
    string_values_df = non_null_df.filter(F.col("column_name").isin(string_cols))
    format_values_df = non_null_df.filter(
        ~F.col("column_name").isin("salary", *DATE_COLUMNS)
    )
    candidate_dfs = (
        _mine_not_null_rules(counts_df),
        _mine_uniqueness_rules(non_null_df),
        _mine_membership_rules(
            string_values_df, "allowed_values", "is one of", evidence.common_share
        ),
        _mine_format_rules(format_values_df, evidence.common_share),
        _mine_length_rules(string_values_df),
        _mine_range_rules(non_null_df),
        _mine_date_order_rules(combined_df, DATE_COLUMNS),
        _mine_dependency_rules(combined_df, DEPENDENT_COLUMNS),
    )
    return reduce(DataFrame.union, candidate_dfs).filter(
        (F.col("stored_rows") >= evidence.min_support)
        & (F.col("stored_violations") <= F.col("stored_rows") * evidence.tolerance)
    )


def suggest_validation_rules(
    spark: SparkSession, data_dir: str, evidence: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Propose rules from the stored roster and count the export rows that violate each.

    Every export row is checked, after applying the same conversions as the load.
    """
    export_df = convert_raw_columns(empty_strings_to_null(read_export(spark, data_dir)))
    return suggest_rules(read_stored(spark, data_dir), export_df, evidence)
