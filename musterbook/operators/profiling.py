"""Exact profiling of string columns. See ``sketches`` for cheaper estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import is_not_blank, shape_of, string_array_literal
from musterbook.operators.reshape import cells


def _fill_missing_column_rows(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column missing from ``stats`` (at most one row per column)."""
    one_row = stats.sparkSession.range(0, 1, numPartitions=1)
    column_names = one_row.select(
        F.explode(string_array_literal(columns)).alias("column_name")
    )
    return column_names.join(F.broadcast(stats), "column_name", "left")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank, padded and distinct counts, maximum length and mode."""
    value, row_count = F.col("value"), F.col("count")
    conditions = {
        "null_rows": value.isNull(),
        "blank_rows": ~is_not_blank(value),
        "padded_rows": is_not_blank(value) & (F.trim(value) != value),
    }
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("rarity"), value))
    )
    stats = (
        cells(df, columns)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(condition, row_count)).alias(name)
                for name, condition in conditions.items()
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("longest"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_rows"),
        )
    )
    count_cols = [*conditions, "distinct_values", "top_rows"]
    return _fill_missing_column_rows(stats, columns).fillna(0, count_cols)


def profile_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and format pattern, with the minimum value as a sample."""
    return (
        cells(df, columns)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name", shape_of(F.col("value")).alias("shape"))
        .agg(F.sum("count").alias("row_count"), F.min("value").alias("sample_value"))
    )


def compute_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI) from ``baseline`` to ``current``.

    With add-one smoothed counts a and b that total A and B, the index is the sum of
    (b/B - a/A) ln(b/a). The ln(A/B) term cancels, so the totals need not be joined back.
    """
    is_new = F.col("is_new")
    combined = cells(baseline, columns).withColumn("is_new", F.lit(False))
    combined = combined.union(cells(current, columns).withColumn("is_new", F.lit(True)))
    stats = (
        combined.groupBy("column_name", "value")
        .agg((F.count_if(~is_new) + 1).alias("a"), (F.count_if(is_new) + 1).alias("b"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.expr("count_if(a = 1) AS new_values"),
            F.expr(
                "sum(b * ln(b / a)) / sum(b) - sum(a * ln(b / a)) / sum(a) AS stability_index"
            ),
        )
    )
    return _fill_missing_column_rows(stats, columns).fillna(0)
