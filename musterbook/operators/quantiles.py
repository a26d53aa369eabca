"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task's memory. This module counts
the values first, then uses a range-bucketed running total to find the ranks each value covers.

Values must be monetary amounts or integers with at most eight digits before the decimal point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.ordered import RunningAggregate, with_running_aggregates

# Limits a group to 200,000 buckets of at most 100,000 distinct values each.
_SLICE_WIDTH = 1_000


def interpolated_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and each named percentile per group, using linear interpolation."""
    measures = []
    for name, percentile in percentiles.items():
        scaled_index = f"(_last_overall - 1) * {percentile}"
        lower = _value_at_rank(value_col, f"{scaled_index} DIV 100 + 1")
        upper = _value_at_rank(value_col, f"({scaled_index} + 99) DIV 100 + 1")
        weight = F.expr(f"max(int({scaled_index} % 100))")
        measures.append(
            (lower + (upper - lower) * weight / 100).cast("double").alias(name)
        )
    return _summarise(df, keys, value_col, measures)


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``value_count`` and the values at ranks ``ceil(n * percentile / 100)`` per group.

    If given, ``weight_col`` holds each row's frequency weight.
    """
    measures = [
        _value_at_rank(
            value_col, f"greatest((_last_overall * {percentile} + 99) DIV 100, 1)"
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return _summarise(df, keys, value_col, measures, weight_col)


def _value_at_rank(value_col: str, rank: str) -> Column:
    """Aggregate to the smallest value whose cumulative count reaches the 1-based ``rank``."""
    return F.expr(f"min(IF(_last >= {rank}, `{value_col}`, NULL))")


def _summarise(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    measures: Sequence[Column],
    weight_col: str | None = None,
) -> DataFrame:
    count = F.sum(weight_col) if weight_col else F.count("*")
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count.alias("count"))
    )
    bucket = F.floor(F.col(value_col) / _SLICE_WIDTH).cast("bigint")
    return (
        with_running_aggregates(
            value_counts,
            keys,
            [value_col],
            slice_by=bucket,
            _last=RunningAggregate.sum("count"),
        )
        .groupBy(*keys)
        .agg(F.sum("count").alias("value_count"), *measures)
    )
