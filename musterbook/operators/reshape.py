"""Unpivot helpers for processing many columns in a single pass and shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Measures = Callable[[str], Mapping[str, Column]]


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``column_name`` and ``value``, including nulls."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def _column_measure_structs(columns: Sequence[str], measures: Measures) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                *(expr.alias(alias) for alias, expr in measures(name).items()),
            )
            for name in columns
        )
    )


def unpivot_measures(columns: Sequence[str], measures: Measures) -> Column:
    """Build a generator that emits one row of ``column_name`` and ``measures(name)`` per column."""
    return F.inline(_column_measure_structs(columns, measures))


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute the ``measures(name)`` aggregates in a single pass, returning one row per column."""
    return df.agg(_column_measure_structs(columns, measures).alias("all")).select(
        F.inline("all")
    )


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns, evaluating them once per row in a separate codegen method.

    Catalyst collapses projections and pushes filters through them by inlining their expressions
    at every use. Wrapping the expressions in a single-row generator prevents both optimisations.
    """
    row = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select("*", F.inline(F.array(row)))
