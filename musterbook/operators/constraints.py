"""Validate rows against a table's declared constraints before writing.

A constraint violation partway through a database load leaves the table empty or partially
loaded. These checks detect violations up front.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.dates import timestamp_ntz_literal
from musterbook.operators.reshape import aggregate_per_column
from musterbook.operators.skew import look_up, skew_join
from musterbook.operators.validation import (
    ValidationRule,
    any_null,
    first_failure_reason,
)
from musterbook.schemas import Table, require_columns
from musterbook.workspace import ScratchSpace

# Broadcast rows can be wide: each may hold a maximum-length string plus its source file name.
_MAX_BROADCAST_DUPLICATES = 100_000


def conform_to_schema(df: DataFrame, table: Table, written_at: datetime) -> DataFrame:
    """Select and cast ``df`` to the schema of ``table``, as an insert by name would.

    Missing columns get their default value, or ``written_at`` for audit timestamp columns.
    Explicit nulls are preserved.
    """
    require_columns(df, table.required_columns)
    defaults = {
        field.name: (
            timestamp_ntz_literal(written_at) if field.stamp else F.lit(field.default)
        )
        for field in table.fields
        if field.name not in df.columns
    }
    cast_exprs = (
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in table.fields
    )
    return df.withColumns(defaults).selectExpr(*cast_exprs)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values in ``column`` with their ``row_count``, ignoring nulls."""
    return find_primary_key_violations(df.filter(F.isnotnull(column)), column)


def find_primary_key_violations(df: DataFrame, key_col: str) -> DataFrame:
    """Return the duplicate or null values in ``key_col`` with their ``row_count``."""
    counts_df = df.groupBy(key_col).agg(F.count("*").alias("row_count"))
    return counts_df.filter((F.col("row_count") > 1) | F.isnull(key_col))


def find_unique_violations(df: DataFrame, column: str, position_col: str) -> DataFrame:
    """Return all rows with a duplicate ``column`` value, adding its count as ``sharing_rows``."""
    duplicates_df = find_duplicate_values(df, column).withColumnRenamed(
        "row_count", "sharing_rows"
    )
    return skew_join(df, duplicates_df, column, spread_by=position_col).select(
        *df.columns, "sharing_rows"
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``null_rows`` and ``checked_rows`` counts for each of ``columns``."""
    return aggregate_per_column(
        df,
        columns,
        lambda name: {
            "null_rows": F.count_if(F.isnull(name)),
            "checked_rows": F.count("*"),
        },
    )


def count_length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return the limit, ``too_long_rows`` count and ``longest`` length for each limited column."""
    return aggregate_per_column(
        df,
        list(max_lengths),
        lambda name: {
            "max_allowed": F.lit(max_lengths[name]),
            "too_long_rows": F.count_if(F.length(name) > max_lengths[name]),
            "longest": F.max(F.length(name)),
        },
    )


def row_level_violation(table: Table) -> Column:
    """Return ``null_value`` or ``too_long`` if a row violates a NOT NULL or length constraint."""
    too_long_exprs = (
        f"length({name}) > {limit}" for name, limit in table.length_limits.items()
    )
    return first_failure_reason(
        [
            ValidationRule(
                "null_value", any_null([table.primary_key, *table.required_columns])
            ),
            ValidationRule("too_long", F.expr(" OR ".join(["false", *too_long_exprs]))),
        ]
    )


def find_constraint_violations(
    checked_df: DataFrame,
    table: Table,
    lineage_cols: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the rows to exclude to satisfy the table constraints, with their first ``violation``.

    The ``violation`` column of ``checked_df`` must hold the result of ``row_level_violation``.
    Rows without a violation are checked for duplicate primary keys (``repeated_id``), and the
    remaining rows for duplicates in each unique column in turn (``repeated_<column>``). Among
    duplicates, the first row by ``lineage_cols``, which must form a unique key, is not flagged.
    Only the duplicated values are joined back.
    """
    df = scratch.materialise(checked_df)
    sort_key = F.struct(*lineage_cols)
    for column in table.contested_columns:
        duplicates_df = scratch.materialise(
            df.filter("violation IS NULL")
            .groupBy(column)
            .agg(F.min(sort_key).alias("_winner"), F.count("*").alias("_rivals"))
            .filter("_rivals > 1")
        )
        join_options = {
            "right_rows": duplicates_df.count(),
            "broadcast_rows": _MAX_BROADCAST_DUPLICATES,
        }
        reason = "repeated_id" if column == table.primary_key else f"repeated_{column}"
        duplicate_violation = F.when(sort_key > F.col("_winner"), reason)
        df = (
            look_up(df, duplicates_df, column, spread_by=sort_key, **join_options)
            .withColumn("violation", F.coalesce("violation", duplicate_violation))
            .drop("_winner", "_rivals")
        )
    return df.filter("violation IS NOT NULL")
