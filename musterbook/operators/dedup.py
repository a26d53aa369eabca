"""Deduplication by key, and analysis of the duplicate rows.

Every function reduces the rows of a key on the map side, so even a heavily skewed key shuffles
only one row per task. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.text import is_not_blank
from musterbook.operators.skew import skew_join
from musterbook.schemas import quoted


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``aggregates`` computed per key.

    Also supports streaming, where a key is updated whenever a row that sorts earlier arrives.
    """
    if aggregates or df.isStreaming:
        return _aggregate_by_key(
            df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order)), aggregates
        )
    return _keep_first_by_rank(df, keys, [F.asc(name) for name in order])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Like ``keep_first``, but return the last row per key by ``order``. Nulls sort lowest."""
    if df.isStreaming:
        return _aggregate_by_key(
            df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order)), ()
        )
    return _keep_first_by_rank(df, keys, [F.desc(name) for name in order])


def _keep_first_by_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    # Spark applies the rank limit both before and after the shuffle. Unlike aggregating a struct,
    # this also lets it prune columns that are not used downstream.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    non_key_columns = (quoted(name) for name in df.columns if name not in keys)
    return F.expr(f"struct({', '.join(non_key_columns)})")


def _aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    selected_row: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(selected_row.alias("_kept"), *aggregates)
    columns = (name if name in keys else f"_kept.{quoted(name)}" for name in df.columns)
    return grouped.selectExpr(*columns, *grouped.columns[len(keys) + 1 :])


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_column: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true if a row with a lower ``order_column`` has the same key.

    ``order_column`` must be unique. The first rows are joined back on it rather than on the key,
    which avoids join skew.
    """
    first_rows = df.groupBy(*keys).agg(F.min(order_column).alias(order_column))
    marked = df.join(
        first_rows.select(order_column, F.lit(True).alias("_first")),
        order_column,
        "left",
    )
    return marked.withColumn(flag_column, F.col("_first").isNull()).drop("_first")


def find_duplicate_conflicts(
    df: DataFrame, key: str, columns: Sequence[str], order_column: str
) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns per duplicate key.

    Most keys are unique. Counting key hashes first, including the hash of null, keeps those keys
    out of the wide aggregations.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates = skew_join(hashed, duplicate_hashes, "_hash", spread_by=order_column)
    versions = candidates.groupBy(key, *columns).agg(
        F.count("*").alias("_copies"), F.min(order_column).alias(order_column)
    )
    version_count = F.count("*")

    def has_conflict(name: str) -> Column:
        non_null_count = F.count(name)
        return (F.min(name) != F.max(name)) | (
            (non_null_count > 0) & (non_null_count < version_count)
        )

    differing_columns = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in columns)
    )
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.min(order_column).alias("kept_seq"),
            version_count.alias("version_count"),
            differing_columns.alias("differing_columns"),
        )
        .filter("row_count > 1")
    )


def build_golden_records(
    df: DataFrame, key: str, columns: Sequence[str], order_column: str
) -> DataFrame:
    """Build one record per key from the last non-blank value of each column."""

    def last_non_blank(name: str) -> Column:
        return F.max_by(
            name, F.when(is_not_blank(F.col(name)), F.col(order_column))
        ).alias(name)

    return (
        df.filter(is_not_blank(F.col(key)))
        .groupBy(key)
        .agg(*map(last_non_blank, columns), F.count("*").alias("source_rows"))
    )
