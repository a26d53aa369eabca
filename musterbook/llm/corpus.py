"""Deduplicate, filter and sample corpus documents while avoiding shuffles of their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.skew import BROADCAST_ROWS

# Spark does not create input splits below this size, however expensive the rows are to process.
_SMALLEST_SPLIT_BYTES = 4 << 20
_BYTES_WORTH_A_TASK = 256 << 10


def deduplicate_by_doc_id(rows: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each non-null ``doc_id``, preserving all columns.

    Only rows with duplicate ids are shuffled.
    """
    rows = rows.filter(F.col("doc_id").isNotNull())
    duplicate_ids_df = (
        rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return rows
    rank_col = "_" * (1 + max(map(len, rows.columns)))
    window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.to_json(F.struct("*"))
    )
    ranked_df = filter_by_doc_ids(rows, duplicate_ids_df).withColumn(
        rank_col, F.row_number().over(window)
    )
    return exclude_doc_ids(rows, duplicate_ids_df).union(
        ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def documents(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's unique ``doc_id``, non-null ``text`` and any ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    docs_df = deduplicate_by_doc_id(rows).select(
        F.col("doc_id").cast("long"), text, *extra_cols
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if 2 * _BYTES_WORTH_A_TASK <= size_bytes < parallelism * _SMALLEST_SPLIT_BYTES:
        return docs_df.repartition(
            min(parallelism, size_bytes // _BYTES_WORTH_A_TASK), "doc_id"
        )
    return docs_df


def _join_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select("doc_id").alias("listed")
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return rows.alias("given").join(
        ids, F.col("given.doc_id") == F.col("listed.doc_id"), how
    )


def filter_by_doc_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``. Counts ``ids`` and broadcasts it if small."""
    return _join_ids(rows, ids, "left_semi")


def exclude_doc_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``. Counts ``ids`` and broadcasts it if small."""
    return _join_ids(rows, ids, "left_anti")


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` where ``label_col`` is 0 or 1, dropping ids with both."""
    return (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).try_cast("int").alias("mark")
        )
        .filter("doc_id IS NOT NULL AND mark IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("mark").alias("label"), F.max("mark").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample(docs_df: DataFrame, keys_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``keys_df`` by ``doc_id`` hash and join their ``text``."""
    sampled_df = keys_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    if max_rows <= BROADCAST_ROWS:
        sampled_df = F.broadcast(sampled_df)
    return docs_df.select("doc_id", "text").join(sampled_df, "doc_id")
