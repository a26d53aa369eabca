"""Streaming sources that read Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.schemas import require_columns

# Limits reprocessing after an interruption, regardless of table size.
MAX_FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in the directory ``path``, including those moved there later."""
    # By default Spark ignores files more than a week older than the latest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_backfill_stream(
    spark: SparkSession, path: str, schema: str, num_batches: int
) -> DataFrame:
    """Stream the file or directory at ``path``, targeting ``num_batches`` micro-batches.

    The data is read in place. Spark never splits a file across batches.
    """
    source_df = spark.read.parquet(path)
    require_columns(source_df, spark.read.schema(schema).parquet(path).columns)
    files_per_batch = min(
        max(len(source_df.inputFiles()) // num_batches, 1), MAX_FILES_PER_BATCH
    )
    # The file source rejects a path to a single file, but accepts a glob that matches only it.
    parent, _, name = path.rstrip("/").rpartition("/")
    return read_file_stream(spark, f"{parent}/{{{name}}}", schema, files_per_batch)
