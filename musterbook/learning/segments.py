"""Cluster employees by salary, age and tenure, as an alternative to fixed bands."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import days_since
from musterbook.functions.draws import DEFAULT_SEED
from musterbook.reporting import report
from musterbook.run import DEFAULT_AS_OF
from musterbook.sources.tables import read_stored
from musterbook.workspace import cached

_POINTS_PER_TASK = 2_000_000
_MIN_TASKS = 8


def with_segment(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    segments: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``segment_no`` using k-means on ``feature_cols`` scaled to zero mean, unit variance."""
    stat_exprs = (F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    row_count, *stats = df.agg(F.count("*"), *stat_exprs).first()
    if not any(sd for _, sd in stats):
        return df.withColumn("segment_no", F.lit(0))
    scaled_cols = (
        (F.col(name) - mean) / (sd or 1)
        for name, (mean, sd) in zip(feature_cols, stats)
    )
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_cols)))

    # Initial centroids are sampled per partition. Repartitioning and sorting by key makes them
    # independent of the table's file layout.
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _POINTS_PER_TASK))
    train_df = (
        features_df.select(key_col, "features")
        .repartition(num_partitions, key_col)
        .sortWithinPartitions(key_col)
    )
    with cached(train_df):
        model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.02).fit(train_df)
    return model.transform(features_df).select(
        *df.columns, F.col("prediction").alias("segment_no")
    )


def workforce_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    segments: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment employees who have a salary and birth date, and report segment sizes and means."""
    features = {
        "salary": F.col("salary").cast("double"),
        "age_days": days_since(F.col("birth_date"), as_of),
        "service_days": days_since(F.col("hire_date"), as_of),
    }
    features_df = (
        read_stored(spark, data_dir)
        .withColumns(features)
        .select("employee_id", *features)
    )
    segmented_df = with_segment(
        features_df.dropna(), "employee_id", list(features), segments, seed
    )

    mean_exprs = (F.avg(name).alias(name) for name in features)
    summary_df = segmented_df.groupBy("segment_no").agg(
        F.count("*").alias("size"), *mean_exprs
    )
    report(
        spark,
        out_dir,
        "segments",
        [row.asDict() for row in sorted(summary_df.take(segments))],
    )
    return segmented_df.select("employee_id", "segment_no")
