"""Split labelled rows into training and holdout sets to evaluate models on unseen data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.reporting import report

HOLDOUT_MODULUS = 5


def with_holdout_split(df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Add ``is_holdout`` and ``is_training`` flags. Both are false where ``label_col`` is null.

    The split depends only on the integer ``key_col``, so it stays stable as the table grows.
    """
    is_labelled = F.isnotnull(label_col)
    is_holdout_key = F.col(key_col) % HOLDOUT_MODULUS == 0
    return df.withColumns(
        {
            "is_holdout": is_labelled & is_holdout_key,
            "is_training": is_labelled & ~is_holdout_key,
        }
    )


def report_holdout_metrics(
    model_name: str, scored_df: DataFrame, out_dir: str | None, **metrics: Column
) -> None:
    """Compute and report the aggregate ``metrics`` on the holdout set."""
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    metrics_row = (
        scored_df.filter("is_holdout")
        .agg(F.count("*").alias("held_out_rows"), *agg_exprs)
        .first()
    )
    report(scored_df.sparkSession, out_dir, model_name, metrics_row.asDict())
