"""Detect anomalous rows whose values are individually valid but unusual in combination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import DAYS_PER_YEAR, whole_years_since
from musterbook.functions.text import normalize_join_key
from musterbook.operators.cleaning import clean_export
from musterbook.operators.ordered import RunningAggregate, with_running_aggregates
from musterbook.operators.skew import skew_join
from musterbook.run import DEFAULT_AS_OF
from musterbook.sources.tables import read_export
from musterbook.workspace import materialise

# Ratio between the lower bounds of consecutive salary buckets.
_SALARY_BUCKET_RATIO = 1.25
_OBSERVATION_SCHEMA = "struct<aspect string, context string, value string>"


def _build_anomaly_features(as_of: date) -> dict[str, tuple[Column, Column]]:
    """Map each feature name to its (context, value) expressions, bucketing numeric values."""
    title = normalize_join_key(F.col("job_title"))
    city = normalize_join_key(F.col("city"))
    salary_bucket = F.floor(
        F.pow(
            _SALARY_BUCKET_RATIO,
            F.floor(F.log(_SALARY_BUCKET_RATIO, F.col("salary") + 1)),
        )
    )
    age_at_hire = (
        F.floor(F.datediff("hire_date", "birth_date") / (DAYS_PER_YEAR * 5)) * 5
    )
    return {
        "pay for title": (title, salary_bucket),
        "age for title": (
            title,
            whole_years_since(F.col("birth_date"), as_of, step=10),
        ),
        "service for title": (
            title,
            whole_years_since(F.col("hire_date"), as_of, step=10),
        ),
        "age at hire": (F.lit("everyone"), age_at_hire),
        "state for city": (city, normalize_join_key(F.col("state"))),
        "city for postal code": (F.col("zip_code"), city),
    }


def score_anomalies(clean_df: DataFrame, as_of: date) -> DataFrame:
    """Return the anomaly score (``surprise``) and top contributing feature per ``row_seq``.

    Each feature contributes the log ratio of the mode's frequency to the observed value's
    frequency within the same context. Typical rows score near 0, nulls contribute nothing, and
    contexts with few rows can contribute only a small amount.
    """
    observations = (
        F.struct(F.lit(name), context, value).cast(_OBSERVATION_SCHEMA)
        for name, (context, value) in _build_anomaly_features(as_of).items()
    )
    features_df = materialise(
        clean_df.select("row_seq", "employee_id", F.array(*observations).alias("all"))
    )
    exploded_df = features_df.select("row_seq", "employee_id", F.inline("all"))

    context_keys = ["aspect", "context"]
    counts_df = materialise(
        exploded_df.groupBy(*context_keys, "value").count().dropna()
    )
    modes_df = counts_df.groupBy(context_keys).agg(
        F.max(F.struct("count", "value")).alias("usual")
    )
    rarity_df = materialise(
        skew_join(counts_df, modes_df, context_keys, spread_by="value")
        .filter("count < usual.count")
        .withColumn("expected", F.col("usual.value"))
        .selectExpr(
            *context_keys, "value", "expected", "ln(usual.count / count) AS rarity"
        )
    )
    top_feature = F.max(
        F.when(
            F.isnotnull("rarity"),
            F.struct("rarity", *context_keys, "value", "expected"),
        )
    )
    return (
        skew_join(
            exploded_df,
            rarity_df,
            [*context_keys, "value"],
            spread_by="row_seq",
            how="left",
        )
        .groupBy("row_seq", "employee_id")
        .agg(
            F.sum(F.col("rarity").cast("decimal(9,4)")).alias("total"),
            top_feature.alias("oddest"),
        )
        .selectExpr(
            "row_seq",
            "employee_id",
            "coalesce(double(total), 0) AS surprise",
            "oddest.aspect AS oddest_aspect",
            "oddest.context",
            "oddest.value AS found_value",
            "oddest.expected AS usual_value",
        )
    )


def unusual_records(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all accepted rows by anomaly score to catch errors that validation rules miss."""
    scored_df = materialise(
        score_anomalies(clean_export(read_export(spark, data_dir), as_of), as_of)
    )
    sortable_df = scored_df.withColumn("plausibility", -F.col("surprise"))
    ranked_df = with_running_aggregates(
        sortable_df,
        [],
        ["plausibility", "row_seq"],
        unusual_rank=RunningAggregate.count(),
    )
    return ranked_df.select("unusual_rank", *scored_df.columns)
