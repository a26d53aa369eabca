"""Predict an employee's department from their job title and team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.learning.holdout import report_holdout_metrics, with_holdout_split
from musterbook.operators.skew import skew_join
from musterbook.sources.tables import read_stored
from musterbook.workspace import materialise

# Pseudocount that smooths each feature towards the company-wide department distribution.
_PRIOR_PSEUDOCOUNT = 5


def _encode_feature(prefix: str, column: str) -> Column:
    return F.concat(F.lit(f"{prefix}:"), F.col(column).cast("string"))


def _explode_features(*extra_features: Column) -> Column:
    base_features = (
        _encode_feature("title", "job_title"),
        _encode_feature("team", "manager_id"),
    )
    return F.explode(F.array_compact(F.array(*base_features, *extra_features))).alias(
        "clue"
    )


def predict_departments(training_df: DataFrame, employees_df: DataFrame) -> DataFrame:
    """Add ``predicted_department`` to ``employees_df`` using naive Bayes fitted on ``training_df``.

    Team cardinality grows with the number of managers, so the model is a joined table of counts
    rather than an in-memory matrix. Employees with no known features get the most frequent
    department.
    """
    sizes_df = training_df.groupBy("department").agg(F.count("*").alias("size"))
    most_frequent = F.min(F.struct(-F.col("size"), "department"))["department"]
    total_count, fallback = sizes_df.agg(F.sum("size"), most_frequent).first()

    # Count managers in the team they lead as well as the team they belong to.
    features_df = training_df.select(
        "department", _explode_features(_encode_feature("team", "employee_id"))
    )
    counts_df = features_df.groupBy("clue", "department").count()
    prior = F.col("size") / (total_count or 1)
    weights_df = skew_join(counts_df, sizes_df, "department", spread_by="clue").select(
        "clue",
        F.col("department").alias("candidate"),
        F.log(prior).alias("prior"),
        F.log1p(F.col("count") / (prior * _PRIOR_PSEUDOCOUNT)).alias("support"),
    )
    best_candidate_df = (
        skew_join(
            employees_df.select("employee_id", _explode_features()),
            weights_df,
            "clue",
            spread_by="employee_id",
        )
        .groupBy("employee_id", "candidate")
        .agg((-F.max("prior") - F.sum("support")).alias("doubt"))
        .groupBy("employee_id")
        .agg(F.min(F.struct("doubt", "candidate"))["candidate"].alias("best"))
    )
    prediction = F.coalesce("best", F.lit(fallback)).alias("predicted_department")
    return employees_df.join(best_candidate_df, "employee_id", "left").select(
        *employees_df.columns, prediction
    )


def impute_department(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict departments for unlabelled and holdout rows, and report holdout accuracy."""
    stored_df = read_stored(spark, data_dir)
    employees_df = stored_df.select(
        "employee_id", "department", "job_title", "manager_id"
    )
    roster_df = with_holdout_split(employees_df, "employee_id", "department")
    predictions_df = materialise(
        predict_departments(
            roster_df.filter("is_training"), roster_df.filter("NOT is_training")
        )
    )
    accuracy = F.expr("avg(int(predicted_department = department))")
    report_holdout_metrics(
        "department_model", predictions_df, out_dir, accuracy=accuracy
    )
    return predictions_df.select("employee_id", "is_holdout", "predicted_department")
