"""Salary prediction and imputation from job attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import whole_years_since
from musterbook.learning.effects import AdditiveEffectsModel, fit_effects, huber_loss
from musterbook.learning.holdout import report_holdout_metrics, with_holdout_split
from musterbook.run import DEFAULT_AS_OF
from musterbook.sources.tables import read_stored


def fit_salary_model(
    roster_df: DataFrame,
    categorical_cols: Sequence[str],
    *,
    huber_delta: float = 0.15,
    bucket_width: float = 0.02,
) -> AdditiveEffectsModel:
    """Fit an additive model of log salary, so each category has a multiplicative effect on pay.

    Outliers with a residual above ``huber_delta``, such as monthly or tenfold amounts, are
    down-weighted so they do not bias their job title's effect. Salaries are bucketed by
    ``bucket_width`` to limit the number of distinct examples. Both parameters are on the log scale.
    """
    salaried_df = roster_df.filter("salary > 0")
    salary_bucket = F.rint(F.log("salary") / bucket_width)
    mean_log_salary = (
        salaried_df.agg(F.avg(salary_bucket)).first()[0] or 0
    ) * bucket_width
    loss = huber_loss(huber_delta)
    return fit_effects(
        salaried_df,
        salary_bucket * bucket_width,
        categorical_cols,
        loss,
        intercept=mean_log_salary,
        prior_strength=0.05,
    )


def impute_salary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict missing salaries, plus the holdout salaries used to evaluate the model."""
    tenure_years = whole_years_since(F.col("hire_date"), as_of)
    stored_df = read_stored(spark, data_dir).withColumn("service", tenure_years)
    roster_df = with_holdout_split(stored_df, "employee_id", "salary")
    model = fit_salary_model(
        roster_df.filter("is_training"), ["job_title", "service", "state"]
    )
    scored_df = model.score(roster_df.filter("NOT is_training"), "employee_id")
    predictions_df = scored_df.withColumn("predicted_salary", F.exp("score"))
    median_error = F.percentile_approx(
        F.abs(F.col("predicted_salary") - F.col("salary")), 0.5
    )
    report_holdout_metrics(
        "salary_model", predictions_df, out_dir, median_error=median_error
    )
    return predictions_df.select("employee_id", "is_holdout", "predicted_salary")
