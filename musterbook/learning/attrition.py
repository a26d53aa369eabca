"""Score attrition risk by how closely each employee resembles terminated employees."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import whole_years_since
from musterbook.learning.effects import fit_effects, logistic, logistic_loss
from musterbook.learning.holdout import with_holdout_split
from musterbook.learning.pay import fit_salary_model
from musterbook.reporting import report
from musterbook.run import DEFAULT_AS_OF
from musterbook.schemas import TERMINATED
from musterbook.sources.tables import read_stored

_SCORE_BINS = 10_000


def area_under_roc(
    scored_df: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC, or None unless both positive and negative rows are present.

    Scores must be in [0, 1]. Only a histogram of ``_SCORE_BINS`` bins is collected to the driver.
    """
    histogram_df = scored_df.groupBy(F.round(F.col(score_col) * _SCORE_BINS)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(histogram_df.collect()):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def termination_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score termination risk from 0 to 1 by title, department, tenure and pay relative to title.

    Tenure and relative pay use buckets that widen away from 0. An outlier date or salary thus
    gets its own bucket, whose effect is fitted only on the rows in that bucket.
    """
    labelled_df = read_stored(spark, data_dir).withColumn(
        "has_left", F.col("status") == TERMINATED
    )
    roster_df = with_holdout_split(labelled_df, "employee_id", "has_left")
    salary_model = fit_salary_model(roster_df.filter("is_training"), ["job_title"])
    bucketed_features = {
        "service": F.round(F.asinh(whole_years_since(F.col("hire_date"), as_of)) * 2),
        "pay_gap": F.round(F.asinh((F.log("salary") - F.col("score")) * 10) * 2),
    }
    smoothed_odds = F.expr("(count_if(has_left) + 1) / (count_if(NOT has_left) + 1)")
    base_odds = roster_df.filter("is_training").agg(smoothed_odds).first()[0]
    roster_df = salary_model.score(roster_df, "employee_id").withColumns(
        bucketed_features
    )

    model = fit_effects(
        roster_df.filter("is_training"),
        F.col("has_left"),
        ["department", *bucketed_features, "job_title"],
        logistic_loss,
        intercept=math.log(base_odds),
        prior_strength=8,
    )
    scored_df = model.score(roster_df, "employee_id").withColumn(
        "risk_score", logistic(F.col("score"))
    )
    auc = area_under_roc(scored_df.filter("is_holdout"), "risk_score", "has_left")
    report(spark, out_dir, "termination_model", {"held_out_area_under_roc": auc})
    return scored_df.select("employee_id", "is_holdout", "risk_score")
