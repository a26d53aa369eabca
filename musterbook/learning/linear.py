"""Logistic regression on a few numeric features, scored with a native column expression.

The features are coarsely bucketed, so the number of distinct examples is bounded regardless of row
count. Spark's solver iterates over those distinct examples, using the row counts as weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.learning.effects import logistic
from musterbook.workspace import ScratchSpace


def fit_predict_probability(
    df: DataFrame, label: Column, feature_cols: Sequence[str], prior_strength: float
) -> Column:
    """Fit on non-null ``feature_cols`` and return the probability that ``label`` is true.

    ``prior_strength`` sets the L2 regularization, whose effect decreases as the row count grows.
    Falls back to the smoothed base rate if the data does not contain both classes.
    """
    grouped = df.groupBy(
        F.array(*feature_cols).alias("inputs"), label.cast("double").alias("label")
    )
    sorted_df = grouped.count().sortWithinPartitions("inputs", "label")
    with ScratchSpace() as scratch:
        train_df = scratch.materialise(
            sorted_df.withColumn("features", array_to_vector("inputs"))
        )
        totals_df = train_df.selectExpr(
            "sum(count) AS total", "sum(count * label) AS positive"
        )
        total_count, positive_count = totals_df.fillna(0).first()
        if positive_count in (0, total_count):
            return F.lit((positive_count + 1) / (total_count + 2))
        model = LogisticRegression(
            weightCol="count",
            regParam=prior_strength / total_count,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        ).fit(train_df)
    terms = (
        F.col(name) * weight
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return logistic(sum(terms, F.lit(model.intercept)))
