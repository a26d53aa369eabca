"""Additive models with one effect per value of each categorical feature.

Cardinality can be as high as the row count, so effects are stored in tables and joined rather than
held in an in-memory vector. Training uses backfitting: each feature in turn takes a Newton step
on the residuals of the others. Examples are deduplicated and weighted by their row counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.skew import look_up
from musterbook.workspace import ScratchSpace

# Maps (label, score) to the negative gradient and curvature of the loss.
LossFunction = Callable[[Column, Column], tuple[Column, Column]]


def huber_loss(delta: float) -> LossFunction:
    """Return the Huber loss: squared error with the gradient magnitude clipped at ``delta``."""

    def loss(label: Column, score: Column) -> tuple[Column, Column]:
        weight = delta / F.greatest(F.abs(label - score), F.lit(delta))
        return weight * (label - score), weight

    return loss


def logistic(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def logistic_loss(label: Column, score: Column) -> tuple[Column, Column]:
    """Return the negative gradient and Jaakkola-Jordan curvature bound, which avoids overshoot."""
    curvature = F.try_divide(F.tanh(score / 2), 2 * score)
    return label - logistic(score), F.coalesce(curvature, F.lit(0.25))


@dataclass(frozen=True)
class AdditiveEffectsModel:
    """An ``intercept`` plus, per feature, a (``_value``, ``_effect``) table and its row count."""

    intercept: float
    tables: Mapping[str, tuple[DataFrame, int]]

    def score(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Add ``score`` and its ``<feature>_effect`` components. Unseen values contribute 0."""
        total = F.lit(self.intercept)
        for name, (effects_df, row_count) in self.tables.items():
            keyed_df = df.withColumn("_value", F.xxhash64(name))
            joined_df = look_up(
                keyed_df,
                effects_df,
                "_value",
                right_rows=row_count,
                spread_by=spread_by,
            )
            effect = F.coalesce("_effect", F.lit(0.0))
            df = joined_df.withColumn(f"{name}_effect", effect).drop(
                "_value", "_effect"
            )
            total += F.col(f"{name}_effect")
        return df.withColumn("score", total)


def _fixed_point_weighted_sum(value: Column) -> Column:
    """Sum ``value`` weighted by ``count``, in fixed point so task order cannot affect the result."""
    return F.sum((value * F.col("count")).cast("decimal(28,10)")).cast("double")


def fit_effects(
    df: DataFrame,
    label: Column,
    feature_cols: Sequence[str],
    loss: LossFunction,
    *,
    intercept: float,
    prior_strength: float,
    num_iterations: int = 2,
) -> AdditiveEffectsModel:
    """Fit an additive model of ``label`` with a fixed ``intercept``. Null is its own category.

    ``prior_strength`` shrinks each effect towards 0, with less shrinkage for more frequent values.
    """
    scratch = ScratchSpace()
    model = AdditiveEffectsModel(intercept, {})
    counts_df = df.groupBy(*feature_cols, label.cast("double").alias("label")).count()
    examples_df = scratch.materialise(counts_df)
    neg_gradient, curvature = loss(F.col("label"), F.col("score"))
    for name in list(feature_cols) * num_iterations:
        previous_df, row_count = model.tables.get(name, (None, None))
        previous_effect = F.lit(0.0) if previous_df is None else F.col(f"{name}_effect")
        effect = _fixed_point_weighted_sum(
            neg_gradient + curvature * previous_effect
        ) / (_fixed_point_weighted_sum(curvature) + prior_strength)
        effects_df = scratch.materialise(
            model.score(examples_df, F.xxhash64(*examples_df.columns))
            .groupBy(F.xxhash64(name).alias("_value"))
            .agg(effect.alias("_effect"))
        )
        model = replace(
            model,
            tables={
                **model.tables,
                name: (effects_df, row_count or effects_df.count()),
            },
        )
        scratch.release(previous_df)
    scratch.release(examples_df)
    return model
