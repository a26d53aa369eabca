"""Record linkage: predict whether two raw rows are the same person, trained on manual labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.numbers import to_id, to_money
from musterbook.functions.text import normalize_join_key
from musterbook.learning.holdout import report_holdout_metrics, with_holdout_split
from musterbook.learning.linear import fit_predict_probability
from musterbook.operators.skew import skew_join
from musterbook.schemas import RAW_COLUMNS
from musterbook.sources.tables import read_export, read_pair_labels
from musterbook.workspace import materialise

_NUMERIC_PARSERS = {"employee_id": to_id, "manager_id": to_id, "salary": to_money}
_MAX_EDIT_DISTANCE = 2


def _comparison_score_sql(condition: str) -> str:
    """Build SQL that returns 1 if ``condition`` is true, -1 if false and 0 if null."""
    return f"coalesce(2 * int({condition}) - 1, 0)"


# Features comparing the records ``one`` and ``other``. All are symmetric in the two records.
COMPARISON_FEATURES = {
    **{
        f"same_{name}": _comparison_score_sql(f"one.{name} = other.{name}")
        for name in RAW_COLUMNS
    },
    **{
        f"close_{name}": _comparison_score_sql(
            f"levenshtein(one.{name}, other.{name}, {_MAX_EDIT_DISTANCE}) >= 0"
        )
        for name in RAW_COLUMNS
    },
    "swapped_names": (
        "IF(one.first_name = other.last_name AND one.last_name = other.first_name, 4, 0)"
    ),
}


def _normalize_for_comparison(name: str) -> Column:
    """Strip formatting from a raw column, so that ``$75,000`` equals ``75000``."""
    text = normalize_join_key(F.col(name))
    parser = _NUMERIC_PARSERS.get(name)
    return (
        F.coalesce(parser(F.col(name)).cast("string"), text) if parser else text
    ).alias(name)


def with_comparison_features(pairs_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add the ``COMPARISON_FEATURES`` for each pair. A missing row is treated as all null.

    Both sides of every pair are looked up in one join, so the export is read and shuffled once.
    """
    pair_sides_df = pairs_df.selectExpr(
        "*", "posexplode(array(left_seq, right_seq)) AS (side, row_seq)"
    )
    return (
        skew_join(pair_sides_df, raw_df, "row_seq", spread_by="pair_id", how="left")
        .withColumn("record", F.struct(*map(_normalize_for_comparison, RAW_COLUMNS)))
        .groupBy(pairs_df.columns)
        .agg(
            F.min_by("record", "side").alias("one"),
            F.max_by("record", "side").alias("other"),
        )
        .selectExpr(
            *pairs_df.columns,
            *(f"{expr} AS {name}" for name, expr in COMPARISON_FEATURES.items()),
        )
    )


def match_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score unlabelled and holdout pairs; a score of 0.5 or more indicates the same person."""
    pairs_df = with_holdout_split(
        read_pair_labels(spark, data_dir), "pair_id", "same_person"
    )
    features_df = materialise(
        with_comparison_features(pairs_df, read_export(spark, data_dir))
    )
    train_df = features_df.filter("is_training")
    probability = fit_predict_probability(
        train_df, F.col("same_person"), [*COMPARISON_FEATURES], prior_strength=4
    )
    scored_df = features_df.filter("NOT is_training").withColumn(
        "match_score", probability
    )
    accuracy = F.expr("avg(int((match_score >= 0.5) = same_person))")
    report_holdout_metrics("matching_model", scored_df, out_dir, accuracy=accuracy)
    return scored_df.select("pair_id", "is_holdout", "match_score")
