"""Standardisation of case, whitespace and typo variants to a canonical spelling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import normalize_join_key
from musterbook.operators.reshape import cells
from musterbook.operators.skew import look_up, skew_join
from musterbook.workspace import ScratchSpace, materialise

# Approximate row size assumed by the broadcast threshold in ``look_up``.
_BYTES_PER_NARROW_ROW = 50


@dataclass(frozen=True)
class TypoPolicy:
    """Columns and thresholds for typo detection.

    In each of ``columns``, a normalised form of at least ``min_length`` characters is a typo of
    another form that is one edit away and at least ``ratio`` times as frequent.
    """

    columns: Sequence[str]
    min_length: int = 5
    ratio: int = 100


def _count_normalized_forms(value_counts: DataFrame) -> DataFrame:
    """Return each normalised ``form`` with its row count and most frequent trimmed ``spelling``."""
    most_frequent = F.min(F.struct(-F.col("rows"), "spelling"))["spelling"]
    return (
        value_counts.groupBy("column_name", "form", F.trim("value").alias("spelling"))
        .agg(F.sum("count").alias("rows"))
        .groupBy("column_name", "form")
        .agg(F.sum("rows").alias("rows"), most_frequent.alias("spelling"))
    )


def _with_deletion_signatures(forms: DataFrame) -> DataFrame:
    """Hash each form and its single-character deletions. Forms one edit apart share a signature."""
    variant = "concat(substr(form, 1, place), substr(form, place + 2))"
    positions = "sequence(0, length(form))"
    signatures = f"transform({positions}, place -> xxhash64(column_name, {variant}))"
    return forms.selectExpr("*", f"explode(array_distinct({signatures})) AS signature")


def _find_corrections(forms: DataFrame, policy: TypoPolicy) -> DataFrame:
    """Return each misspelled form with its corrected spelling in ``meant``."""
    eligible_forms = forms.filter(F.col("column_name").isin(*policy.columns))
    candidates = _with_deletion_signatures(
        eligible_forms.filter(F.length("form") >= policy.min_length)
    )
    frequent_forms = _with_deletion_signatures(
        eligible_forms.filter(F.col("rows") >= policy.ratio)
    ).selectExpr(
        "column_name", "signature", "struct(-rows AS rarity, form, spelling) AS other"
    )
    join_keys = ["column_name", "signature"]
    return (
        skew_join(
            candidates, frequent_forms, join_keys, spread_by="form", may_broadcast=False
        )
        .filter(
            f"-other.rarity >= {policy.ratio} * rows AND levenshtein(form, other.form, 1) = 1"
        )
        .groupBy("column_name", "form")
        .agg(F.min("other")["spelling"].alias("meant"))
    )


def standardise_values(
    df: DataFrame, columns: Sequence[str], policy: TypoPolicy, spread_by: str
) -> DataFrame:
    """Replace the variants in each of ``columns`` with a canonical spelling. Scans ``df`` twice.

    Values that match after trimming and lowercasing take their most frequent spelling, and typos
    take the spelling of the most frequent matching form. Ties are broken lexicographically. Nulls
    and blanks are left unchanged.
    """
    raw_counts = cells(df, columns).groupBy("column_name", "value").count()
    with ScratchSpace() as scratch:
        value_counts = scratch.materialise(
            raw_counts.withColumn("form", normalize_join_key(F.col("value"))).dropna()
        )
        forms = scratch.materialise(_count_normalized_forms(value_counts))
        corrected_forms = forms.join(
            _find_corrections(forms, policy), ["column_name", "form"], "left"
        )
        replacements = materialise(
            skew_join(
                value_counts,
                corrected_forms,
                ["column_name", "form"],
                spread_by="value",
            )
            .selectExpr(
                "column_name", "value", "coalesce(meant, spelling) AS _conformed"
            )
            .filter("value != _conformed")
        )
    row_bytes = F.octet_length("value") + F.octet_length("_conformed")
    effective_rows = (
        replacements.agg(F.sum(F.ceil(row_bytes / _BYTES_PER_NARROW_ROW))).first()[0]
        or 0
    )
    for name in columns:
        mapping = replacements.filter(F.col("column_name") == name)
        mapping = mapping.select(F.col("value").alias(name), "_conformed")
        joined = look_up(
            df, mapping, name, right_rows=effective_rows, spread_by=spread_by
        )
        df = joined.withColumn(name, F.coalesce("_conformed", name)).select(df.columns)
    return df
