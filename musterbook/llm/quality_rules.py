"""Quality rules whose cutoffs come with a bound on how many good documents they reject.

This is Learn then Test (Angelopoulos et al., 2021), with built-in functions only. Per stratum, a
third of the labelled documents proposes a cutoff for each rule. Moving all of those by the same
number of steps gives a ladder of ever stricter rule sets. The other labelled documents are the
holdout: an exact binomial test on them certifies the rungs that reject few enough good ones.

Each rung rejects all that the one before does, so a ladder is tested in fixed sequence and needs
no correction. The strata share the chance of error by Bonferroni's rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.corpus import (
    get_binary_labels,
    documents,
    deduplicate_by_doc_id,
    exclude_doc_ids,
)
from musterbook.llm.text_signals import compute_text_signals
from musterbook.operators.skew import look_up
from musterbook.workspace import ScratchSpace, materialise

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
NUM_CUTOFF_STEPS = 32
# The stratum of all values that have too few labels for one of their own.
POOLED_STRATUM = "(pooled)"
_PROPOSAL_SPLIT_MODULUS = 3


class Rule(NamedTuple):
    """Rejects a document whose ``measure``, an SQL expression, is at or beyond a cutoff.

    The cutoffs run from ``lenient`` to ``strict``, both positive, in ``STEPS`` equal ratios.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def first_step(self) -> Column:
        """The step from which the document is rejected, or null if it passes them all."""
        way = F.ln(F.expr(self.measure) / self.lenient) / F.ln(
            F.lit(self.strict / self.lenient)
        )
        return F.when(way <= 1, F.greatest(F.ceil(NUM_CUTOFF_STEPS * way), F.lit(0)))

    def cutoff(self, step: Column) -> Column:
        return self.lenient * F.pow(self.strict / self.lenient, step / NUM_CUTOFF_STEPS)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 2.0, 0.05),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 8.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.2, 3.0),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.2),
    Rule("digits", "try_divide(n_digits, word_chars)", 0.9, 0.2),
)


@dataclass(frozen=True)
class RiskConfig:
    """With ``confidence``, no stratum loses more than ``false_rejection`` of its good documents.

    The bound is on those that pass the base rules. A value needs ``min_holdout`` good documents in
    the holdout to be a stratum; the others are pooled into one. Within the bound, cutoffs are
    chosen as if losing a good document cost as much as keeping ``cost`` bad ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    min_holdout: int = 100
    cost: float = 2.0

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def binomial_cdf(hits: Column, trials: Column, chance: float) -> Column:
    """The probability of at most ``hits`` in ``trials``, summed term by term.

    Each term follows from the one before. Those more than twelve standard deviations and twenty
    terms from the mean are too small to change a double, so billions of trials stay cheap.
    """
    mean = trials * chance
    margin = 12 * F.sqrt(trials * chance * (1 - chance)) + 20
    first = F.greatest(F.floor(mean - margin), F.lit(0))
    last = F.least(F.ceil(mean + margin), trials)

    def sums(term: Column, below: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), below.alias("below"), total.alias("total"))

    def add(so_far: Column, count: Column) -> Column:
        term = so_far["term"]
        following = term * (trials - count) / (count + 1) * (chance / (1 - chance))
        below = so_far["below"] + F.when(count <= hits, term).otherwise(0)
        return sums(following, below, so_far["total"] + term)

    start = sums(F.lit(1.0), F.lit(0.0), F.lit(0.0))
    return F.aggregate(
        F.sequence(first, last), start, add, lambda end: end["below"] / end["total"]
    )


def _compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], step: str, cost: float
) -> DataFrame:
    """Per ``step``: the good rows ``lost`` up to it, of ``all_good``, and the net ``gain``."""
    whole = Window.partitionBy(*keys)
    so_far = whole.orderBy(F.asc_nulls_last(step))
    return (
        rows.groupBy(*keys, step)
        .agg(
            F.expr("count_if(label = 1) AS good"), F.expr("count_if(label = 0) AS bad")
        )
        .select(
            *keys,
            step,
            F.lead(step).over(so_far).alias("next_step"),
            F.sum("good").over(so_far).alias("lost"),
            F.sum("good").over(whole).alias("all_good"),
            F.sum(F.col("bad") - cost * F.col("good")).over(so_far).alias("gain"),
        )
        .filter(F.col(step).isNotNull() & (F.col("gain") > 0))
    )


def _propose_cutoffs(design: DataFrame, cost: float) -> DataFrame:
    """Per stratum, a map from each rule that pays to its best step, midway in a level stretch."""
    failures = design.select(
        "stratum", "label", F.explode("first_steps").alias("rule", "step")
    )
    midway = F.expr(f"(step + coalesce(next_step - 1, {NUM_CUTOFF_STEPS})) DIV 2")
    return (
        _compute_cumulative_counts(failures, ["stratum", "rule"], "step", cost)
        .groupBy("stratum", "rule")
        .agg(F.max_by(midway, F.struct("gain", -F.col("step"))).alias("step"))
        .groupBy("stratum")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias(
                "proposed"
            )
        )
    )


def _certify_cutoffs(
    holdout: DataFrame, proposals: DataFrame, strata: int, risk: RiskConfig
) -> DataFrame:
    """Per stratum, the ``steps`` of its most useful certified rung and that rung's ``p_value``."""
    shifts = F.transform_values(
        "proposed", lambda rule, step: F.col("first_steps")[rule] - step
    )
    placed = look_up(
        holdout, proposals, "stratum", right_rows=strata, spread_by="doc_id"
    )
    rungs = placed.withColumn("rung", F.array_min(F.map_values(shifts)))
    moved = F.transform_values(
        "proposed",
        lambda _, step: F.least(step + F.col("best.rung"), F.lit(NUM_CUTOFF_STEPS)),
    )
    # Rungs that the holdout cannot tell apart pass alike. Take the one nearest to the proposal.
    nearest = F.expr("greatest(rung, least(next_step - 1, 0)) AS rung")
    return (
        _compute_cumulative_counts(rungs, ["stratum"], "rung", risk.cost)
        .withColumn(
            "p_value",
            binomial_cdf(F.col("lost"), F.col("all_good"), risk.false_rejection),
        )
        .filter(F.col("p_value") <= (1 - risk.confidence) / max(strata, 1))
        .groupBy("stratum")
        .agg(
            F.max_by(
                F.struct(nearest, "p_value"), F.struct("gain", -F.col("rung"))
            ).alias("best")
        )
        .join(proposals, "stratum")
        .select(
            "stratum",
            F.map_filter(moved, lambda _, step: step >= 0).alias("steps"),
            "best.*",
        )
    )


def _assign_strata(rows: DataFrame, large: DataFrame) -> DataFrame:
    placed = look_up(rows, large, "value", right_rows=large.count(), spread_by="doc_id")
    return placed.fillna({"stratum": POOLED_STRATUM})


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    stratify_by: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Per document: its ``text_signals``, ``base_failed``, ``kept`` and the reasons.

    The base rules fail a text with under 50 words, so null and empty ones too, or with more than
    half of its words in repeated windows. Other texts are kept unless they have ``failed_rules``,
    by the ``cutoffs`` of their ``stratum``, whose test gave ``p_value``. ``labels`` marks good
    documents 1 and bad ones 0 in ``label``; null and contradictory marks are ignored. A null in
    ``stratify_by`` is pooled. Where labels are too few to certify anything, only the base rules
    apply. Ties go to the more lenient cutoff. Odd rows are treated as everywhere in this package.
    """
    docs = documents(docs, stratify_by).toDF("doc_id", "text", "value")
    docs = docs.withColumn("value", F.col("value").cast("string"))
    signals = materialise(compute_text_signals(docs, "doc_id", "value"))
    names = F.lit([rule.name for rule in rules])
    measured = signals.withColumns(
        {
            "base_failed": F.expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
            ),
            "first_steps": F.map_from_arrays(
                names, F.array(*map(Rule.first_step, rules))
            ),
        }
    )
    proposes = F.xxhash64("doc_id", F.lit("design")) % _PROPOSAL_SPLIT_MODULUS == 0
    with ScratchSpace() as scratch:
        labelled = scratch.materialise(
            measured.filter("NOT base_failed")
            .select("doc_id", "value", "first_steps")
            .join(get_binary_labels(labels, label), "doc_id")
        )
        large = materialise(
            labelled.filter(~proposes & F.expr("label = 1 AND value IS NOT NULL"))
            .groupBy("value")
            .count()
            .filter(F.col("count") >= risk.min_holdout)
            .selectExpr("value", "value AS stratum")
        )
        labelled = _assign_strata(labelled, large)
        proposals = scratch.materialise(
            _propose_cutoffs(labelled.filter(proposes), risk.cost)
        )
        strata = proposals.count()
        certified = materialise(
            _certify_cutoffs(labelled.filter(~proposes), proposals, strata, risk)
        )

    failed = F.filter(
        names, lambda rule: F.col("first_steps")[rule] <= F.col("steps")[rule]
    )
    cutoffs = F.array(*(rule.cutoff(F.col("steps")[rule.name]) for rule in rules))
    in_force = F.map_filter(
        F.map_from_arrays(names, cutoffs), lambda _, each: each.isNotNull()
    )
    judged = look_up(
        _assign_strata(measured, large),
        certified,
        "stratum",
        right_rows=strata,
        spread_by="doc_id",
    )
    return judged.select(
        *signals.drop("value").columns,
        "base_failed",
        (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"),
        "stratum",
        in_force.alias("cutoffs"),
        "p_value",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, **options: object
) -> DataFrame:
    """All columns of the documents that ``judge_quality`` keeps, given the same ``options``."""
    docs = deduplicate_by_doc_id(docs)
    rejected = (
        apply_quality_rules(docs, labels, **options).filter("NOT kept").select("doc_id")
    )
    return exclude_doc_ids(docs, materialise(rejected))
