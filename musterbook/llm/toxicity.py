"""Toxicity scoring based on the clauses matched by the abuse grammar.

Labeled examples are used to extend the grammar's lexicon with new insults, and to calibrate the
mapping from a text's clause weights to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.abuse_grammar import CUE_MARKS, CUE_WORDS, Cue, grammar
from musterbook.llm.corpus import get_binary_labels, documents, sample
from musterbook.llm.lookup import Vocabulary
from musterbook.llm.near_copies import cluster_near_duplicates
from musterbook.llm.tasks import Columns, map_slices, matrix_to_list_array, decode_texts
from musterbook.llm.words import LETTERS, WordBatch, distinct, with_punctuation
from musterbook.workspace import ScratchSpace

STEM_LENGTH = 5
# Priors for the intercept and the coefficients of total abuse weight and abuse density.
PRIOR_COEFFICIENTS = (-3.0, 2.0, 1.5)

_TOKEN_ALPHABET = with_punctuation(
    LETTERS, "".join(CUE_MARKS.values()).replace("\n", "\u2029")
)
# The fraction of words that are insults, and the fraction of texts with an insult that are toxic.
_INSULT_PRIOR, _INSULT_PRECISION = 0.002, 0.95
_PRIOR_STRENGTH = 0.2
# Smoothing term added to the word count, so one word cannot inflate a very short text's density.
_PADDING_WORDS = 50

Clause = tuple[int, int, float]


def _tokenize(texts: Sequence[str]) -> WordBatch:
    """Split texts into word and punctuation tokens.

    Newlines are replaced with U+2029 because the batch uses them as the delimiter between texts.
    """
    return WordBatch([text.replace("\n", "\u2029") for text in texts], _TOKEN_ALPHABET)


class Lexicon:
    """Mapping from word and stem hashes to their cue type and strength.

    Built-in cues take precedence over learned insults, except that a slight can be reclassified
    as an insult.
    """

    def __init__(self, insults: Mapping[int, float] | None = None) -> None:
        entries = {
            entry: (Cue.INSULT, strength) for entry, strength in (insults or {}).items()
        }
        for cue, words in (CUE_WORDS | CUE_MARKS).items():
            built_in = dict.fromkeys(_tokenize([words]).hashes.tolist(), (cue, 1.0))
            entries = built_in | entries if cue == Cue.SLIGHT else entries | built_in
        self._vocabulary = Vocabulary(np.array(list(entries)))
        cues, strengths = zip(
            *(entries[entry] for entry in self._vocabulary.hashes.tolist())
        )
        self._cues = np.array(cues)
        self._strengths = np.array(strengths)

    def read(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's cue and strength. A whole-word cue overrides the stem's cue."""
        cues = np.zeros(len(words.hashes), np.int8)
        strengths = np.zeros(len(words.hashes))
        for hashes in (words.stems(STEM_LENGTH), words.hashes):
            word_idx, entry_idx = self._vocabulary.find(hashes)
            cues[word_idx] = self._cues[entry_idx]
            strengths[word_idx] = np.maximum(
                strengths[word_idx], self._strengths[entry_idx]
            )
        return cues, strengths


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and regression coefficients. Defaults to the built-in cue words and the priors."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def _extract_abuse_features(
    texts: Sequence[str], lexicon: Lexicon
) -> tuple[list[list[Clause]], np.ndarray]:
    """Return each text's matched clauses and features: 1, log1p(total weight), log1p(density)."""
    words = _tokenize(texts)
    cues, strengths = lexicon.read(words)
    starts, ends = words.spans()
    clauses: list[list[Clause]] = [[] for _ in texts]
    for row in distinct(
        words.rows[np.isin(cues, (Cue.INSULT, Cue.SLIGHT, Cue.VIOLENCE))]
    ):
        word_slice = words.of(row)
        for first, last, weight in grammar().clauses(
            cues[word_slice].tolist(), strengths[word_slice]
        ):
            clauses[row].append(
                (starts[word_slice][first], ends[word_slice][last], weight)
            )
    total_weight = np.array(
        [sum(weight for _, _, weight in matches) for matches in clauses], float
    )
    word_counts = np.bincount(words.rows[cues < Cue.QUOTE], minlength=len(texts))
    density = 100 * total_weight / (word_counts + _PADDING_WORDS)
    return clauses, np.column_stack(
        [np.ones(len(texts)), np.log1p(total_weight), np.log1p(density)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_lexicon_entries(examples_df: DataFrame) -> DataFrame:
    """Each word and stem of the examples, once per ``label`` and class of near copies.

    An entry is ``repeated`` if one of those texts uses it more than once.
    """

    def extract_entries(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(decode_texts(batch), LETTERS)
        entry_hashes = np.column_stack([words.hashes, words.stems(STEM_LENGTH)])
        hashes_per_doc = (entry_hashes[words.of(row)] for row in range(batch.num_rows))
        entry_counts = [
            np.unique(hashes, return_counts=True) for hashes in hashes_per_doc
        ]
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "entry": [entries for entries, _ in entry_counts],
            "repeated": [counts > 1 for _, counts in entry_counts],
        }

    schema = "doc_id long, label int, entry array<long>, repeated array<boolean>"
    return (
        map_slices(examples_df, extract_entries, schema)
        .join(cluster_near_duplicates(examples_df, count_links=False), "doc_id")
        .select("class_id", "label", F.inline(F.arrays_zip("entry", "repeated")))
        .groupBy("class_id", "label", "entry")
        .agg(F.max("repeated").alias("repeated"))
    )


def _learn_insults(examples_df: DataFrame, scratch: ScratchSpace) -> dict[int, float]:
    """Return the word and stem hashes that predict toxicity, with the probability each is abusive.

    The log odds compare two hypotheses: the entry is an insult, or it occurs in toxic texts by
    chance. All entries with positive log odds are kept. Only independent texts count as evidence.
    Near-duplicates count once, which keeps the neutral words of a heavily duplicated text out of
    the lexicon. Words that share a stem within one text also count once.

    Clean texts may mention an insult in passing, so the same test is also run on only the texts
    that repeat an entry. Such mentions still lower its strength. Built-in slights are not learned
    from repeats, because the grammar already distinguishes their harmless and abusive uses.
    """
    counts_df = scratch.materialise(
        _extract_lexicon_entries(examples_df)
        .groupBy("entry")
        .agg(
            F.expr("count_if(label = 1) AS toxic"),
            F.expr("count_if(label = 0) AS clean"),
            F.expr("count_if(label = 1 AND repeated) AS toxic_repeats"),
            F.expr("count_if(label = 0 AND repeated) AS clean_repeats"),
        )
        .filter("toxic + clean > 1")
    )
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    p_toxic_given_insult = base_rate + (1 - base_rate) * _INSULT_PRECISION

    def compute_log_odds(toxic_col: str, clean_col: str) -> Column:
        return (
            math.log(_INSULT_PRIOR)
            + F.col(toxic_col) * math.log(p_toxic_given_insult / base_rate)
            + F.col(clean_col) * math.log(1 - _INSULT_PRECISION)
        )

    is_slight = F.col("entry").isin(_tokenize([CUE_WORDS[Cue.SLIGHT]]).hashes.tolist())
    repeat_log_odds = F.when(
        ~is_slight, compute_log_odds("toxic_repeats", "clean_repeats")
    )
    log_odds = F.greatest(compute_log_odds("toxic", "clean"), repeat_log_odds)
    smoothed_precision = F.expr("(toxic + 1) / (toxic + clean + 2)")
    insults_df = counts_df.filter(log_odds > 0).select(
        "entry", (smoothed_precision / (1 + F.exp(-log_odds))).alias("strength")
    )
    return dict(insults_df.collect())


def _calibrate(examples_df: DataFrame, lexicon: Lexicon) -> tuple[float, ...]:
    """Fit a logistic regression on the abuse features, L2-regularized toward the priors."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        _, batch_features = _extract_abuse_features(decode_texts(batch), lexicon)
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "row": matrix_to_list_array(batch_features),
        }

    features_df = map_slices(
        examples_df, extract_features, "doc_id long, label int, row array<double>"
    )
    table = features_df.toArrow().sort_by("doc_id")
    prior = np.array(PRIOR_COEFFICIENTS)
    features = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(prior))
    )
    labels = table["label"].to_numpy()
    coefficients = np.zeros(len(prior))
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        coefficients -= np.linalg.solve(hessian, gradient)
    return tuple(coefficients.tolist())


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents labeled 0 or 1 in ``labels_df[label_col]``.

    Null and conflicting labels are ignored, and duplicate texts count once. If there are no
    labels, the result is the built-in model.
    """
    docs_df = documents(docs_df)
    matched_labels_df = get_binary_labels(labels_df, label_col).join(
        docs_df, "doc_id", "left_semi"
    )
    with ScratchSpace() as scratch:
        sampled_df = sample(docs_df, matched_labels_df, max_examples)
        examples_df = scratch.materialise(
            sampled_df.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
        )
        lexicon = Lexicon(_learn_insults(examples_df, scratch))
        return ToxicityModel(lexicon, _calibrate(examples_df, lexicon))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, toxicity ``score`` (0 to 1) and matched ``clauses``.

    Each clause has ``start`` and ``end`` code point offsets and a ``weight``. Texts with no matched
    clause, including null and empty texts, all get the same low score. Malformed rows are handled
    as in the rest of this package.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Columns:
        clauses, features = _extract_abuse_features(
            decode_texts(batch), broadcast_model.value.lexicon
        )
        scores = _sigmoid((features * broadcast_model.value.coefficients).sum(axis=1))
        return {"doc_id": batch["doc_id"], "score": scores, "clauses": clauses}

    clauses_ddl = "clauses array<struct<start: long, end: long, weight: double>>"
    return map_slices(
        documents(docs_df), predict, f"doc_id long, score double, {clauses_ddl}"
    )
