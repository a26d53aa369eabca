"""Licence notice detection with a paragraph classifier and template verification.

A sparse softmax regression on word n-grams classifies each paragraph as a licence family,
``unknown`` (a notice of no known family), or ``none``. It is trained on augmented templates and
prose sampled from the corpus. A family is reported only if one of its templates also matches.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.corpus import documents, sample
from musterbook.llm.licence_templates import (
    NOTICE_TEMPLATES,
    LICENCES,
    HARD_NEGATIVES,
    UNKNOWN_LICENCE_NAMES,
    Licence,
)
from musterbook.llm.lookup import Vocabulary
from musterbook.llm.regression import (
    Ftrl,
    SparseRows,
    fit_temperature,
    calibration_loss,
    softmax,
)
from musterbook.llm.tasks import Columns, map_slices, decode_texts
from musterbook.llm.words import WordBatch

NONE, UNKNOWN = "none", "unknown"

_OPTIMISER = Ftrl(rate=0.3, smoothing=1.0, l1=0.2, l2=0.1, epochs=2)
_VARIANTS_PER_CLASS = 240
_CALIBRATION_MODULUS = 5
_WORD_DROPOUT_RATE = 0.08
_UNKNOWN_BIAS_GRID = np.linspace(-3, 3, 25)
# Treat short lines that end mid-sentence as hard-wrapped and group them with the next line.
_PARAGRAPH_PATTERN = re.compile(
    r"(?:[^\n]{1,100}+(?:(?<=[\w,;])|(?<=[\w,;]\r))\n)*[^\n]+"
)
# Corpus paragraphs with these keywords may be notices, so they are not used as negative examples.
_LEGAL_KEYWORD_PATTERN = re.compile(r"(?i:licen[cs]|copyright)|©|under (the )?[A-Z]{2}")


def _iter_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = WordBatch([text.replace("icenc", "icens") for text in texts])
    bigram_starts, bigram_hashes = words.ngrams(2)
    yield words.rows, words.hashes
    yield words.rows[bigram_starts], bigram_hashes


class TemplateIndex:
    """Index of known licence templates and the classifier's n-gram vocabulary."""

    def __init__(self, licences: Sequence[Licence]) -> None:
        licence_texts = [
            (licence, text)
            for licence in licences
            for text in (*licence.names, *licence.passages)
        ]
        self._licences, texts = zip(*licence_texts)
        names = [
            *UNKNOWN_LICENCE_NAMES,
            *(name for licence in licences for name in licence.names),
        ]
        notices = [
            template.format(name) for template, name in product(NOTICE_TEMPLATES, names)
        ]
        ngrams = _iter_ngrams([*texts, *notices, *HARD_NEGATIVES])
        self.vocabulary = Vocabulary(np.concatenate([hashes for _, hashes in ngrams]))
        self._families = np.array([licence.family for licence in self._licences])
        self._wording = self.features(texts)
        self._sizes = np.diff(self._wording.bounds())

    def features(self, texts: Sequence[str]) -> SparseRows:
        """Encode each text as a binary feature vector over the n-gram vocabulary."""
        lookups = (
            (rows, *self.vocabulary.find(hashes))
            for rows, hashes in _iter_ngrams(texts)
        )
        matches = (
            (rows[positions], feature_ids) for rows, positions, feature_ids in lookups
        )
        counts = SparseRows.count(
            len(texts), len(self.vocabulary).bit_length(), matches
        )
        return replace(counts, values=np.ones_like(counts.values))

    def _shares_found(self, features: np.ndarray) -> np.ndarray:
        present = np.zeros(len(self.vocabulary))
        present[features] = 1
        return self._wording.row_sums(present[self._wording.features]) / self._sizes

    def any_within(self, features: np.ndarray) -> bool:
        """Return whether a paragraph contains every n-gram of at least one multi-word template."""
        return bool(((self._shares_found(features) == 1) & (self._sizes > 1)).any())

    def closest(self, features: np.ndarray, family: str) -> tuple[float, Licence]:
        """Return the best containment score in ``family`` and its licence. Longer templates win ties."""
        containment = np.where(
            self._families == family, self._shares_found(features), -1
        )
        best = np.lexsort((self._sizes, containment))[-1]
        return float(containment[best]), self._licences[best]


@dataclass(frozen=True)
class LicenceModel:
    """Classifier with calibration applied. ``weights`` has a row per n-gram and a column per class."""

    templates: TemplateIndex
    classes: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray


def _sample_prose_features(
    docs: DataFrame, templates: TemplateIndex, max_paragraphs: int
) -> list[np.ndarray]:
    """Return features for up to ``max_paragraphs`` corpus paragraphs that are clearly not notices."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        paragraphs = [
            paragraph
            for text in decode_texts(batch)
            for paragraph in _PARAGRAPH_PATTERN.findall(text)
        ]
        prose = [
            paragraph
            for paragraph in paragraphs
            if not _LEGAL_KEYWORD_PATTERN.search(paragraph)
        ]
        rows = templates.features(prose).examples()
        return {
            "features": [
                features for features, _ in rows if not templates.any_within(features)
            ]
        }

    sampled_docs = sample(docs, docs.select("doc_id"), max_paragraphs // 4 + 1)
    paragraphs = map_slices(sampled_docs, extract_features, "features array<int>")
    rows = (
        paragraphs.orderBy(F.xxhash64("features"), "features")
        .limit(max_paragraphs)
        .collect()
    )
    return [np.array(row.features, np.int32) for row in rows]


def _generate_augmented_examples(
    licences: Sequence[Licence], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield (class, text) pairs for notices and hard negatives, augmented with word dropout."""

    def apply_word_dropout(text: str) -> str:
        kept_words = (
            word
            for word in text.split()
            if "{}" in word or rng.random() > _WORD_DROPOUT_RATE
        )
        return " ".join(kept_words) if len(text.split()) > 4 else text

    templates_by_class = defaultdict(
        list, {NONE: [((text,), "") for text in HARD_NEGATIVES]}
    )
    for licence in (Licence(UNKNOWN, None, UNKNOWN_LICENCE_NAMES), *licences):
        templates_by_class[licence.family] += [
            (NOTICE_TEMPLATES, name) for name in licence.names
        ]
        templates_by_class[licence.family] += [
            ((text,), "") for text in licence.passages
        ]
    for family, options in templates_by_class.items():
        for templates, name in rng.choices(options, k=_VARIANTS_PER_CLASS):
            # Randomise the placeholder name so the model cannot use it to identify unknown notices.
            name = name.replace("Quillon", f"x{rng.getrandbits(32)}")
            yield family, apply_word_dropout(rng.choice(templates)).replace("{}", name)


def _generate_fragment_negatives(
    licences: Sequence[Licence], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield negative examples that mix a word from a licence name with a notice template bigram."""
    name_words = [
        word for licence in licences for name in licence.names for word in name.split()
    ]
    bigrams = [
        " ".join(pair)
        for template in NOTICE_TEMPLATES
        for pair in pairwise(template.split())
    ]
    for _ in range(3 * _VARIANTS_PER_CLASS):
        text = f"the {rng.choice(name_words)} something {rng.choice(bigrams)}"
        if not _LEGAL_KEYWORD_PATTERN.search(text):
            yield NONE, text


def train_licence_model(
    docs: DataFrame,
    licences: Sequence[Licence] = LICENCES,
    *,
    max_paragraphs: int = 2_000,
) -> LicenceModel:
    """Train a classifier for ``licences``, using up to ``max_paragraphs`` from ``docs`` as negatives.

    Half of the synthetic examples are mixed with prose. A fifth of all examples is held out to
    calibrate the temperature and the bias of the ``unknown`` class.
    """
    templates = TemplateIndex(licences)
    rng = random.Random(0)
    classes = (NONE, UNKNOWN, *dict.fromkeys(licence.family for licence in licences))
    empty_features = [np.array([], np.int32)] * _VARIANTS_PER_CLASS
    prose_features = (
        _sample_prose_features(documents(docs), templates, max_paragraphs)
        + empty_features
    )
    families, texts = zip(
        *_generate_augmented_examples(licences, rng),
        *_generate_fragment_negatives(licences, rng),
    )
    synthetic_features = [
        (
            np.union1d(features, rng.choice(prose_features))
            if rng.random() < 0.5
            else features
        )
        for features, _ in templates.features(texts).examples()
    ]
    intercept_index = len(templates.vocabulary)
    rows = [
        np.append(features, intercept_index)
        for features in synthetic_features + prose_features
    ]
    labels = np.array(
        [*map(classes.index, families), *[classes.index(NONE)] * len(prose_features)]
    )
    is_holdout = np.arange(len(rows)) % _CALIBRATION_MODULUS == 0

    examples = [
        (rows[i], np.ones(len(rows[i]), np.float32))
        for i in np.flatnonzero(~is_holdout)
    ]
    feature_ids, fitted_weights = _OPTIMISER.fit(
        examples, labels[~is_holdout], len(classes)
    )
    weights = np.zeros((intercept_index + 1, len(classes)), np.float32)
    weights[feature_ids] = fitted_weights
    logits = np.array(
        [weights[rows[i]].sum(axis=0) for i in np.flatnonzero(is_holdout)], float
    )
    temperature = fit_temperature(logits, labels[is_holdout])
    unknown_bias = min(
        np.outer(_UNKNOWN_BIAS_GRID, np.array(classes) == UNKNOWN),
        key=lambda bias: calibration_loss(
            logits / temperature + bias, labels[is_holdout]
        ),
    )
    weights /= temperature
    return LicenceModel(templates, classes, weights[:-1], weights[-1] + unknown_bias)


def _detect_notices(
    texts: list[str], model: LicenceModel, min_similarity: float
) -> list[list[tuple]]:
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in _PARAGRAPH_PATTERN.finditer(text)
    ]
    paragraphs = model.templates.features([match.group() for _, match in matches])
    probabilities = softmax(paragraphs.times(model.weights) + model.intercepts)
    bounds = paragraphs.bounds()
    notices = [[] for _ in texts]
    for i in np.flatnonzero(probabilities.argmax(axis=1) != model.classes.index(NONE)):
        row, match = matches[i]
        predicted = model.classes[probabilities[i].argmax()]
        family = UNKNOWN
        identifier = None
        similarity = 0.0
        if predicted != UNKNOWN:
            features = paragraphs.features[bounds[i] : bounds[i + 1]]
            similarity, licence = model.templates.closest(features, predicted)
            if similarity >= min_similarity:
                family = licence.family
                identifier = licence.identifier
        detection = family, identifier, predicted, probabilities[i].max(), similarity
        notices[row].append((*match.span(), *detection))
    return notices


def find_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.75
) -> DataFrame:
    """Return each document's ``doc_id`` and its licence ``notices``, in order of appearance.

    A notice holds its paragraph's ``start`` and ``end`` in code points, the ``predicted`` class and
    its ``probability``, and ``similarity``: the fraction of that class's closest template found in
    the paragraph. A score of at least ``min_similarity`` confirms the ``family`` and sets the SPDX
    ``licence`` if the version is named; otherwise the family is ``unknown``. Null and empty texts
    have no notices. Invalid rows are handled as in the rest of this package.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        notices = _detect_notices(
            decode_texts(batch), broadcast_model.value, min_similarity
        )
        return {"doc_id": batch["doc_id"], "notices": notices}

    notice_schema = (
        "start: long, end: long, family: string, licence: string, predicted: string, "
        "probability: double, similarity: double"
    )
    return map_slices(
        documents(docs),
        detect_batch,
        f"doc_id long, notices array<struct<{notice_schema}>>",
    )
