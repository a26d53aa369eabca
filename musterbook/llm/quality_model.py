"""A quality classifier using learned subword embeddings (based on Joulin et al., 2017).

A document is represented by the mean embedding of its hashed words, word bigrams and character
n-grams. A softmax layer maps that embedding to label probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from musterbook.llm.corpus import get_binary_labels, documents, sample
from musterbook.llm.regression import (
    Example,
    SparseRows,
    fit_in_shards,
    softmax,
    shuffle_example_indices,
)
from musterbook.llm.tasks import Columns, map_slices, iter_slices, decode_texts
from musterbook.llm.words import NON_BLANK, CharacterBatch, WordBatch
from musterbook.workspace import ScratchSpace

BUCKET_BITS = 18
CHARACTER_NGRAMS = range(3, 5)

_NUM_BUCKETS = 1 << BUCKET_BITS
_NUM_CLASSES = 2
_MIN_STEPS = 3_000


def _compute_subword_frequencies(texts: Sequence[str]) -> SparseRows:
    """Compute the relative frequency of each subword hash bucket in each text.

    All bigrams made of the same word twice map to a single bucket.
    """
    words = WordBatch(texts, NON_BLANK)
    bigram_starts, bigram_hashes = words.ngrams(2)
    bigram_hashes[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]] = 0
    char_ngrams = CharacterBatch(texts).ngrams(
        NON_BLANK, CHARACTER_NGRAMS, keep_case=True
    )
    occurrences = [
        (words.rows, words.hashes & (_NUM_BUCKETS - 1)),
        (words.rows[bigram_starts], bigram_hashes & (_NUM_BUCKETS - 1)),
        *((rows, hashes >> (32 - BUCKET_BITS)) for rows, hashes in char_ngrams),
    ]
    counts = SparseRows.count(len(texts), BUCKET_BITS, occurrences)
    totals = counts.row_sums(counts.values).astype(np.float32)
    return replace(counts, values=counts.values / totals[counts.rows])


@dataclass(frozen=True)
class SubwordModel:
    """Model weights: ``vectors`` has one embedding per bucket, ``output`` one row per label."""

    vectors: np.ndarray
    output: np.ndarray

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return the mean subword embedding of each text."""
        return _compute_subword_frequencies(texts).times(self.vectors)


def _fit_sgd(
    examples: Sequence[Example],
    labels: np.ndarray,
    dimensions: int,
    epochs: int,
    learning_rate: float,
) -> SubwordModel:
    """Fit a model with per-document SGD and a learning rate that decays linearly to zero.

    Every shard initialises the output layer identically so that their models can be averaged.
    """
    embeddings = np.zeros((_NUM_BUCKETS, dimensions), np.float32)
    output_weights = np.random.default_rng(0).normal(
        0, dimensions**-0.5, (_NUM_CLASSES, dimensions)
    )
    output_weights = output_weights.astype(np.float32)
    order = shuffle_example_indices(len(examples), epochs, _MIN_STEPS)
    for index, step_size in zip(
        order, np.linspace(learning_rate, 0, len(order), dtype=np.float32)
    ):
        buckets, freqs = examples[index]
        if not len(buckets):
            continue
        bucket_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = freqs @ bucket_embeddings
        error = softmax(output_weights @ doc_embedding)
        error[labels[index]] -= 1
        # Normalise the update so that the mean embedding moves equally for any document length.
        embeddings[buckets] = bucket_embeddings - np.outer(
            freqs / (freqs @ freqs), step_size * error @ output_weights
        )
        output_weights -= step_size * np.outer(error, doc_embedding)
    return SubwordModel(embeddings, output_weights)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 10_000,
    dimensions: int = 8,
    epochs: int = 4,
    rate: float = 0.1,
) -> SubwordModel:
    """Train on up to ``max_examples`` documents with a 0 or 1 in column ``label`` of ``labels``.

    Null and conflicting labels are ignored. A model with no training data scores every text 0.5.
    """

    def fit_shard(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        feature_matrices = (
            _compute_subword_frequencies(decode_texts(batch))
            for batch in iter_slices([shard])
        )
        examples = [
            example for matrix in feature_matrices for example in matrix.examples()
        ]
        model = _fit_sgd(examples, shard["label"].to_numpy(), dimensions, epochs, rate)
        weights = np.vstack([model.vectors, model.output])
        nonzero_rows = np.flatnonzero(weights.any(axis=1))
        return nonzero_rows, weights[nonzero_rows]

    docs = documents(docs)
    matched_labels = get_binary_labels(labels, label).join(docs, "doc_id", "left_semi")
    with ScratchSpace() as scratch:
        examples = scratch.materialise(sample(docs, matched_labels, max_examples))
        nonzero_rows, values = fit_in_shards(examples, fit_shard, dimensions)
    weights = np.zeros((_NUM_BUCKETS + _NUM_CLASSES, dimensions), np.float32)
    weights[nonzero_rows] = values
    return SubwordModel(weights[:_NUM_BUCKETS], weights[_NUM_BUCKETS:])


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the predicted probability of label 1.

    Texts with no words, including null and empty ones, score 0. Malformed rows follow the
    package-wide conventions.
    """
    # Both layers are linear, so each bucket's contribution to the logits can be precomputed.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        model.vectors @ model.output.T
    )

    def predict(batch: pa.RecordBatch) -> Columns:
        freqs = _compute_subword_frequencies(decode_texts(batch))
        probabilities = softmax(freqs.times(bucket_logits.value))[:, 1]
        return {
            "doc_id": batch["doc_id"],
            "score": probabilities * (np.diff(freqs.bounds()) > 0),
        }

    return map_slices(documents(docs), predict, "doc_id long, score double")
