"""Sparse matrices, softmax regression and distributed training by model averaging."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.tasks import (
    Batches,
    Columns,
    iter_groups,
    map_partitions,
    matrix_to_list_array,
    find_run_bounds,
)

Example = tuple[np.ndarray, np.ndarray]

# Target amount of training text per task.
SHARD_BYTES = 4 << 20
TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``height`` rows in coordinate (COO) format, sorted by row and feature."""

    height: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls,
        height: int,
        feature_bits: int,
        occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> SparseRows:
        """Build a count matrix from (row, feature) pairs, with features below ``2 ** feature_bits``."""
        dtype = np.uint32 if height << feature_bits <= 1 << 32 else np.uint64
        packed_keys = np.concatenate(
            [
                rows.astype(dtype) << feature_bits | features.astype(dtype)
                for rows, features in occurrences
            ]
        )
        packed_keys.sort()
        bounds = find_run_bounds(packed_keys)
        packed_keys = packed_keys[bounds[:-1]].astype(np.intp)
        counts = np.diff(bounds).astype(np.float32)
        return cls(
            height,
            packed_keys >> feature_bits,
            packed_keys & ((1 << feature_bits) - 1),
            counts,
        )

    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.height + 1))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per non-zero entry."""
        bounds = self.bounds()
        nonempty_rows = np.flatnonzero(np.diff(bounds))
        sums = np.zeros(self.height)
        sums[nonempty_rows] = np.add.reduceat(values, bounds[nonempty_rows])
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        products = (column[self.features] * self.values for column in weights.T)
        return np.column_stack([self.row_sums(product) for product in products])

    def examples(self) -> list[Example]:
        """Return the feature indices and values of each row."""
        features = self.features.astype(np.int32)
        return [
            (features[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds())
        ]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def shuffle_example_indices(
    num_examples: int, epochs: int, min_steps: int
) -> np.ndarray:
    """Shuffle example indices deterministically per epoch, adding epochs to reach ``min_steps``."""
    rng = np.random.default_rng(0)
    total_epochs = max(epochs, math.ceil(min_steps / num_examples))
    return np.concatenate([rng.permutation(num_examples) for _ in range(total_epochs)])


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (McMahan et al., 2013) with elastic-net penalties."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.05
    epochs: int = 2
    least_steps: int = 1_000

    def _weights(self, linear_term: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear_term, -self.l1, self.l1) - linear_term
        return soft_thresholded / ((self.smoothing + grad_norm) / self.rate + self.l2)

    def fit(
        self, examples: Sequence[Example], labels: Sequence[int], num_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit the model and return the features with non-zero weights and their per-class weights."""
        seen_features = np.flatnonzero(
            np.bincount(np.concatenate([features for features, _ in examples]))
        )
        feature_positions = [
            np.searchsorted(seen_features, features) for features, _ in examples
        ]
        linear_terms, grad_norms = np.zeros(
            (2, len(seen_features), num_classes), np.float32
        )
        for index in shuffle_example_indices(
            len(examples), self.epochs, self.least_steps
        ):
            positions = feature_positions[index]
            values = examples[index][1]
            linear_term = linear_terms.take(positions, axis=0)
            grad_norm = grad_norms.take(positions, axis=0)
            weights = self._weights(linear_term, grad_norm)
            error = softmax(values @ weights)
            error[labels[index]] -= 1
            gradient = np.outer(values, error)
            grad_norms[positions] = new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
            linear_terms[positions] = (
                linear_term
                + gradient
                - (new_grad_norm - grad_norm) / self.rate * weights
            )
        weights = self._weights(linear_terms, grad_norms)
        is_nonzero = weights.any(axis=1)
        return seen_features[is_nonzero], weights[is_nonzero]


def calibration_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute cross-entropy with Laplace smoothing to avoid overconfidence on a perfect holdout."""
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    return float(-(targets * np.log(softmax(logits) + 1e-300)).sum())


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that best calibrates the holdout logits, or 1 if there are none."""
    if not len(labels):
        return 1.0
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: calibration_loss(logits / temperature, labels),
        )
    )


def fit_in_shards(
    examples: DataFrame,
    fit_shard: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    num_columns: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one model per shard of about ``SHARD_BYTES`` of text, and average them in Spark.

    Both ``fit_shard`` and this function return the indices and values of the model's non-zero rows,
    with ``num_columns`` values per row. Shards are assigned by hashing ``doc_id``, so the model
    does not depend on the input partitioning.
    """
    total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = total_bytes // SHARD_BYTES + 1

    def fit_partition(batches: Batches) -> Iterator[Columns]:
        for shard in iter_groups(batches, ["shard"]):
            row_indices, values = fit_shard(shard)
            yield {
                "number": row_indices,
                "values": matrix_to_list_array(values / np.float32(num_shards)),
            }

    sharded_examples = (
        examples.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "doc_id")
    )
    sum_exprs = ", ".join(
        f"float(sum(values[{column}]))" for column in range(num_columns)
    )
    mean_weights = (
        map_partitions(
            sharded_examples, fit_partition, "number long, values array<float>"
        )
        .groupBy("number")
        .agg(F.expr(f"array({sum_exprs}) AS values"))
        .toArrow()
        .sort_by("number")
    )
    values = mean_weights["values"].combine_chunks().flatten().to_numpy()
    return mean_weights["number"].to_numpy(), values.reshape(-1, num_columns)
