"""Word shingling, MinHash labels and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import xxhash

from musterbook.llm.tasks import find_run_bounds
from musterbook.llm.words import NON_BLANK, WordBatch, distinct, mix64

# A label encodes a path from the root of an LSH prefix tree as eight 8-bit MinHash digits.
DIGITS, DIGIT_BITS = 8, 8
_MAX_MATRIX_CELLS = 2 << 20


def compute_shingle_sets(texts: Sequence[str], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct word shingles, ignoring case.

    A text with fewer than ``shingle_size`` words has a single shingle of all its words, and a blank
    text has none.
    """
    words = WordBatch(texts, NON_BLANK)
    shingle_starts, hashes = words.ngrams(shingle_size)
    shingle_sets = [
        distinct(hashes[start:end])
        for start, end in pairwise(np.searchsorted(shingle_starts, words.bounds))
    ]
    word_counts = np.diff(words.bounds)
    for row in np.flatnonzero((word_counts > 0) & (word_counts < shingle_size)):
        shingle_sets[row] = np.frombuffer(
            xxhash.xxh3_64_digest(words.hashes[words.of(row)]), np.int64
        )
    return shingle_sets


def compute_minhash_labels(
    shingle_sets: Sequence[np.ndarray], num_trees: int
) -> np.ndarray:
    """Compute one MinHash label per shingle set and tree.

    Two sets match on a digit with probability approximately equal to their Jaccard similarity.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    nonempty_rows = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[nonempty_rows]
    shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, num_trees * DIGITS + 1)).astype(np.uint32) | 1
    signatures = np.zeros((len(shingle_sets), len(multipliers)), np.int64)
    permuted = np.empty_like(shingles)
    for column, multiplier in enumerate(multipliers):
        np.multiply(shingles, multiplier, out=permuted)
        signatures[nonempty_rows, column] = np.minimum.reduceat(permuted, starts)
    return mix64(signatures).astype(np.uint8).view(np.int64)


def get_label_prefixes(labels: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` digits of each label."""
    return labels >> (DIGITS - depth) * DIGIT_BITS


def compute_jaccard_similarities(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between the sets indexed by ``left`` and ``right``.

    Intersection sizes come from a product of incidence matrices. These include only shingles that
    occur in multiple sets, so the result is not valid for a set paired with itself.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_bounds(shingles[order]))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    shared_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(shared_freqs)), shared_freqs)
    block_width = max(min(_MAX_MATRIX_CELLS // len(shingle_sets), len(shared_freqs)), 1)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start, end in pairwise(find_run_bounds(columns // block_width)):
        incidence = np.zeros((len(shingle_sets), block_width), np.float32)
        incidence[rows[start:end], columns[start:end] % block_width] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
