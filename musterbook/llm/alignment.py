"""Smith-Waterman local alignment of two sequences of word hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment score and the word span that it covers in the passage."""

    points: int
    start: int
    end: int


def _find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best score and the query and passage end offsets where it first occurs.

    Only one row of the scoring matrix is kept in memory. Gaps within the row are computed as a
    running maximum after subtracting each cell's cumulative gap penalty.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), query_end, passage_end)
    return best


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment. Its start is found by aligning backwards from its end."""
    score, query_end, passage_end = _find_best_alignment_end(query, passage)
    _, _, length = _find_best_alignment_end(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return Alignment(score, passage_end - length, passage_end)
