"""Task-local word hash lookups: exact for small sets, approximate for sets of any size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Clamp the Bloom filter size to between 8 KB and 32 MB, regardless of the number of hashes.
_FEWEST_CELLS, _MOST_CELLS = 1 << 10, 1 << 22
_CELLS_PER_HASH = 8
_HASH_BIT_OFFSETS = (34, 40, 46, 52, 58)
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class BloomFilter:
    """Approximate set of hashes with no false negatives and few false positives.

    Drops non-matching rows before a join. A saturated filter affects performance, not correctness.
    """

    cells: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        cells = self.cells.take(hashes & (len(self.cells) - 1))
        candidates = np.flatnonzero(cells)
        for offset in _HASH_BIT_OFFSETS:
            candidates = candidates[
                (cells[candidates] >> ((hashes[candidates] >> offset) & 63)) & 1 == 1
            ]
        return candidates


def broadcast_bloom_filter(hashes: DataFrame) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter from a single column of hashes. Scans the input twice."""
    target_cells = 1 << (_CELLS_PER_HASH * hashes.count()).bit_length()
    num_cells = min(max(target_cells, _FEWEST_CELLS), _MOST_CELLS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    cell_masks = (
        hashes.toDF("hash")
        .groupBy(F.expr(f"hash & {num_cells - 1} AS cell"))
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(BloomFilter(cells))


class Vocabulary:
    """A set of hashes with ids assigned in ascending hash order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self._screen[self.hashes & (len(self._screen) - 1)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices and vocabulary ids of the hashes that are in the set."""
        candidates = np.flatnonzero(self._screen.take(hashes & (len(self._screen) - 1)))
        vocab_ids = np.searchsorted(self.hashes, hashes[candidates])
        is_match = self.hashes.take(vocab_ids, mode="clip") == hashes[candidates]
        return candidates[is_match], vocab_ids[is_match]
