"""Deterministic pseudo-random column expressions.

Each value is a hash of the seed, a salt and the row key. It does not depend on partitioning, so
task retries produce the same result. Different salts give independent values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.text import string_array_literal

DEFAULT_SEED = 42


class RowRandomizer:
    """Generate reproducible random values for the row identified by ``key``."""

    def __init__(self, key: Column, seed: int = DEFAULT_SEED) -> None:
        self.key = key
        self.seed = seed

    def ticket(self, salt: str) -> Column:
        """Return a 64-bit hash of the seed, ``salt`` and row key."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.key)

    def fraction(self, salt: str) -> Column:
        """Return a uniform random number in [0, 1)."""
        return F.shiftrightunsigned(self.ticket(salt), 11) / float(2**53)

    def chance(self, salt: str, probability: float) -> Column:
        return self.fraction(salt) < probability

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a random integer in ``[0, bound)``."""
        return F.pmod(self.ticket(salt), F.lit(bound))

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a random 32-bit integer between ``low`` and ``high``, inclusive."""
        return (self.below(salt, high - low + 1) + low).cast("int")

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``. Listing a value twice doubles its weight."""
        return F.get(
            string_array_literal(options), self.below(salt, len(options)).cast("int")
        )
