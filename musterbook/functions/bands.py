"""Salary bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A salary range from the previous band up to ``ceiling``, included only if ``inclusive``."""

    label: str
    ceiling: int
    inclusive: bool = False

    def holds(self, amount: Column) -> Column:
        return amount <= self.ceiling if self.inclusive else amount < self.ceiling


@dataclass(frozen=True)
class BandScale:
    """Bands in ascending order, with labels for amounts above the top band and for nulls."""

    bands: tuple[Band, ...]
    above: str
    unknown: str

    def __post_init__(self) -> None:
        ceilings = [band.ceiling for band in self.bands]
        if ceilings != sorted(ceilings):
            raise ValueError(f"band ceilings must rise, got {ceilings}")

    def label(self, amount: Column) -> Column:
        label = F.when(amount.isNull(), self.unknown)
        for band in self.bands:
            label = label.when(band.holds(amount), band.label)
        return label.otherwise(self.above)


# Bands for the clean table. Null salaries map to Senior, which existing reports rely on.
STANDARD_BANDS = BandScale(
    (Band("Junior", 50_000), Band("Mid", 80_000, inclusive=True)),
    above="Senior",
    unknown="Senior",
)

# Bands for the nine-column export: a wider Junior band and a separate label for null salaries.
WIDE_JUNIOR_BANDS = BandScale(
    (Band("Junior", 60_000), Band("Mid", 80_000, inclusive=True)),
    above="Senior",
    unknown="Unknown",
)
