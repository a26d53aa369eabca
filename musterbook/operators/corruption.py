"""Inject table-level data quality defects. See ``functions.noise`` for value-level defects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.draws import RowRandomizer
from musterbook.functions.noise import (
    NULL_RATES,
    DUPLICATE_ID_RATE,
    should_duplicate_id,
    inject_nulls,
)
from musterbook.operators.ordered import RunningAggregate, with_running_aggregates


def blank_out(
    df: DataFrame, randomizer: RowRandomizer, rates: Mapping[str, float] = NULL_RATES
) -> DataFrame:
    """Set values to null independently at random, using each column's rate in ``rates``."""
    return df.withColumns(
        {
            name: inject_nulls(F.col(name), randomizer, name, rate)
            for name, rate in rates.items()
        }
    )


def inject_duplicate_keys(
    df: DataFrame,
    key_col: str,
    noisy_key_col: str,
    randomizer: RowRandomizer,
    rate: float = DUPLICATE_ID_RATE,
) -> DataFrame:
    """Add ``noisy_key_col``, a copy of the unique ``key_col`` with duplicates injected at ``rate``.

    A selected row reuses the key of the nearest preceding unchanged row, so keys need not be
    consecutive and no key is duplicated more than a few times. The lowest key is never changed.
    """
    retained_key = F.when(~should_duplicate_id(randomizer, rate), F.col(key_col))
    running_df = with_running_aggregates(
        df,
        [],
        [key_col],
        _kept=RunningAggregate.max(retained_key),
        _lowest=RunningAggregate.min(key_col),
    )
    return running_df.select(
        *df.columns, F.coalesce("_kept", "_lowest").alias(noisy_key_col)
    )
